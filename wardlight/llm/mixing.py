"""Weighted interleaving of sources using proportionate-fair (Pfair) scheduling.

A source with weight ``w`` is split into blocks. Block ``j`` is released at slot ``floor(j / w)`` and
has an exclusive deadline of ``ceil((j + 1) / w)``. Each slot goes to the released block with the
earliest deadline, so after any ``t`` slots the source has contributed more than ``w * t - 1`` and
fewer than ``w * t + 1`` blocks. See Baruah et al., "Proportionate Progress" (1996).

With integer shares the schedule is periodic, so only one cycle is computed and each block's slot is
derived arithmetically. Slots are allocated to lanes, normally one per source. Sources whose weight
is below one slot per cycle share a lane, whose turns (the slots it receives) are assigned by the
same rule using each source's own weight. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.binding import let
from wardlight.llm.deadlines import assign_turns
from wardlight.session import materialize, measured

SCHEDULE_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)
DEFAULT_RESOLUTION = 3600
_SHARED_LANE = "small"

Weights = Mapping[str | None, float] | DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 4,
    max_slots: int | None = None,
    epochs: int = 1,
    resolution: int = DEFAULT_RESOLUTION,
    source: str = "source",
    shuffle_by: Sequence[Column | str] = ("doc_id",),
    round_up: bool = False,
    as_quotas: bool = False,
) -> DataFrame:
    """Assign each document a position in a weighted interleaving of the sources.

    ``weights`` is a mapping or two-column DataFrame of sources and weights on any scale. Weights
    are normalized to sum to ``resolution`` and rounded to the nearest integer, or up if
    ``round_up`` is set. Normalized weights below 1 are not rounded: those sources share a lane with
    enough slots for all of them, and each stays within one block of its share of that lane. Null is
    treated as a regular source.

    Each source's documents are ordered by a hash of ``shuffle_by``, repeated ``epochs`` times and
    grouped into blocks of ``block_size``. Duplicate rows each get a position. With ``as_quotas``, a
    source's weight also caps its number of blocks. An exhausted source leaves its slots empty, which
    preserves the ratios between the others. The mix ends after ``max_slots`` slots, or when all
    sources are exhausted.

    Adds or replaces the columns ``weight`` (as scheduled), ``epoch``, ``block``, ``release``,
    ``deadline``, ``slot`` and ``position``, the sort key of the mix. A document that is not sampled,
    because the slot limit or its quota is reached or its source has no positive weight, gets one
    row with a null slot and position.
    """
    if min(block_size, epochs, resolution) < 1:
        raise ValueError("block_size, epochs and resolution must be positive")
    lanes_df = _assign_lanes(
        _create_weights_df(documents.sparkSession, weights), resolution
    )
    cycle_df = materialize(_build_schedule_cycle(_allocate_slots(lanes_df, round_up)))
    keyed_df = documents.select(
        F.struct("*").dropFields(*SCHEDULE_COLUMNS).alias("document"),
        _lane_name(F.col(source)).alias("name"),
        F.xxhash64(*shuffle_by).alias("draw"),
    )
    ranked_df = _rank_within_source(keyed_df).join(lanes_df, "name", "left")

    index = F.col("epoch") * F.col("source_size") + F.col("rank")
    block = F.col("block")
    share = F.col("share")
    cycle_length = F.col("cycle_length")
    # Safe to broadcast: a cycle has at most 2 * resolution + 1 rows.
    blocks_df = (
        ranked_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
        )
        .withColumn("block", _floor_div(index, F.lit(block_size)))
        .join(
            F.broadcast(cycle_df.filter("turn = 0").drop("turn", "offset")),
            "lane",
            "left",
        )
    )

    # A block can be scheduled in any turn of its lane in the range [start_turn, end_turn).
    is_shared = F.col("lane") == _SHARED_LANE
    weight = F.col("weight")
    lane_weight = share * F.col("total") / resolution
    start_turn = F.when(is_shared, F.floor(block * lane_weight / weight)).otherwise(
        block
    )
    end_turn = F.when(is_shared, F.ceil((block + 1) * lane_weight / weight)).otherwise(
        block + 1
    )
    release = _release_slot(start_turn, share, cycle_length)
    deadline = _deadline_slot(end_turn - 1, share, cycle_length)
    is_eligible = block < weight if as_quotas else F.lit(True)
    if max_slots is not None:
        is_eligible &= release < max_slots

    turn = block
    if not lanes_df.filter(is_shared).isEmpty():
        pending_df = blocks_df.filter(
            is_shared & is_eligible & (index % block_size == 0)
        )
        windows_df = pending_df.select(
            "name", "block", start_turn.alias("release"), end_turn.alias("deadline")
        )
        blocks_df = blocks_df.join(assign_turns(windows_df), ["name", "block"], "left")
        turn = F.when(is_shared, F.col("turn")).otherwise(block)
    blocks_df = blocks_df.withColumns(
        {"cycle": _floor_div(turn, share), "turn": turn % share}
    ).join(
        F.broadcast(cycle_df.select("lane", "turn", "offset")), ["lane", "turn"], "left"
    )
    slot = F.when(is_eligible, F.col("cycle") * cycle_length + F.col("offset"))
    if max_slots is not None:
        slot = F.when(slot < max_slots, slot)
    return blocks_df.select(
        "document.*",
        (F.when(is_shared, F.col("parts")).otherwise(share) / cycle_length).alias(
            "weight"
        ),
        "epoch",
        "block",
        release.alias("release"),
        deadline.alias("deadline"),
        slot.alias("slot"),
        (slot * block_size + index % block_size).alias("position"),
    ).filter("slot IS NOT NULL OR epoch = 0")


def balance_sources(
    documents: DataFrame,
    exponent: float = 0.5,
    block_size: int = 4,
    source: str = "source",
) -> DataFrame:
    """Mix sources without repeating documents, downsampling those larger than average.

    A source of at most the average size is weighted by its size and included in full. A source
    ``k`` times the average size is downsampled to ``k ** exponent`` times the average, rounded up
    to whole blocks. Each source stays within one block of its exact weight, regardless of the
    number of sources. See ``mix_sources`` for the output columns.
    """
    sizes_df = materialize(
        documents.select(F.col(source).alias("source")).groupBy("source").count()
    )
    avg_size = sizes_df.agg(F.avg("count")).first()[0] or 1.0
    target_size = F.least(
        "count", avg_size * F.pow(F.col("count") / avg_size, exponent)
    )
    weights_df = sizes_df.select(
        "source", F.ceil(target_size / block_size).alias("weight")
    )
    # With resolution=1 all sources share one lane, so no weight is rounded.
    return mix_sources(
        documents, weights_df, block_size, resolution=1, source=source, as_quotas=True
    )


def _create_weights_df(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        return weights.toDF("source", "weight")
    pairs = F.array(
        *(F.struct(F.lit(name), F.lit(float(w))) for name, w in weights.items())
    )
    typed_pairs = pairs.cast("array<struct<source string, weight double>>")
    return spark.range(1).select(F.inline(typed_pairs))


def _lane_name(source: Column) -> Column:
    return F.coalesce(
        F.concat(F.lit("source "), source.cast("string")), F.lit("no source")
    )


def _assign_lanes(weights_df: DataFrame, resolution: int) -> DataFrame:
    """Normalize weights to sum to ``resolution`` (as ``parts``) and assign each source a lane."""
    valid_df = weights_df.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    by_source = valid_df.groupBy(_lane_name(F.col("source")).alias("name"))
    total_weight = valid_df.agg(F.sum("weight")).first()[0] or 1.0
    sources_df = by_source.agg(
        F.sum("weight").cast("double").alias("weight")
    ).withColumns(
        {
            "total": F.lit(float(total_weight)),
            "parts": F.col("weight") * resolution / float(total_weight),
        }
    )
    lane = F.when(F.col("parts") >= 1, F.col("name")).otherwise(_SHARED_LANE)
    return measured(sources_df.withColumn("lane", lane))


def _allocate_slots(lanes_df: DataFrame, round_up: bool) -> DataFrame:
    """Compute each lane's ``share``, its integer number of slots per cycle."""
    lane_weight = F.round(F.sum("parts"), 9)
    use_ceil = F.lit(round_up) | (F.col("lane") == _SHARED_LANE)
    share = F.greatest(
        F.lit(1), F.when(use_ceil, F.ceil(lane_weight)).otherwise(F.round(lane_weight))
    )
    return lanes_df.groupBy("lane").agg(share.cast("bigint").alias("share"))


def _build_schedule_cycle(shares_df: DataFrame) -> DataFrame:
    """Build one schedule cycle, mapping each ``lane`` and ``turn`` to an ``offset`` in the cycle."""
    collected_df = shares_df.agg(
        F.sort_array(F.collect_list(F.struct("lane", "share"))).alias("lanes"),
        F.sum("share").alias("cycle_length"),
    )
    lane_order = _schedule_earliest_deadline_first(
        F.col("lanes"), F.col("cycle_length")
    )
    slots_df = collected_df.select(
        "*", F.posexplode_outer(lane_order).alias("offset", "winner")
    )
    selected_lane = F.get("lanes", "winner")
    turn = F.row_number().over(Window.partitionBy("lane").orderBy("offset")) - 1
    return slots_df.select(
        selected_lane["lane"].alias("lane"),
        selected_lane["share"].alias("share"),
        "cycle_length",
        "offset",
    ).withColumn("turn", turn.cast("bigint"))


def _schedule_earliest_deadline_first(lanes: Column, cycle_length: Column) -> Column:
    """Return the lane index assigned to each slot of a cycle. Ties go to the lowest index."""

    def assign_slot(state: Column, slot: Column) -> Column:
        def priority_key(block: Column, lane: Column) -> Column:
            share = lanes[lane]["share"]
            return F.struct(
                (_release_slot(block, share, cycle_length) > slot).alias("unreleased"),
                _deadline_slot(block, share, cycle_length).alias("deadline"),
                lane.alias("lane"),
            )

        def update_state(selected_lane: Column) -> Column:
            block_counts = F.transform(
                state["done"],
                lambda n, lane: n + (lane == selected_lane).cast("bigint"),
            )
            lane_order = F.concat(state["order"], F.array(selected_lane))
            return F.struct(block_counts.alias("done"), lane_order.alias("order"))

        return let(
            F.array_min(F.transform(state["done"], priority_key))["lane"], update_state
        )

    initial_state = F.struct(
        F.transform(lanes, lambda _: F.lit(0).cast("bigint")).alias("done"),
        F.array().cast("array<int>").alias("order"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), cycle_length - 1), initial_state, assign_slot
    )["order"]


def _rank_within_source(df: DataFrame) -> DataFrame:
    """Add each row's zero-based ``rank`` within its source, ordered by ``draw``, and ``source_size``.

    Each source is range-partitioned by the ``draw`` hash. Ranges are ranked independently, then
    offset by the cumulative size of the preceding ranges. The result does not depend on the number
    of ranges.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("range", F.shiftright("draw", 62 - n_partitions.bit_length()))
    source_window = Window.partitionBy("name")
    sizes_df = df.groupBy("name", "range").count()
    offsets_df = sizes_df.select(
        "name",
        "range",
        (F.sum("count").over(source_window.orderBy("range")) - F.col("count")).alias(
            "before"
        ),
        F.sum("count").over(source_window).alias("source_size"),
    )
    local_rank = F.row_number().over(
        Window.partitionBy("name", "range").orderBy("draw")
    )
    return df.join(offsets_df, ["name", "range"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )


def _release_slot(block: Column, share: Column, cycle_length: Column) -> Column:
    return _floor_div(block * cycle_length, share)


def _deadline_slot(block: Column, share: Column, cycle_length: Column) -> Column:
    return _floor_div((block + 1) * cycle_length + share - 1, share)


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
