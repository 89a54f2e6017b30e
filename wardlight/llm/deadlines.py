"""Earliest-deadline-first scheduling of any number of blocks, without iterating over turns.

A block never waits for a lower-priority block. The higher-priority half of the blocks therefore
gets exactly the turns (time slots) at which one of them is pending, regardless of their relative
order, and a running sum identifies those turns. The lower-priority half gets the remaining turns.
Splitting both halves recursively assigns each block its turn.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.steps import stored
from wardlight.session import materialize, new_scratch_path, temporaries

# Each group of 2 ** _TASK_BITS blocks is finished in one task. The size does not affect the result.
_TASK_BITS = 14
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + b,
    F.min: F.least,
    F.max: F.greatest,
}


def assign_turns(blocks: DataFrame) -> DataFrame:
    """Replace each block's ``release`` and ``deadline`` with its scheduled ``turn``.

    Each turn, starting from 0, is assigned to the released block with the earliest deadline, or is
    left idle if there is none. The other columns must form a unique key and are used to break ties.
    """
    spark = blocks.sparkSession
    key_cols = [name for name in blocks.columns if name not in ("release", "deadline")]
    with temporaries(spark):
        blocks = materialize(blocks.withColumn("group", F.lit(0)))
        blocks = materialize(_add_row_index(blocks, "priority", "deadline", *key_cols))
        num_bits = max(blocks.count() - 1, 0).bit_length()
        events = _events(blocks)
        for bit in reversed(range(_TASK_BITS, num_bits)):
            events = materialize(
                _assign_priority_bit(events, bit, _add_global_running_aggregate)
            )
        events = events.withColumn(
            "part", F.shiftright("priority", _TASK_BITS)
        ).repartition("part")
        for bit in reversed(range(min(num_bits, _TASK_BITS))):
            events = _assign_priority_bit(events, bit, _add_local_running_aggregate)
        turns = events.filter("is_turn").select("priority", "turn")
        result = blocks.join(turns, "priority").select(*key_cols, "turn")
        return stored(result, new_scratch_path(spark, "turns"))


def _events(blocks: DataFrame) -> DataFrame:
    """Return one event per block release and per non-idle turn, in chronological order."""
    queue = _add_row_index(
        blocks.select("group", "release", "priority"), "place", "release", "priority"
    )
    queue = _add_global_running_aggregate(
        queue, "empty", F.max, F.col("release") - F.col("place")
    )
    releases = blocks.selectExpr("release AS turn", "false AS is_turn", "priority")
    turns = queue.selectExpr(
        "place + empty AS turn", "true AS is_turn", "0L AS priority"
    )
    return _range_partition(releases.union(turns), "turn", "is_turn", "priority")


def _assign_priority_bit(
    events: DataFrame, bit: int, add_running_agg: Callable[..., DataFrame]
) -> DataFrame:
    """Set the next bit of each turn's block priority: 1 if no block with a 0 bit is pending."""
    delta = F.when(F.col("is_turn"), -1).otherwise(1 - F.getbit("priority", F.lit(bit)))
    grouped = events.withColumn("group", F.shiftright("priority", bit + 1))
    balances = add_running_agg(grouped, "balance", F.sum, delta)
    balances = add_running_agg(balances, "lowest", F.min, F.col("balance") - delta)
    bit_value = F.shiftleft((F.col("balance") < F.col("lowest")).cast("bigint"), bit)
    return balances.withColumn("priority", F.col("priority") + bit_value).select(
        events.columns
    )


def _range_partition(rows: DataFrame, *by: str) -> DataFrame:
    """Sort rows into range partitions, adding the partition ID ``part`` and sort key ``order``."""
    position_cols = {
        "part": F.spark_partition_id(),
        "order": F.monotonically_increasing_id(),
    }
    return materialize(rows.orderBy(*by).withColumns(position_cols))


def _add_row_index(rows: DataFrame, name: str, *by: str) -> DataFrame:
    numbered = _add_global_running_aggregate(
        _range_partition(rows, *by), name, F.sum, F.lit(1)
    )
    return numbered.withColumn(name, F.col(name) - 1)


def _add_local_running_aggregate(
    rows: DataFrame, name: str, aggregate: Callable, value: Column
) -> DataFrame:
    """Add the running aggregate of ``value`` within each group and partition."""
    window = Window.partitionBy("part", "group").orderBy("order")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(name, aggregate(value).over(window))


def _add_global_running_aggregate(
    rows: DataFrame, name: str, aggregate: Callable, value: Column
) -> DataFrame:
    """Like :func:`_add_local_running_aggregate`, but including the group's preceding partitions."""
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_totals = rows.groupBy("part", "group").agg(
        aggregate(value).alias("total")
    )
    prefix_totals = partition_totals.select(
        "part", "group", aggregate("total").over(preceding_window).alias("before")
    )
    local_df = _add_local_running_aggregate(
        rows.join(prefix_totals, ["part", "group"]), name, aggregate, value
    )
    return local_df.withColumn(
        name, _MERGE_FUNCTIONS[aggregate](F.col("before"), F.col(name))
    ).drop("before")
