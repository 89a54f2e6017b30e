"""Greedy chain selection: keep a row, skip the rows it blocks, keep the next, and so on.

Throttling, anchored batching and non-overlapping matching all follow this pattern. Each selection
depends on the previous one, but a hot key is still processed in parallel:

1. For each row at which the chain could enter a time slice, compute the position up to which the
   chain would be blocked when it exits that slice.
2. Those entry rows form a smaller instance of the same problem. Solve it recursively with wider
   slices until a key's remaining rows fit in a single task.
3. Traverse the chain within each slice, starting from its actual entry row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import Duration, micros
from wardlight.operators.sorted_groups import map_sorted_groups
from wardlight.operators.timeline import Timeline
from wardlight.session import materialize, materialize_with_metrics

# Maximum number of rows at the top recursion level. Tuning only; it does not affect results.
MAX_TOP_LEVEL_ROWS_SETTING = "spark.wardlight.chainTopRows"

# Each level uses slices 16 times as wide, leaving about a sixteenth of a dense key's rows.
_BITS_PER_LEVEL = 4
_START = ["_at", "_tie"]
_END = ["_until", "_until_tie"]


def _encode_sort_keys(
    spans: pa.Table, group: np.ndarray, columns: list[str]
) -> np.ndarray:
    """Encode each group ID and position as an order-preserving byte string."""
    key_parts = np.stack([group, *(spans[name].to_numpy() for name in columns)], axis=1)
    return (key_parts ^ np.iinfo(np.int64).min).astype(">i8").view("S24").ravel()


def _find_successors(spans: pa.Table, group: np.ndarray) -> np.ndarray:
    """Return the index of the next span in the group that each span does not block, else its own."""
    next_idx = _encode_sort_keys(spans, group, _START).searchsorted(
        _encode_sort_keys(spans, group, _END), "right"
    )
    return np.where(
        np.append(group, -1)[next_idx] == group, next_idx, np.arange(len(group))
    )


def _traverse_chains(
    spans: pa.Table, group: np.ndarray, is_selected: np.ndarray
) -> pa.Table:
    """Follow chains from the selected spans by pointer jumping, doubling their length each pass."""
    successors = _find_successors(spans, group)
    while not is_selected[reached := successors[is_selected]].all():
        is_selected[reached] = True
        successors = successors[successors]
    return spans.filter(is_selected)


def _traverse_from_first_span(spans: pa.Table, group: np.ndarray) -> pa.Table:
    return _traverse_chains(spans, group, np.diff(group, prepend=-1) > 0)


def _traverse_from_entry_markers(spans: pa.Table, group: np.ndarray) -> pa.Table:
    """Follow the chain through each slice. A marker row sorts directly after the entry span."""
    is_marker = spans["_is_mark"].to_numpy()
    return _traverse_chains(
        spans.filter(~is_marker), group[~is_marker], np.roll(is_marker, -1)[~is_marker]
    )


def _summarise_slices(spans: pa.Table, group: np.ndarray) -> pa.Table:
    """Return each slice's candidate entry spans, extended to where their chain ends in the slice."""
    exit_idx = _find_successors(spans, group)
    while not np.array_equal(next_exit_idx := exit_idx[exit_idx], exit_idx):
        exit_idx = next_exit_idx
    may_be_blocked = spans["_step"].to_numpy() == spans["_slice"].to_numpy()
    is_entry = (np.diff(group, prepend=-1) > 0) | np.roll(may_be_blocked, 1)
    entries = spans.filter(is_entry)
    exits = spans.take(exit_idx[is_entry])
    columns = spans.column_names
    return pa.table(
        {name: (exits if name in _END else entries)[name] for name in columns}
    )


def _select_chain_spans(
    spans: DataFrame, num_levels: int, slice_bits: int = _BITS_PER_LEVEL
) -> DataFrame:
    if not num_levels:
        return map_sorted_groups(
            spans, ["_key"], _START, _traverse_from_first_span, spans.schema
        )
    slice_cols = ["_slice", "_key"]
    sliced_df = spans.withColumn("_slice", F.col("_step").bitwiseAND(-1 << slice_bits))
    summaries_df = map_sorted_groups(
        sliced_df, slice_cols, _START, _summarise_slices, sliced_df.schema
    )
    entries_df = _select_chain_spans(
        materialize(summaries_df.drop("_slice")),
        num_levels - 1,
        slice_bits + _BITS_PER_LEVEL,
    )
    markers_df = entries_df.withColumn("_is_mark", F.lit(True))
    marked_df = spans.withColumn("_is_mark", F.lit(False)).union(markers_df)
    marked_df = marked_df.withColumn(
        "_slice", F.col("_step").bitwiseAND(-1 << slice_bits)
    )
    order_by = [*_START, "_is_mark"]
    selected_df = map_sorted_groups(
        marked_df, slice_cols, order_by, _traverse_from_entry_markers, marked_df.schema
    )
    return selected_df.select(spans.columns)


def select_greedy_chain(
    df: DataFrame,
    timeline: Timeline,
    position: tuple[Column, Column],
    blocks_until: tuple[Column, Column],
    max_span: Column,
    row_count: int | None = None,
) -> DataFrame:
    """Keep each key's first row, then the first row that it does not block, and so on.

    ``position`` is an integer (time, tiebreaker) pair; rows at the same position are kept or
    skipped together. A kept row blocks all positions up to and including ``blocks_until``, which
    is at most ``max_span`` ahead. ``max_span`` must be positive and constant within a key. ``df``
    is read several times, so it should be materialised; passing ``row_count`` saves one pass.
    """
    bounds = zip(
        [*_START, *_END], (bound.cast("long") for bound in (*position, *blocks_until))
    )
    keyed_df = df.withColumns({"_key": timeline.key_text, **dict(bounds)})
    start = F.col("_at")
    step = F.call_function("div", start, max_span) - (start % max_span < 0).cast("long")
    spans = keyed_df.select("_key", step.alias("_step"), *_START, *_END).distinct()

    max_top_level_rows = int(
        df.sparkSession.conf.get(MAX_TOP_LEVEL_ROWS_SETTING, "500000")
    )
    row_count = df.count() if row_count is None else row_count
    num_levels = 0
    while row_count >> (num_levels * _BITS_PER_LEVEL) > max_top_level_rows:
        num_levels += 1
    return keyed_df.join(
        _select_chain_spans(spans, num_levels), ["_key", *_START], "left_semi"
    ).select(df.columns)


def throttle(df: DataFrame, timeline: Timeline, min_gap: Duration) -> DataFrame:
    """Keep each key's first row, then each row at least ``min_gap`` after the last kept row.

    ``min_gap`` may be a column that is constant within a key. A null or zero gap keeps every row,
    and a negative gap keeps none.
    """
    event_time = timeline.clock
    min_gap = F.coalesce(micros(min_gap), F.lit(0))
    if timeline.millis:
        event_time = F.col(timeline.millis).cast("long")
        min_gap = F.call_function("div", min_gap + F.pmod(-min_gap, 1000), F.lit(1000))
    df, metrics = materialize_with_metrics(df, size=F.count_if(min_gap > 0))
    blocks_until = F.coalesce(
        F.try_add(event_time, min_gap - 1), F.lit(np.iinfo(np.int64).max)
    )
    selected_df = select_greedy_chain(
        df.filter(min_gap > 0),
        timeline,
        (event_time, F.lit(0)),
        (blocks_until, F.lit(0)),
        min_gap,
        metrics["size"],
    )
    first_row = F.min_by(F.struct(*df.columns), F.struct(*timeline.order)).alias(
        "_first"
    )
    throttled_df = (
        selected_df.groupBy(*timeline.keys, event_time)
        .agg(first_row)
        .select("_first.*")
    )
    return throttled_df.unionByName(df.filter(min_gap == 0))
