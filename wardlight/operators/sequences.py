"""Sequence pattern matching: a row followed by others, skipping non-matching rows in between.

No operator enumerates all pairs of rows, so a dense key costs no more per row than a sparse one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import MICROSECOND, micros
from wardlight.operators.chains import select_greedy_chain
from wardlight.operators.running import (
    RunningAggregate,
    prefix_scan,
    with_running_aggregates,
)
from wardlight.operators.sorted_groups import map_sorted_groups
from wardlight.operators.timeline import (
    BLOCK_COLUMN,
    IS_PRIMARY_COLUMN,
    Timeline,
    assign_lookahead_blocks,
)
from wardlight.session import materialize

_MAX_TIEBREAKER = 2**63 - 1
_MAX_LOOKAHEAD_SLICES = 6


def match_sequence(
    df: DataFrame,
    timeline: Timeline,
    steps: Sequence[Column],
    within: timedelta | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Match a sequence from every row that satisfies the first step; matches may overlap.

    Each subsequent step matches the key's next row that satisfies it. Returns the starting rows
    plus ``later``, an array with the ordering and ``carry`` columns of each subsequent step.
    ``later`` is null if a step is unmatched or the last is more than ``within`` after the start.
    """
    if len(steps) < 2:
        raise ValueError("a sequence needs at least two steps")
    columns = df.columns
    df = df.filter(reduce(or_, steps))
    # With a short time limit, overlapping blocks match all steps in one sort instead of one scan each.
    use_blocks = (
        within is not None and within <= _MAX_LOOKAHEAD_SLICES * timeline.slice_for(df)
    )
    if use_blocks:
        df = assign_lookahead_blocks(df, timeline, within)

    # Process the steps in reverse, giving each row the earliest match of the remaining steps after it.
    current_row = F.array(F.struct(*timeline.order, *carry))
    for i, step in enumerate(reversed(steps[1:])):
        suffix = F.concat(current_row, "later") if i else current_row
        earliest_suffix = RunningAggregate(
            F.min, F.when(step, suffix), backward=True, exclusive=True
        )
        if use_blocks:
            block_cols = [BLOCK_COLUMN, *timeline.keys]
            df = prefix_scan(
                df, block_cols, timeline.order, [], {"later": earliest_suffix}
            )
        else:
            df = with_running_aggregates(
                materialize(df), timeline, later=earliest_suffix
            )

    df = df.filter(IS_PRIMARY_COLUMN) if use_blocks else df
    later_steps = F.col("later")
    if within is not None:
        elapsed = (
            F.unix_micros(F.element_at(later_steps, -1)[timeline.time]) - timeline.clock
        )
        later_steps = F.when(elapsed <= micros(within), later_steps)
    return df.filter(steps[0]).select(*columns, later_steps.alias("later"))


def match_non_overlapping_sequence(
    df: DataFrame,
    timeline: Timeline,
    steps: Sequence[Column],
    within: timedelta,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`match_sequence`, but allow only one match in progress per key at a time.

    The next match can start after the current one's last step, or once ``within`` has elapsed.
    Timed-out and incomplete matches have a null ``later``. The timeline must have exactly one
    integer tiebreaker.
    """
    (tiebreaker,) = timeline.ties
    candidates_df = materialize(match_sequence(df, timeline, steps, within, carry))
    last_step = F.element_at("later", -1)
    blocks_until = (
        F.coalesce(
            F.unix_micros(last_step[timeline.time]), timeline.clock + micros(within)
        ),
        F.coalesce(last_step[tiebreaker], F.lit(_MAX_TIEBREAKER)),
    )
    position = timeline.clock, F.col(tiebreaker)
    return select_greedy_chain(
        candidates_df, timeline, position, blocks_until, micros(within)
    )


def _find_next_higher(
    values: np.ndarray, min_increase: np.ndarray, source_ids: np.ndarray
) -> np.ndarray:
    """Find each row's next row from a different source that is at least ``min_increase`` higher.

    Returns row indices, with ``len(values)`` for no match. Level ``k`` of a segment tree stores,
    for every ``2**k`` rows, the maximum value, its source and the maximum from any other source.
    The search is vectorised: all rows ascend to the first segment containing a match, and then
    descend into it.
    """
    num_rows = len(values)
    padding = (0, (1 << num_rows.bit_length()) - num_rows)
    leaves = np.pad(values, padding, constant_values=-np.inf)
    tree = [(leaves, np.pad(source_ids, padding), np.full(len(leaves), -np.inf))]
    while len(tree[-1][0]) > 2:
        max_value, max_source, other_max = (array.reshape(-1, 2) for array in tree[-1])
        parent_source = np.where(
            max_value[:, 0] >= max_value[:, 1], max_source[:, 0], max_source[:, 1]
        )
        tree.append(
            (
                max_value.max(1),
                parent_source,
                np.where(
                    max_source == parent_source[:, None], other_max, max_value
                ).max(1),
            )
        )

    cursor = np.arange(1, num_rows + 1)
    match_level = np.full(num_rows, -1)

    def probe_and_advance(level: int, indices: np.ndarray) -> np.ndarray:
        max_value, max_source, other_max = (
            array[cursor[indices] >> level] for array in tree[level]
        )
        with np.errstate(all="ignore"):
            has_match = (
                np.where(max_source == source_ids[indices], other_max, max_value)
                - values[indices]
                >= min_increase[indices]
            )
        cursor[indices[~has_match]] += 1 << level
        return indices[has_match]

    for level in range(len(tree)):
        match_level[
            probe_and_advance(
                level, np.flatnonzero((match_level < 0) & (cursor >> level & 1 == 1))
            )
        ] = level
    for level in reversed(range(len(tree))):
        probe_and_advance(level, np.flatnonzero(match_level > level))
    return np.minimum(cursor, num_rows)


def match_first_increase(
    df: DataFrame,
    timeline: Timeline,
    value: Column,
    min_increase: Column,
    within: timedelta,
    distinct_col: str | None = None,
) -> DataFrame:
    """Pair each row with its key's next row whose ``value`` is at least ``min_increase`` higher.

    The second row must be at most ``within`` later and, if ``distinct_col`` is given, differ in
    that column. Negate the value to detect a decrease. ``min_increase`` must be constant within a
    key, and the timeline must have exactly one integer tiebreaker that is unique within a key.
    The two rows are returned as the structs ``first`` and ``second``.
    """
    (tiebreaker,) = timeline.ties
    within_micros = within // MICROSECOND

    def find_pairs(block: pa.Table, group_ids: np.ndarray) -> pa.Table:
        columns = ("_at", "_level", "_rise", IS_PRIMARY_COLUMN)
        times, values, thresholds, is_primary = (
            block[name].to_numpy() for name in columns
        )
        source_ids = (
            block["_origin"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        second_idx = _find_next_higher(values, thresholds, source_ids)
        first_idx = np.flatnonzero(
            is_primary & (np.append(group_ids, -1)[second_idx] == group_ids)
        )
        first_idx = first_idx[
            times[second_idx[first_idx]] - times[first_idx] <= within_micros
        ]
        records = block["_row"]
        return pa.table(
            {
                "first": records.take(first_idx),
                "second": records.take(second_idx[first_idx]),
            }
        )

    blocks_df = assign_lookahead_blocks(
        df.filter(~F.isnan(value) & value.isNotNull()), timeline, within
    )
    keyed_df = blocks_df.select(
        timeline.key_text.alias("_key"),
        BLOCK_COLUMN,
        timeline.clock.alias("_at"),
        tiebreaker,
        value.cast("double").alias("_level"),
        min_increase.cast("double").alias("_rise"),
        F.to_json(F.struct(distinct_col or tiebreaker)).alias("_origin"),
        IS_PRIMARY_COLUMN,
        F.struct(*df.columns).alias("_row"),
    )
    schema = keyed_df.select(
        F.col("_row").alias("first"), F.col("_row").alias("second")
    ).schema
    return map_sorted_groups(
        keyed_df, [BLOCK_COLUMN, "_key"], ["_at", tiebreaker], find_pairs, schema
    )
