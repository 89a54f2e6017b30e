"""Streaming views for windows, patterns and throttles.

Each view pairs the batch logic with the range of rows that a new row can affect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import Duration, micros
from wardlight.operators import sequences, windows
from wardlight.operators.chains import throttle
from wardlight.operators.running import RunningAggregate, with_running_aggregates
from wardlight.operators.timeline import Timeline
from wardlight.operators.windows import Measure
from wardlight.streaming.views import RESTART_COLUMN, RunningView, WindowedView


def _first_row_aggregates(timeline: Timeline) -> dict[str, Column]:
    """Return aggregates for the ordering columns of a window's first row, as ``first_<column>``."""
    return {
        f"first_{name}": F.min_by(name, F.struct(*timeline.order))
        for name in timeline.order
    }


def sliding_time(
    timeline: Timeline, length: Duration, **measures: Measure
) -> WindowedView:
    """Build a view of measures over a sliding time window of ``length`` ending at each row."""
    return WindowedView(
        lambda df: windows.sliding_time_window(df, timeline, length, **measures),
        timeline.keys,
        before=length,
    )


def sliding_count(timeline: Timeline, size: int, **aggregates: Column) -> RunningView:
    """Build a view of aggregates over a sliding window of ``size`` rows ending at each row."""
    first_row_aggs = _first_row_aggregates(timeline)
    return RunningView(
        lambda df: windows.sliding_count_window(
            df, timeline, size, **first_row_aggs, **aggregates
        ),
        timeline.keys,
        timeline.order,
        needs_from=list(first_row_aggs),
    )


def build_tumbling_view(
    timeline: Timeline, length: timedelta, **aggregates: Column
) -> WindowedView:
    """Build a view of aggregates per epoch-aligned window, timestamped by ``period_start``."""
    return WindowedView(
        lambda df: windows.tumbling_window(df, timeline, length, **aggregates),
        timeline.keys,
        cell=length,
    )


def build_count_batch_view(
    timeline: Timeline, size: int, **aggregates: Column
) -> RunningView:
    """Build a view of aggregates per ``size`` consecutive rows, timestamped by ``first_<time>``."""
    first_row_aggs = _first_row_aggregates(timeline)
    batch_no = F.col("batch_no") + F.zeroifnull(f"{RESTART_COLUMN}.batch_no")
    return RunningView(
        lambda df: windows.tumbling_count_window(
            df, timeline, size, **first_row_aggs, **aggregates
        ),
        timeline.keys,
        timeline.order,
        position=list(first_row_aggs),
        resume=lambda replayed_df: replayed_df.withColumn("batch_no", batch_no),
    )


def build_anchored_batch_view(
    timeline: Timeline, length: timedelta, **aggregates: Column
) -> RunningView:
    """Build a view of aggregates per event-anchored window, timestamped by ``anchor_ts``."""
    return RunningView(
        lambda df: windows.event_anchored_window(df, timeline, length, **aggregates),
        timeline.keys,
        [timeline.time],
        position=["anchor_ts"],
    )


def cumulative(timeline: Timeline, **aggregates: RunningAggregate) -> RunningView:
    """Build a view of running aggregates up to and including each row.

    ``before_<name>`` holds the same aggregate excluding the current row.
    """
    exclusive_aggs = {
        f"before_{name}": replace(agg, exclusive=True)
        for name, agg in aggregates.items()
    }

    def merge_prior_state(replayed_df: DataFrame) -> DataFrame:
        return replayed_df.withColumns(
            {
                column: agg.merge(
                    F.col(f"{RESTART_COLUMN}.before_{name}"), F.col(column)
                )
                for name, agg in aggregates.items()
                for column in (name, f"before_{name}")
            }
        )

    return RunningView(
        lambda df: with_running_aggregates(
            df, timeline, **aggregates, **exclusive_aggs
        ),
        timeline.keys,
        timeline.order,
        resume=merge_prior_state,
    )


def sequence(
    timeline: Timeline, steps: Sequence[Column], within: timedelta
) -> WindowedView:
    """Build a view of possibly overlapping sequence matches, each reported at its first row."""
    return WindowedView(
        lambda df: sequences.match_sequence(df, timeline, steps, within),
        timeline.keys,
        after=within,
    )


def attempts(
    timeline: Timeline, steps: Sequence[Column], within: timedelta
) -> RunningView:
    """Build a view of non-overlapping sequence match attempts, each reported at its first row."""
    return RunningView(
        lambda df: sequences.match_non_overlapping_sequence(
            df, timeline, steps, within
        ),
        timeline.keys,
        timeline.order,
        memory=within,
    )


def build_value_increase_view(
    timeline: Timeline,
    value: Column,
    by: Column,
    within: timedelta,
    other: str | None = None,
) -> WindowedView:
    """Build a view of rows followed by a higher ``value`` within the time limit.

    The ``second`` column holds the first subsequent row that qualifies.
    """

    def match_increases(df: DataFrame) -> DataFrame:
        pairs_df = sequences.match_first_increase(
            df, timeline, value, by, within, other
        )
        return pairs_df.select("first.*", "second")

    return WindowedView(match_increases, timeline.keys, after=within)


def build_throttled_view(timeline: Timeline, gap: Duration) -> RunningView:
    """Build a view of the rows that pass a throttle.

    An emitted row only suppresses later rows for one ``gap``, so replays are short.
    """
    return RunningView(
        lambda df: throttle(df, timeline, gap),
        timeline.keys,
        timeline.order,
        memory=F.greatest(micros(gap), F.lit(0)),
    )
