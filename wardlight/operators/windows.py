"""Sliding and tumbling window aggregations over a timeline.

A sliding window returns one result per row; a tumbling window returns one per batch. To apply a
threshold, filter the window's result. To window by arrival time, use a timeline whose time column
is the arrival timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.times import (
    Duration,
    floor_to_multiple,
    micros,
    period_start,
    add_duration,
)
from wardlight.operators.chains import throttle
from wardlight.operators.running import (
    RunningAggregate,
    running_count,
    prefix_scan,
    range_partitioned_scan,
    with_running_aggregates,
)
from wardlight.operators.timeline import (
    BLOCK_COLUMN,
    IS_PRIMARY_COLUMN,
    Timeline,
    assign_overlapping_blocks,
)

MEASURE_FUNCTIONS = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}

# A function name from MEASURE_FUNCTIONS and the column to aggregate. Nulls are ignored.
Measure = tuple[str, Column]

_ROWS_PER_BLOCK = 4096


def row_count() -> Measure:
    """Return a measure that counts the rows in a window."""
    return "count", F.lit(1)


def to_running_aggregates(
    measures: Mapping[str, Measure],
) -> dict[str, RunningAggregate]:
    """Convert measures to running aggregates: a count and a sum for an average, otherwise one."""
    running_aggs = {}
    for name, (function, value) in measures.items():
        if function not in MEASURE_FUNCTIONS:
            raise ValueError(f"unknown window measure {function!r}")
        if function in ("count", "avg"):
            running_aggs[f"_count_{name}"] = running_count(value.isNotNull())
        if function != "count":
            agg_func = F.sum if function == "avg" else MEASURE_FUNCTIONS[function]
            running_aggs[f"_{function}_{name}"] = RunningAggregate(agg_func, value)
    return running_aggs


def finalize_measures(measures: Mapping[str, Measure]) -> dict[str, Column]:
    """Compute the final measures from the columns defined by :func:`to_running_aggregates`."""
    results = {
        name: F.col(f"_{function}_{name}") for name, (function, _) in measures.items()
    }
    for name, (function, _) in measures.items():
        if function == "avg":
            results[name] = F.try_divide(results[name], f"_count_{name}")
    return results


def sliding_time_window(
    df: DataFrame, timeline: Timeline, length: Duration, **measures: Measure
) -> DataFrame:
    """Add measures over the rows in ``(time - length, time]``, up to and including each row.

    Time is partitioned into blocks of one window length, so a window is a prefix of its own block
    plus a suffix of the previous block. Each row is duplicated at its expiry time, one block
    later. A forward scan of the arrivals and a backward scan of the expirations then give the two
    partial aggregates. The cost is independent of the number of rows per window, and nothing is
    subtracted, so a very large value leaves no residual rounding error. ``length`` may be a
    positive column that is constant within a key.
    """
    if isinstance(length, timedelta) and length <= timedelta(0):
        raise ValueError("a window needs a positive length")
    is_arrival = F.col("_arrives")
    partial_aggs = to_running_aggregates(measures)
    scan_aggs = {}
    for name, agg in partial_aggs.items():
        scan_aggs[f"_recent{name}"] = replace(agg, value=F.when(is_arrival, agg.value))
        scan_aggs[f"_older{name}"] = replace(
            agg, value=F.when(~is_arrival, agg.value), backward=True
        )

    event_micros = timeline.clock + F.when(is_arrival, 0).otherwise(micros(length))
    events_df = df.withColumn("_arrives", F.explode(F.lit([True, False]))).select(
        *timeline.keys,
        *(
            F.when(is_arrival, F.col(c)).alias(c)
            for c in df.columns
            if c not in timeline.keys
        ),
        *(agg.value.alias(name) for name, agg in scan_aggs.items()),
        floor_to_multiple(event_micros, micros(length)).alias(BLOCK_COLUMN),
        event_micros.alias("_at"),
        is_arrival,
    )
    partition_cols = [BLOCK_COLUMN, *timeline.keys]
    order_cols = ["_at", "_arrives", *timeline.ties]
    event_aggs = {
        name: replace(agg, value=F.col(name)) for name, agg in scan_aggs.items()
    }
    if timeline.is_crowded(df):
        scanned_df = range_partitioned_scan(
            events_df, partition_cols, order_cols, event_aggs
        )
    else:
        slice_width = timeline.slice_for(df)
        fits_in_slice = isinstance(length, timedelta) and length <= slice_width
        slices = (
            []
            if fits_in_slice
            else [floor_to_multiple(F.col("_at"), micros(slice_width))]
        )
        scanned_df = prefix_scan(
            events_df, partition_cols, order_cols, slices, event_aggs
        )
    merged_cols = {
        name: agg.merge(F.col(f"_recent{name}"), F.col(f"_older{name}"))
        for name, agg in partial_aggs.items()
    }
    measure_cols = (
        value.alias(name) for name, value in finalize_measures(measures).items()
    )
    return (
        scanned_df.filter(is_arrival)
        .withColumns(merged_cols)
        .select(*df.columns, *measure_cols)
    )


def detect_bursts(
    df: DataFrame, timeline: Timeline, length: Duration, limit: int | Column, name: str
) -> DataFrame:
    """Return rows whose sliding window count, added as column ``name``, is at least ``limit``."""
    counted_df = sliding_time_window(df, timeline, length, **{name: row_count()})
    return counted_df.filter(F.col(name) >= limit)


def join_window_measures(
    probe_df: DataFrame,
    df: DataFrame,
    timeline: Timeline,
    length: timedelta,
    **measures: Measure,
) -> DataFrame:
    """Add measures to each probe row over same-key rows of ``df`` in ``(time - length, time]``.

    Avoids a range join by unioning both inputs into one sliding window. Probe rows sort after
    the rows of ``df`` that have the same timestamp.
    """
    is_probe = F.col("_is_probe")
    inputs = {f"_input_{name}": value for name, (_, value) in measures.items()}
    inputs_df = df.select(
        *timeline.keys, timeline.time, *(v.alias(n) for n, v in inputs.items())
    )
    union_df = probe_df.withColumn("_is_probe", F.lit(True)).unionByName(
        inputs_df.withColumn("_is_probe", F.lit(False)), allowMissingColumns=True
    )
    input_measures = {
        name: (function, F.col(f"_input_{name}"))
        for name, (function, _) in measures.items()
    }
    windowed_df = sliding_time_window(
        union_df, replace(timeline, ties=["_is_probe"]), length, **input_measures
    )
    return windowed_df.filter(is_probe).select(*probe_df.columns, *measures)


def sliding_count_window(
    df: DataFrame, timeline: Timeline, size: int, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row and the ``size - 1`` preceding rows."""
    if size < 1:
        raise ValueError("a window needs a positive size")
    numbered_df = with_running_aggregates(df, timeline, _number=running_count())
    blocks_df = assign_overlapping_blocks(
        numbered_df, F.col("_number"), max(_ROWS_PER_BLOCK, size), size - 1
    )
    window = (
        Window.partitionBy(BLOCK_COLUMN, *timeline.keys)
        .orderBy("_number")
        .rowsBetween(1 - size, 0)
    )
    windowed_df = blocks_df.withColumns(
        {name: value.over(window) for name, value in aggregates.items()}
    )
    return windowed_df.filter(IS_PRIMARY_COLUMN).select(*df.columns, *aggregates)


def tumbling_window(
    df: DataFrame, timeline: Timeline, length: timedelta, **aggregates: Column
) -> DataFrame:
    """Aggregate by key and epoch-aligned period, identified by ``period_start``."""
    period = period_start(timeline.time, length).alias("period_start")
    return df.groupBy(*timeline.keys, period).agg(*_alias_aggregates(aggregates))


def tumbling_count_window(
    df: DataFrame, timeline: Timeline, size: int, **aggregates: Column
) -> DataFrame:
    """Aggregate each key's rows in batches of ``size`` consecutive rows.

    ``batch_no`` is zero-based, and ``is_closed`` is false for an incomplete final batch.
    """
    if size < 1:
        raise ValueError("a batch needs a positive size")
    numbered_df = with_running_aggregates(df, timeline, _number=running_count())
    batch_no = F.expr(f"(_number - 1) div {size}").alias("batch_no")
    is_closed = (F.count("*") == size).alias("is_closed")
    return numbered_df.groupBy(*timeline.keys, batch_no).agg(
        is_closed, *_alias_aggregates(aggregates)
    )


def event_anchored_window(
    df: DataFrame, timeline: Timeline, length: timedelta, **aggregates: Column
) -> DataFrame:
    """Aggregate over windows that start at an event instead of at a fixed time boundary.

    The first row at least ``length`` after ``anchor_ts`` closes the window, at ``closed_ts``, and
    anchors the next. ``closed_ts`` is null for a key's last window.
    """
    timestamps_df = df.select(*timeline.keys, timeline.time)
    anchors_df = throttle(timestamps_df, replace(timeline, ties=()), length).select(
        timeline.key.alias("_key"), F.col(timeline.time).alias("anchor_ts")
    )
    # Partitioning by key alone is safe: a key has at most one anchor per window length,
    # regardless of its row count.
    next_anchor_ts = F.lead("anchor_ts").over(
        Window.partitionBy("_key").orderBy("anchor_ts")
    )
    width = micros(length)
    windows_df = assign_overlapping_blocks(
        anchors_df.withColumn("closed_ts", next_anchor_ts),
        F.unix_micros("anchor_ts"),
        width,
        width,
    )
    keyed_df = df.withColumns(
        {"_key": timeline.key, BLOCK_COLUMN: floor_to_multiple(timeline.clock, width)}
    )
    joined_df = keyed_df.join(windows_df, ["_key", BLOCK_COLUMN]).filter(
        (timeline.clock - F.unix_micros("anchor_ts")).between(0, width - 1)
    )
    return joined_df.groupBy(*timeline.keys, "anchor_ts", "closed_ts").agg(
        *_alias_aggregates(aggregates)
    )


def time_window_events(
    df: DataFrame, timeline: Timeline, length: timedelta
) -> DataFrame:
    """Emit each row as it enters a time window (``phase`` "current") and leaves it ("expired")."""
    current_row = F.struct(*df.columns)
    return _emit_window_events(
        df, df.columns, timeline, current_row, add_duration(timeline.time, length)
    )


def count_window_events(df: DataFrame, timeline: Timeline, size: int) -> DataFrame:
    """Emit each row as it enters a count window and when it is evicted ``size`` rows later."""
    windowed_df = sliding_count_window(
        df,
        timeline,
        size + 1,
        _held=F.count("*"),
        _oldest=F.first(F.struct(*df.columns)),
    )
    evicted_row = F.when(F.col("_held") > size, F.col("_oldest"))
    return _emit_window_events(
        windowed_df, df.columns, timeline, evicted_row, F.col(timeline.time)
    )


def _emit_window_events(
    df: DataFrame,
    columns: list[str],
    timeline: Timeline,
    expired_row: Column,
    expires_at: Column,
) -> DataFrame:
    def build_event(phase: str, row: Column, emitted_at: Column) -> Column:
        return F.struct(
            row.alias("row"),
            F.lit(phase).alias("phase"),
            emitted_at.alias("emitted_at"),
        )

    current_event = build_event("current", F.struct(*columns), F.col(timeline.time))
    events_df = df.select(
        F.inline(
            F.array(current_event, build_event("expired", expired_row, expires_at))
        )
    )
    return events_df.filter(F.col("row").isNotNull()).select(
        "row.*", "phase", "emitted_at"
    )


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in aggregates.items()]
