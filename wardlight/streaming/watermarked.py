"""Watermarked streaming operators that keep their state in Spark's state store.

They store no history and never revise a result, but they drop rows that arrive more than ``delay``
behind the latest event time, and they delay every result by that long.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from wardlight.operators.timeline import Timeline

# Takes a key's next rows, sorted, and its state (initially None). Returns detections and new state.
DetectorStep = Callable[[pd.DataFrame, object], tuple[pd.DataFrame, object]]


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def apply_watermark(
    stream_df: DataFrame, time_col: str, delay: timedelta, identity: Sequence[str] = ()
) -> DataFrame:
    """Set the watermark and deduplicate on the ``identity`` columns, if any are given."""
    watermarked_df = stream_df.withWatermark(time_col, _format_interval(delay))
    return (
        watermarked_df.dropDuplicatesWithinWatermark(list(identity))
        if identity
        else watermarked_df
    )


def aggregate_tumbling_windows(
    stream_df: DataFrame,
    timeline: Timeline,
    window_duration: timedelta,
    **aggregates: Column,
) -> DataFrame:
    """Emit one final row per key and epoch-aligned window once the watermark passes its end."""
    agg_exprs = (value.alias(name) for name, value in aggregates.items())
    windowed_df = stream_df.groupBy(
        *timeline.keys, F.window(timeline.time, _format_interval(window_duration))
    ).agg(*agg_exprs)
    return windowed_df.select(
        *timeline.keys, F.col("window.start").alias("period_start"), *aggregates
    )


def detect_in_order(
    stream_df: DataFrame,
    timeline: Timeline,
    detector: DetectorStep,
    schema: StructType | str,
    state_ttl: timedelta,
) -> DataFrame:
    """Run a stateful Python detector on each key's rows, in order, as the watermark passes them.

    Rows are deduplicated on the timeline's sort columns, and a key's state expires after it has been
    idle for ``state_ttl``. An arbitrary detector must run sequentially, so a single task processes
    all of a key's rows in a micro-batch: choose keys that avoid skew.
    """
    order_cols = ["_micros", *timeline.ties]
    ttl_millis = state_ttl // timedelta(milliseconds=1)

    def process_group(
        _: tuple, batches: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator:
        buffered_pdf, detector_state = (
            pickle.loads(group_state.get[0])
            if group_state.exists
            else (pd.DataFrame(), None)
        )
        chunks = [chunk for chunk in (buffered_pdf, *batches) if len(chunk)]
        if not chunks:
            group_state.remove()
            return
        pdf = (
            pd.concat(chunks)
            .drop_duplicates(order_cols)
            .sort_values(order_cols, ignore_index=True)
        )
        watermark = group_state.getCurrentWatermarkMs()
        is_ready = pdf["_micros"] < watermark * 1000
        if is_ready.any():
            detections, detector_state = detector(
                pdf[is_ready].drop(columns="_micros"), detector_state
            )
            yield detections
        buffered_pdf = pdf[~is_ready]
        group_state.update((pickle.dumps((buffered_pdf, detector_state)),))
        timeout_millis = (
            buffered_pdf["_micros"].min() // 1000
            if len(buffered_pdf)
            else watermark + ttl_millis
        )
        group_state.setTimeoutTimestamp(int(timeout_millis))

    return (
        stream_df.withColumn("_micros", timeline.clock)
        .groupBy(*timeline.keys)
        .applyInPandasWithState(
            process_group,
            schema,
            "saved binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
