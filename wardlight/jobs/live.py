"""Streaming jobs with a latency of seconds, at the cost of dropping lines over ``delay`` late.

They keep their state in Spark's state store and write to a plain Parquet directory.
"""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import MINUTE, SECOND
from wardlight.logs.behaviour import USER_TIMELINE, USER_KEYS
from wardlight.logs.hdfs_audit import parse_audit_lines
from wardlight.operators.timeline import Timeline
from wardlight.streaming import watermarked
from wardlight.streaming.runner import StreamRun


def _append_results(run: StreamRun, results: DataFrame) -> DataFrame:
    run.start(results.writeStream.format("parquet").option("path", run.output))
    return run.spark.read.schema(results.schema).parquet(run.output)


def count_live_messages(run: StreamRun, delay: timedelta = 5 * SECOND) -> DataFrame:
    """Count audit events per user in one-minute tumbling windows, emitting each as it closes."""
    events = parse_audit_lines(run.read("hdfs_audit_log")).rows.select(
        "line_id", *USER_KEYS, "ts"
    )
    deduped = watermarked.apply_watermark(events, "ts", delay, ["line_id"])
    return _append_results(
        run,
        watermarked.aggregate_tumbling_windows(
            deduped, USER_TIMELINE, MINUTE, messages=F.count("*")
        ),
    )


def flag_live_refusals(
    run: StreamRun, delay: timedelta = 5 * SECOND, gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Report denied file accesses, at most one per ``gap`` for each user, address and path."""
    timeline = Timeline([*USER_KEYS, "host", "src"], "ts", ["line_id"])
    min_gap_ms = gap // timedelta(milliseconds=1)

    def throttle(
        pdf: pd.DataFrame, last_emitted_ms: int | None
    ) -> tuple[pd.DataFrame, int]:
        mask = []
        for event_ms in pdf["millis"]:
            mask.append(
                last_emitted_ms is None or event_ms - last_emitted_ms >= min_gap_ms
            )
            last_emitted_ms = event_ms if mask[-1] else last_emitted_ms
        return pdf[mask], last_emitted_ms

    events = parse_audit_lines(run.read("hdfs_audit_log")).rows
    # Every line should advance the watermark. Spark would push the filter below the watermark
    # unless the predicate references the event-time column.
    denials = (
        watermarked.apply_watermark(events, "ts", delay)
        .where(~F.col("allowed") | F.isnull("ts"))
        .withColumn("millis", F.unix_millis("ts"))
    )
    throttled = watermarked.detect_in_order(
        denials, timeline, throttle, denials.schema.toDDL(), gap
    )
    return _append_results(run, throttled.drop("millis"))
