"""Jobs that collect, route, smooth and roll up metrics."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.times import DAY, MINUTE
from wardlight.metrics import hosts, jmx, offsets, series
from wardlight.metrics.series import SERIES_TIMELINE, readings
from wardlight.operators.ranking import latest_per_key
from wardlight.operators.unions import union_with_source_name
from wardlight.operators.windows import row_count
from wardlight.sources import messages
from wardlight.sources.inputs import read_table
from wardlight.sources.quarantine import quarantining
from wardlight.sources.tables import AppendTable, ChangeLog, SnapshotTable
from wardlight.streaming import windows
from wardlight.streaming.routing import Sink, fan_out
from wardlight.streaming.runner import StreamRun
from wardlight.streaming.views import View, WindowedView, maintain_views

BEAN_MESSAGE_SCHEMA = """
    probe_id bigint, bean_pos int, attribute string, site string, host string, ts timestamp,
    metric string, value double"""
SMOOTHED_MESSAGE_SCHEMA = """
    event_id bigint, site string, host string, metric string, ts timestamp, window_start timestamp,
    readings bigint, avg_value double"""


def collect_bean_metrics(run: StreamRun) -> DataFrame:
    """Flatten polled JMX MBeans into named metrics and publish them as JSON messages."""
    message_table = run.facts("messages", ())

    def process_batch(probes: DataFrame, batch_id: int) -> None:
        documents, rejects = jmx.parse_bean_probes(probes)
        with quarantining(rejects, f"{run.output}/quarantine", batch_id):
            metrics = jmx.flatten_beans(documents)
            message_table.append(
                messages.encode_messages(metrics, F.col("host"), "ts"), batch_id
            )

    run.each_batch(
        run.read("host_probes").filter(F.col("kind") == jmx.NAME_NODE_KIND),
        process_batch,
    )
    return messages.decode_messages(message_table.read(), BEAN_MESSAGE_SCHEMA)


def publish_master_metrics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse complete minutes of master probes into the input table for the metric monitors."""
    events = AppendTable(spark, f"{output}/metric_events", ["event_id"], "ts")
    parsed = jmx.parse_metric_events(read_table(spark, source, "host_probes"))
    with quarantining(parsed.rejects, f"{output}/quarantine"):
        events.append_new(parsed.rows)
    return events.read()


def _write_host_metrics(
    spark: SparkSession,
    source: str,
    output: str,
    parsers: Mapping[str, hosts.ProbeParser],
) -> DataFrame:
    parsed = hosts.parse_host_probes(read_table(spark, source, "host_probes"), parsers)
    metrics = SnapshotTable(spark, f"{output}/metrics", ["probe_id"], "ts")
    with quarantining(parsed.rejects, f"{output}/quarantine"):
        metrics.upsert(parsed.rows)
    return metrics.read()


def collect_system_metrics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write memory, load, uptime, network and temperature probes to a metric table."""
    return _write_host_metrics(spark, source, output, hosts.SYSTEM_PARSERS)


def collect_disk_metrics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write disk throughput, space and health probes to a metric table."""
    return _write_host_metrics(spark, source, output, hosts.DISK_PARSERS)


def measure_consumer_lag(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert each consumer group's lag per partition and minute into a metric table."""
    key = ["site", "cluster", "topic", "consumer_group", "partition_no", "minute_start"]
    lag_table = ChangeLog(spark, f"{output}/consumer_lag", key, "minute_start")
    lag_table.upsert(offsets.consumer_lag(read_table(spark, source, "host_probes")))
    return lag_table.read()


@dataclass(frozen=True)
class Routes:
    """Routing config: the topics to union and each branch's filter, as a Column or Spark SQL.

    Each topic maps to its source location, or to None if it is read from the job's input.
    """

    topics: Mapping[str, str | None]
    branches: Mapping[str, Column | str]

    @classmethod
    def from_json(cls, text: str) -> Routes:
        """Parse a JSON object with the keys ``topics`` and ``branches``."""
        return cls(**json.loads(text))


def fan_out_metrics(
    run: StreamRun, routes: Routes, sink: Sink | None = None
) -> DataFrame:
    """Union metric topics and write one output per branch, passing messages through as delivered."""
    streams = {
        topic: run.read("metric_events", location)
        .filter(F.col("topic") == topic)
        .drop("topic")
        for topic, location in routes.topics.items()
    }
    return fan_out(
        run, union_with_source_name(streams, "topic"), routes.branches, "ts", sink
    )


def _maintain_series(run: StreamRun, *views: tuple[View, ChangeLog]) -> DataFrame:
    readings_df = readings(run.read("metric_events")).select(
        "event_id", *SERIES_TIMELINE.keys, "ts", "value"
    )
    return maintain_views(
        run, readings_df, run.journal("readings", ["event_id"]), *views
    )


def smooth_metrics(run: StreamRun, window: timedelta = 10 * MINUTE) -> DataFrame:
    """Average each series over a sliding time window and publish the results as JSON messages."""

    def to_messages(smoothed: DataFrame) -> DataFrame:
        key = F.concat_ws("/", *SERIES_TIMELINE.keys)
        return messages.encode_messages(
            smoothed.drop("value"), key, "event_id", *SERIES_TIMELINE.keys, "ts"
        )

    view = windows.sliding_time(
        SERIES_TIMELINE,
        window,
        window_start=("min", F.col("ts")),
        readings=row_count(),
        avg_value=("avg", F.col("value")),
    ).then(to_messages)
    published = _maintain_series(run, (view, run.result("messages", ["event_id"])))
    return messages.decode_messages(published, SMOOTHED_MESSAGE_SCHEMA)


def aggregate_last_readings(run: StreamRun, size: int = 5) -> DataFrame:
    """Aggregate each series over a sliding window of its last ``size`` readings."""
    view = windows.sliding_count(
        SERIES_TIMELINE, size, readings=F.count("*"), **series.value_statistics()
    )
    return _maintain_series(run, (view, run.result("windows", ["event_id"])))


def aggregate_count_batches(run: StreamRun, size: int = 10) -> DataFrame:
    """Aggregate each series in batches of ``size`` readings; ``is_closed`` marks full batches."""
    view = windows.build_count_batch_view(
        SERIES_TIMELINE,
        size,
        last_ts=F.max("ts"),
        last_id=F.max_by("event_id", F.struct(*SERIES_TIMELINE.order)),
        avg_value=F.avg("value"),
        max_value=F.max("value"),
    )
    batches = run.result("batches", [*SERIES_TIMELINE.keys, "batch_no"], "first_ts")
    return _maintain_series(run, (view, batches))


def aggregate_anchored_batches(
    run: StreamRun, length: timedelta = 10 * MINUTE
) -> DataFrame:
    """Aggregate each series in batches anchored at a reading; ``closed_ts`` is null while open."""
    view = windows.build_anchored_batch_view(
        SERIES_TIMELINE,
        length,
        readings=F.count("*"),
        avg_value=F.avg("value"),
        max_value=F.max("value"),
    )
    batches = run.result("batches", [*SERIES_TIMELINE.keys, "anchor_ts"], "anchor_ts")
    return _maintain_series(run, (view, batches))


def downsample_metrics(run: StreamRun) -> DataFrame:
    """Maintain rollups of each metric at the time granularities used by dashboards."""
    minute_totals = run.stage("minutes", ["metric", "period_start"], "period_start")
    rollups = run.result(
        "rollups", ["grain_min", "metric", "period_start"], "period_start"
    )
    return _maintain_series(
        run,
        (WindowedView(series.minute_totals, ["metric"], cell=MINUTE), minute_totals),
        (WindowedView(series.roll_up, ["metric"], cell=DAY), rollups),
    )


def upsert_latest_gauges(run: StreamRun) -> DataFrame:
    """Upsert the latest value of each series into a gauge table."""
    gauges = run.keyed_result("gauges", SERIES_TIMELINE.keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        gauges.merge(
            batch_df,
            lambda df: latest_per_key(df, SERIES_TIMELINE.keys, SERIES_TIMELINE.order),
            batch_id,
        )

    readings_df = readings(run.read("metric_events"))
    run.each_batch(
        readings_df.select(*SERIES_TIMELINE.keys, "event_id", "ts", "value"),
        process_batch,
    )
    return gauges.read()
