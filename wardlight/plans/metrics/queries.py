"""Queries for metric collection, windowed aggregation and monitoring."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numbers import finite
from wardlight.functions.times import MINUTE, utc
from wardlight.jobs import health, metrics
from wardlight.jobs.rules import (
    evaluate_metric_rules,
    monitor_custom_rules,
    monitor_metric_rules,
)
from wardlight.metrics import hosts, jmx, rules, series
from wardlight.operators import windows
from wardlight.operators.aggregates import aggregate_by_tags
from wardlight.operators.timeline import Timeline
from wardlight.operators.unions import union_with_source_name
from wardlight.plans.workspace import create_batch_job_args, create_stream_run
from wardlight.sources.inputs import load, get_table_path
from wardlight.streaming.routing import log_batch_size


def jmx_metric_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every numeric attribute of the polled NameNode JMX beans as a named metric."""
    return metrics.collect_bean_metrics(
        create_stream_run(spark, data_dir, "host_probes")
    )


def jmx_derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive safe mode, HA state, memory, capacity and journal metrics per NameNode probe."""
    documents = jmx.parse_bean_probes(load(spark, data_dir, "host_probes")).rows
    return jmx.derive_name_node_metrics(documents)


def ha_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, standby and unreachable masters per cluster and minute."""
    return jmx.count_master_states(load(spark, data_dir, "host_probes"))


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-core utilization, and per-host CPU usage between consecutive probes."""
    return hosts.cpu_usage(load(spark, data_dir, "host_probes"))


def host_system_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect memory, load, uptime, network and temperature readings as metric rows."""
    return metrics.collect_system_metrics(
        *create_batch_job_args(spark, data_dir, "host_probes")
    )


def host_disk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect disk throughput, space and health readings as metric rows."""
    return metrics.collect_disk_metrics(
        *create_batch_job_args(spark, data_dir, "host_probes")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per consumer group, partition and minute."""
    return metrics.measure_consumer_lag(
        *create_batch_job_args(spark, data_dir, "host_probes")
    )


def metric_unpack_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the data points of the "event.count" metric over a four-day range."""
    start = utc("2024-03-05 12:30")
    end = utc("2024-03-09 12:30")
    points = series.unpack_range(
        load(spark, data_dir, "metric_series"), "event.count", start, end
    )
    return points.select(
        "row_id", "point_no", "site", "application", "host", "ts", "value"
    )


def metric_packed_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all packed data points by metric, site and application."""
    samples = series.unpack_samples(load(spark, data_dir, "metric_series"))
    tags = ["metric", "site", "application"]
    return aggregate_by_tags(
        samples, tags, samples=F.count("*"), **series.value_statistics()
    )


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every metric to 1-minute, 15-minute, 30-minute and daily intervals."""
    return metrics.downsample_metrics(
        create_stream_run(spark, data_dir, "metric_events")
    )


def metric_latest_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series."""
    return metrics.upsert_latest_gauges(
        create_stream_run(spark, data_dir, "metric_events")
    )


def metric_streams_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three metric topics and fan them out to storage, high-value and alert branches."""
    value = finite(F.col("value"))
    routes = metrics.Routes(
        topics=dict.fromkeys(["metrics_1", "metrics_2", "metrics_3"]),
        branches={
            "store": F.lit(True),
            "high": (F.col("topic") == "metrics_1") & (value > 100),
            "alert": (F.col("metric") == rules.MISSING_BLOCKS) & (value >= 1),
        },
    )
    runner = create_stream_run(spark, data_dir, "metric_events")
    outputs = metrics.fan_out_metrics(runner, routes, sink=log_batch_size)
    return outputs.select(
        "branch", "event_id", "topic", "host", "metric", "ts", "value"
    )


def metric_aggregate_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' ten-minute moving average, read back from JSON messages."""
    return metrics.smooth_metrics(create_stream_run(spark, data_dir, "metric_events"))


def last_readings_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics over the last five readings of each series."""
    stats = metrics.aggregate_last_readings(
        create_stream_run(spark, data_dir, "metric_events")
    )
    return stats.drop("value", "first_ts", "first_event_id")


def count_batch_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each complete batch of ten readings per series."""
    batches = metrics.aggregate_count_batches(
        create_stream_run(spark, data_dir, "metric_events")
    )
    return batches.filter("is_closed").drop("is_closed", "first_event_id")


def anchored_batch_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each closed ten-minute batch anchored at a reading."""
    batches = metrics.aggregate_anchored_batches(
        create_stream_run(spark, data_dir, "metric_events")
    )
    return batches.filter(F.col("closed_ts").isNotNull())


def window_expiry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit entry and expiry events for call queue readings in 3-row and 5-minute windows."""
    readings = series.readings(load(spark, data_dir, "metric_events"), rules.CALL_QUEUE)
    deduplicated = readings.select("event_id", "site", "host", "ts", "value").distinct()
    timeline = Timeline(["site", "host"], "ts", ["event_id"])
    events_by_kind = {
        "length": windows.count_window_events(deduplicated, timeline, 3),
        "time": windows.time_window_events(deduplicated, timeline, 5 * MINUTE),
    }
    events = union_with_source_name(events_by_kind, "window_kind")
    return events.select(
        "window_kind", "phase", "event_id", "site", "host", "emitted_at", "value"
    )


def chained_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute windows where a cluster's per-minute call queue peaks average over 100."""
    return health.report_call_queue_pressure(
        create_stream_run(spark, data_dir, "metric_events")
    )


def transaction_gap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps over 100 between the five-minute journal positions of a cluster's NameNodes."""
    return health.report_journal_gaps(
        create_stream_run(spark, data_dir, "metric_events")
    )


def metric_threshold_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throttled alerts on missing blocks, safe mode, capacity, checkpoints and HA state."""
    return health.monitor_metric_thresholds(
        create_stream_run(spark, data_dir, "metric_events")
    )


def probe_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold monitor end to end from raw NameNode and ResourceManager probes."""
    _, source, output_dir = create_batch_job_args(spark, data_dir, "host_probes")
    metrics.publish_master_metrics(spark, source, output_dir)
    runner = replace(
        create_stream_run(spark, data_dir, "metric_events"),
        input=f"{output_dir}/metric_events",
    )
    return health.monitor_metric_thresholds(runner).select(
        "rule_name", "site", "host", "metric", "ts"
    )


def metric_change_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect NameNode failovers and sudden DataNode losses, flagging those that raise an alert."""
    return health.monitor_metric_changes(
        create_stream_run(spark, data_dir, "metric_events")
    )


def namenode_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect NameNodes lagging a peer by 100 transactions, flagging cases that raise an alert."""
    return health.monitor_name_node_lag(
        create_stream_run(spark, data_dir, "metric_events")
    )


def call_queue_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from custom per-host call queue rules: three windowed and one sequence."""
    rules_uri = f"file:{Path(__file__).with_name('call_queue_rules.json')}"
    runner = create_stream_run(spark, data_dir, "metric_events")
    return monitor_custom_rules(runner, "metrics", rules_uri).drop("context")


def metric_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored metric rule's status and its evaluation, match and failure counts."""
    runner = create_stream_run(spark, data_dir, "metric_events")
    return evaluate_metric_rules(runner, get_table_path(data_dir, "metric_rules"))


def metric_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throttled alerts from the stored metric rules, with each window's measured value."""
    runner = create_stream_run(spark, data_dir, "metric_events")
    alerts = monitor_metric_rules(runner, get_table_path(data_dir, "metric_rules"))
    return alerts.select("rule_id", "event_id", "site", "group_key", "ts", "measured")
