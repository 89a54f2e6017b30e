"""Burst detection, totals, sequence matching and load analysis for the audit and login streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.paths import ancestors, normalize_path, path_segments
from wardlight.functions.times import DAY, utc
from wardlight.jobs import activity
from wardlight.logs.behaviour import USER_TIMELINE, USER_KEYS
from wardlight.logs.hdfs_audit import audit_events
from wardlight.operators.balance import find_heavy_hitters
from wardlight.operators.detectors import DetectorRegistry, new_value_detector
from wardlight.operators.timeline import Timeline
from wardlight.operators.windows import detect_bursts
from wardlight.plans.workspace import create_batch_job_args, create_stream_run
from wardlight.session import materialize
from wardlight.sources.inputs import load, get_table_path


def error_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return errors where the user's count in a 24-hour sliding window is at least three."""
    errors_df = load(spark, data_dir, "events").filter(F.col("event_type") == "error")
    valid_df = errors_df.select("event_id", "user_id", "ts").dropna()
    return detect_bursts(
        valid_df, Timeline(["user_id"], "ts", ["event_id"]), DAY, 3, "error_count"
    )


def message_distribution_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit events per user and minute."""
    return activity.count_user_messages(
        create_stream_run(spark, data_dir, "hdfs_audit_log")
    )


def arrival_rate_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages where the sender's count in a one-minute arrival window is at least 20."""
    return activity.flag_flooding_senders(
        create_stream_run(spark, data_dir, "hdfs_audit_log")
    )


def tumbling_refusal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which a client address was denied at least three times."""
    return activity.count_denied_logins(
        create_stream_run(spark, data_dir, "hdfs_audit_log")
    )


def running_login_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running totals of authorization attempts and denials at every login."""
    totals_df = activity.count_cumulative_logins(
        create_stream_run(spark, data_dir, "service_log")
    )
    return totals_df.select("line_id", *USER_KEYS, "ts", "attempts", "refused")


def late_event_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late events per user and minute, with a five-second grace period."""
    return activity.count_with_late_events(
        create_stream_run(spark, data_dir, "hdfs_audit_log")
    )


def append_sequence_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup, append, lookup sequences on the same file within ten minutes."""
    return activity.find_append_sequences(
        create_stream_run(spark, data_dir, "hdfs_audit_log")
    )


def break_in_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denied logins followed by a successful login and a deletion within ten minutes."""
    run = create_stream_run(spark, data_dir, "hdfs_audit_log")
    return activity.find_break_ins(run, get_table_path(data_dir, "service_log"))


def custom_keyed_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accesses from an address not previously seen for the user."""
    registry = DetectorRegistry()
    registry.register("new_address", new_value_detector("host"))
    events_df = audit_events(
        load(spark, data_dir, "hdfs_audit_log"), *USER_KEYS, "ts", "host"
    )
    return registry.run(
        "new_address", materialize(events_df), USER_TIMELINE
    ).withColumnsRenamed(
        {"previous_value": "previous_host", "known_values": "known_hosts"}
    )


def folder_activity_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and denials under each directory, including its subdirectories."""
    run = create_stream_run(spark, data_dir, "hdfs_audit_log")
    totals_df = activity.count_expanded_paths(run, normalize_path, ancestors)
    depth = F.size(path_segments(F.col("folder"))).alias("depth")
    return totals_df.select("site", "folder", depth, "event_count", "refused")


def key_balance_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of eight buckets, balanced by volume on 9 and 10 March 2024."""
    return activity.balance_users(
        *create_batch_job_args(spark, data_dir, "hdfs_audit_log"),
        utc("2024-03-09"),
        utc("2024-03-11"),
    )


def heavy_key_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routing keys with about 1% or more of a site's messages, estimated by a sketch."""
    heavy_hitters_df = find_heavy_hitters(
        load(spark, data_dir, "hdfs_audit_log"), ["site"], "msg_key", share=0.01
    )
    return heavy_hitters_df.withColumnsRenamed(
        {"estimate": "messages", "total": "site_messages"}
    )
