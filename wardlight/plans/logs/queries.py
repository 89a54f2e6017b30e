"""Typed and tagged events from the audit and service logs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.paths import normalize_path
from wardlight.jobs import health, ingest
from wardlight.logs import commands, hdfs_audit
from wardlight.plans.workspace import create_batch_job_args, create_stream_run
from wardlight.policies.tagging import tag_audit_events
from wardlight.sources.inputs import load, get_table_path


def hdfs_audit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid HDFS audit line into a typed event."""
    return ingest.ingest_hdfs_audit(
        *create_batch_job_args(spark, data_dir, "hdfs_audit_log")
    )


def security_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid authorization line into an allowed or denied login event."""
    return ingest.ingest_security_log(
        *create_batch_job_args(spark, data_dir, "service_log")
    )


def security_log_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authorization line with its topic and routing key."""
    return ingest.route_security_log(
        create_stream_run(spark, data_dir, "service_log")
    ).drop("received_at")


def hbase_audit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid HBase access line into a typed event."""
    return ingest.ingest_hbase_audit(
        *create_batch_job_args(spark, data_dir, "service_log")
    )


def json_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the database query log and conform it to its declared schema."""
    return ingest.ingest_json_events(
        create_stream_run(spark, data_dir, "service_log")
    ).drop("received_at")


def gc_pause_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per GC pause, with its reported heap sizes."""
    pauses_df = ingest.ingest_gc_pauses(
        *create_batch_job_args(spark, data_dir, "service_log")
    )
    return pauses_df.drop("line", "timed_by")


def gc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's GC pause time per two-minute window and heap usage per pause."""
    return ingest.derive_gc_metrics(
        *create_batch_job_args(spark, data_dir, "service_log")
    )


def gc_pause_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for full GCs and for pause time that reaches 30 seconds in ten minutes."""
    return health.monitor_gc_pauses(create_stream_run(spark, data_dir, "service_log"))


def path_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw source path with its normalized form and event count."""
    events_df = hdfs_audit.audit_events(load(spark, data_dir, "hdfs_audit_log"), "src")
    grouped_by_path = events_df.filter(F.col("src") != "").groupBy("src")
    return grouped_by_path.agg(
        normalize_path(F.col("src")).alias("normalized"),
        F.count("*").alias("event_count"),
    )


def hdfs_user_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct user commands (reads, appends and forced uploads) from audit events."""
    lines_df = load(spark, data_dir, "hdfs_audit_log")
    events_df = hdfs_audit.parse_audit_lines(lines_df).rows
    commands_df = (
        commands.with_user_commands(events_df).filter("origin != 'log'").distinct()
    )
    return commands_df.drop("origin").union(
        commands.detect_forced_uploads(lines_df).select(hdfs_audit.EVENT_COLUMNS)
    )


def declared_command_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site-specific upload, publish and move-to-trash commands using a pattern file."""
    patterns_uri = f"file:{Path(__file__).with_name('site_commands.json')}"
    commands_df = ingest.reassemble_commands(
        create_stream_run(spark, data_dir, "hdfs_audit_log"), patterns_uri
    )
    event_cols = ["site", "ts", "user_name", "host", "src", "dst", "allowed"]
    return commands_df.select("cmd", "line_id", "last_id", *event_cols)


def hdfs_audit_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich audit events and user commands with data sensitivity and network zone."""
    lines_df = load(spark, data_dir, "hdfs_audit_log")
    events_df = hdfs_audit.parse_audit_lines(lines_df).rows
    return tag_audit_events(
        commands.with_user_commands(
            events_df.distinct(), commands.detect_forced_uploads(lines_df)
        ),
        load(spark, data_dir, "sensitivity_rules"),
        load(spark, data_dir, "ip_zones"),
    )


def zone_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each audit event with the zone of its address as of the event's arrival time."""
    run = create_stream_run(spark, data_dir, "hdfs_audit_log")
    tagged_df = ingest.tag_audit_zones(run, get_table_path(data_dir, "ip_zones"))
    return tagged_df.select(
        "line_id", "received_at", "host", "entry_id", "security_zone"
    )
