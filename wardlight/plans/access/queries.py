"""Alerts, policy reports and sensitivity labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.jobpages import configs, hive_access
from wardlight.jobs import access, site
from wardlight.logs.hbase_audit import filter_hbase_lines, parse_hbase_lines
from wardlight.logs.hdfs_audit import parse_audit_lines
from wardlight.plans.workspace import create_batch_job_args, create_stream_run
from wardlight.policies import catalog
from wardlight.policies.definitions import HBASE, HDFS, SECURITY
from wardlight.sources.inputs import load, get_table_path


def _policies(data_dir: str) -> str:
    return get_table_path(data_dir, "alert_policies")


def _sensitivity_rules_path(data_dir: str) -> str:
    return get_table_path(data_dir, "sensitivity_rules")


def _audit_lookup_paths(data_dir: str) -> tuple[str, str, str]:
    return (
        _policies(data_dir),
        _sensitivity_rules_path(data_dir),
        get_table_path(data_dir, "ip_zones"),
    )


def hdfs_audit_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each site's policies on raw HDFS audit lines and return throttled alerts."""
    run = create_stream_run(spark, data_dir, "hdfs_audit_log")
    alerts_df = access.monitor_hdfs_audit(run, *_audit_lookup_paths(data_dir))
    return alerts_df.select(
        "policy_id", "line_id", "origin", "site", "ts", *HDFS.fields, "n"
    )


def hive_query_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throttled alerts for Hive statements that access sensitive tables or columns."""
    alerts_df = access.monitor_hive_queries(
        *create_batch_job_args(spark, data_dir, "job_pages"),
        _policies(data_dir),
        _sensitivity_rules_path(data_dir),
    )
    event_cols = [
        "site",
        "job_id",
        "resource",
        "ts",
        "user_name",
        "command",
        "sensitivity_type",
    ]
    return alerts_df.select("policy_id", *event_cols, "n")


def hbase_audit_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throttled alerts for sensitive scopes and denied requests in the HBase access log."""
    run = create_stream_run(spark, data_dir, "service_log")
    alerts_df = access.monitor_hbase_audit(
        run, _policies(data_dir), _sensitivity_rules_path(data_dir)
    )
    return alerts_df.select("policy_id", "line_id", "site", "ts", *HBASE.fields, "n")


def authorization_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throttled alerts for denied and repeated logins."""
    run = create_stream_run(spark, data_dir, "service_log")
    alerts_df = access.monitor_authorization(run, _policies(data_dir))
    return alerts_df.select("policy_id", "line_id", "site", "ts", *SECURITY.fields, "n")


def json_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throttled alerts for the database query log, a stream of JSON events."""
    run = create_stream_run(spark, data_dir, "service_log")
    alerts_df = access.monitor_json_stream(run, _policies(data_dir))
    event_cols = [
        "ts_ms",
        "user_name",
        "source",
        "category",
        "ks",
        "cf",
        "masked_columns",
    ]
    return alerts_df.select("policy_id", "line_id", "site", *event_cols, "n")


def alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outbox row per HBase or login alert and channel; email is throttled separately."""
    run = create_stream_run(spark, data_dir, "service_log")
    outbox_df = access.deliver_alerts(
        run, _policies(data_dir), _sensitivity_rules_path(data_dir)
    )
    return outbox_df.select(
        "channel", "policy_id", "line_id", "site", "ts", "user_name"
    )


def site_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outbox row per channel and monitor or metric rule alert, with its recipients."""
    run = create_stream_run(spark, data_dir, "outbox")
    outbox_df = site.run_site_monitors(
        spark, data_dir, run.output, run.state, files_per_batch=run.files_per_batch
    )
    alert_cols = ["application", "policy_id", "alert_ref", "site", "ts_ms", "subject"]
    return outbox_df.select("channel", *alert_cols, "targets")


def alert_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the HBase monitor's alerts as records with a readable message and a JSON context."""
    run = create_stream_run(spark, data_dir, "service_log")
    access.monitor_hbase_audit(
        run, _policies(data_dir), _sensitivity_rules_path(data_dir)
    )
    return access.render_alerts(
        spark, f"{run.output}/hbase_alerts", run.output, HBASE.name
    )


def policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits of the active HDFS policies, before throttling."""
    source_path = get_table_path(data_dir, "hdfs_audit_log")
    hits_df = access.audit_policy_hits(
        spark, source_path, *_audit_lookup_paths(data_dir)
    )
    return hits_df.select(
        "policy_id", "line_id", "origin", "site", "ts", "user_name", "n"
    )


def policy_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each policy's status (active, disabled or invalid), the reason and its hit count."""
    return access.report_policy_status(
        *create_batch_job_args(spark, data_dir, "hdfs_audit_log"),
        *_audit_lookup_paths(data_dir),
    )


def policy_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login policy hits, using the policy revisions in effect when each line arrived."""
    run = create_stream_run(spark, data_dir, "service_log")
    hits_df = access.count_hits_by_policy_revision(run, _policies(data_dir))
    return hits_df.select("policy_id", "line_id", "revision_id", "ts", "user_name", "n")


def policy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evaluated events, hits and alerts per login policy and minute."""
    run = create_stream_run(spark, data_dir, "service_log")
    return access.count_policy_activity(run, _policies(data_dir))


def file_catalog_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each catalog file and directory with its own and its descendants' sensitivity types."""
    labelled_df = catalog.label_files(
        load(spark, data_dir, "resource_catalog"),
        load(spark, data_dir, "sensitivity_rules"),
    )
    return labelled_df.select(
        "resource_id", "site", "resource", "sensitivity_type", "child_types"
    )


def table_catalog_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each Hive and HBase resource with its sensitivity and its declared descendant types."""
    catalog_df = load(spark, data_dir, "resource_catalog").drop(
        "owner_name", "size_bytes"
    )
    rules_df = load(spark, data_dir, "sensitivity_rules")
    hive_df, hbase_df = (
        catalog.label_tables(catalog_df, rules_df, kind) for kind in ("hive", "hbase")
    )
    return hive_df.unionByName(hbase_df)


def sensitive_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sensitive data access by user and sensitivity type in HDFS, Hive and HBase."""
    pages_df = configs.parse_config_pages(load(spark, data_dir, "job_pages")).rows
    statements_df = configs.extract_hive_statements(
        configs.first_statement_configs(pages_df)
    )
    return catalog.sensitive_access_report(
        parse_audit_lines(load(spark, data_dir, "hdfs_audit_log")).rows,
        hive_access.accesses(hive_access.parse_statements(statements_df).rows),
        parse_hbase_lines(
            filter_hbase_lines(load(spark, data_dir, "service_log"))
        ).rows,
        load(spark, data_dir, "sensitivity_rules"),
    )
