"""Job that runs all of a site's monitors concurrently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.jobs import access
from wardlight.jobs.rules import monitor_metric_rules
from wardlight.policies.definitions import Application, get_application
from wardlight.policies.delivery import parse_notification_channels
from wardlight.policies.outbox import AlertFeed, update_outbox
from wardlight.session import run_concurrently
from wardlight.sources.inputs import load, get_table_path
from wardlight.sources.quarantine import quarantining
from wardlight.sources.tables import ChangeLog
from wardlight.streaming.runner import StreamRun

MONITORS = ("hdfs", "hive", "hbase", "security", "cql", "metric")


def run_site_monitors(
    spark: SparkSession,
    data: str,
    output: str,
    state: str,
    monitors: Sequence[str] = MONITORS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run monitors on new input in a data folder and write their alerts to a shared outbox.

    Available monitors are hdfs, hive, hbase, security, cql and metric. Rerun the job to resume.
    """
    if not monitors or not set(monitors) <= set(MONITORS):
        raise ValueError(f"monitors must be some of {', '.join(MONITORS)}")
    policies_path, rules_path, zones_path = (
        get_table_path(data, table)
        for table in ("alert_policies", "sensitivity_rules", "ip_zones")
    )

    def build_runner(name: str, table: str = "service_log") -> StreamRun:
        paths = get_table_path(data, table), f"{output}/{name}", f"{state}/{name}"
        return StreamRun(spark, *paths, files_per_batch=files_per_batch)

    pages_path = get_table_path(data, "job_pages")
    metric_rules_path = get_table_path(data, "metric_rules")
    lookup_paths = policies_path, rules_path, zones_path
    jobs = {
        "hdfs": lambda: access.monitor_hdfs_audit(
            build_runner("hdfs", "hdfs_audit_log"), *lookup_paths
        ),
        "hive": lambda: access.monitor_hive_queries(
            spark, pages_path, f"{output}/hive", *lookup_paths[:2]
        ),
        "hbase": lambda: access.monitor_hbase_audit(
            build_runner("hbase"), policies_path, rules_path
        ),
        "security": lambda: access.monitor_authorization(
            build_runner("security"), policies_path
        ),
        "cql": lambda: access.monitor_json_stream(build_runner("cql"), policies_path),
        "metric": lambda: monitor_metric_rules(
            build_runner("metric", "metric_events"), metric_rules_path
        ),
    }

    def load_definitions(name: str) -> DataFrame:
        if name != "metric":
            return load(spark, data, "alert_policies").filter(
                F.col("application") == name
            )
        id_cols = {
            "revision_id": F.col("rule_id"),
            "policy_id": F.col("rule_id").cast("string"),
        }
        return load(spark, data, "metric_rules").withColumns(id_cols)

    feeds = {}

    def run_monitor(name: str) -> None:
        channels, invalid_notifications = parse_notification_channels(
            load_definitions(name)
        )
        with quarantining(
            invalid_notifications, f"{output}/invalid_notifications/{name}"
        ):
            jobs[name]()
        alerts = ChangeLog.open(spark, f"{output}/{name}/{name}_alerts")
        if name == "metric":
            metric_app = Application(name, (), identity=["event_id"])
            feeds[name] = AlertFeed(
                metric_app, alerts, channels, "rule_id", "rule_id", "group_key"
            )
        else:
            feeds[name] = AlertFeed(get_application(name), alerts, channels)

    run_concurrently(spark, (partial(run_monitor, name) for name in set(monitors)))
    return update_outbox(spark, list(feeds.values()), output, state).read()
