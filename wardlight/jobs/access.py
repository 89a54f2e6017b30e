"""Jobs that evaluate access events against each site's stored policies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.text import NOT_AVAILABLE
from wardlight.jobs.jobpages import extract_hive_access
from wardlight.logs import commands, hdfs_audit
from wardlight.logs.hbase_audit import filter_hbase_lines, parse_hbase_lines
from wardlight.logs.json_events import QUERY_LOG_SCHEMA, EventSchema, parse_json_lines
from wardlight.logs.security import parse_security_lines, filter_security_lines
from wardlight.operators.unions import union_all, union_with_source_name
from wardlight.policies import definitions, delivery, evaluation, tagging
from wardlight.policies.definitions import (
    ACTIVE,
    HBASE,
    HDFS,
    HIVE,
    SECURITY,
    Application,
)
from wardlight.policies.monitor import PolicyMonitor
from wardlight.session import materialize, meanwhile, ensure_min_partitions
from wardlight.sources.folders import Folder
from wardlight.sources.inputs import read_table
from wardlight.sources.quarantine import quarantining
from wardlight.sources.tables import ChangeLog, SnapshotTable
from wardlight.streaming.commands import CommandReassembler
from wardlight.streaming.routing import Sink
from wardlight.streaming.runner import StreamRun
from wardlight.streaming.views import DerivedSource, RowView, WindowedView
from wardlight.streaming.windows import build_throttled_view


def monitor_hdfs_audit(
    run: StreamRun, policies: str, rules: str, zones: str, patterns: str | None = None
) -> DataFrame:
    """Raise throttled alerts on HDFS audit events and the user commands detected in them.

    Commands are detected with the standard patterns plus any defined in the JSON file ``patterns``.
    """
    monitor = PolicyMonitor(run, HDFS, policies)
    custom_patterns = (
        commands.parse_command_patterns(Folder(run.spark, patterns).read_text())
        if patterns
        else []
    )
    all_patterns = [*commands.STANDARD_PATTERNS, *custom_patterns]
    multi_step_patterns = commands.filter_multi_step_patterns(all_patterns)
    reassemblers = [CommandReassembler(run, pattern) for pattern in multi_step_patterns]
    # Reassemblers filter events on the raw line, so retain it only for events they might match.
    search_terms = [
        text for pattern in multi_step_patterns for text in pattern.mentions or [""]
    ]
    line = F.when(hdfs_audit.line_contains_any(*search_terms), F.col("line")).alias(
        "line"
    )
    passthrough_columns = ["line_id", "site", "received_at", line]

    def tag_events(events: DataFrame) -> DataFrame:
        sensitivity_rules = read_table(run.spark, rules, "sensitivity_rules")
        return materialize(
            tagging.tag_audit_events(
                events, sensitivity_rules, read_table(run.spark, zones, "ip_zones")
            )
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        events, rejects = hdfs_audit.parse_audit_lines(
            ensure_min_partitions(lines), passthrough_columns, once=True
        )
        reassembled_dfs = []

        def reassemble(reassembler: CommandReassembler) -> None:
            reassembler.advance(events, batch_id)
            if reassembler.has_changes(batch_id):
                reassembled_dfs.append(
                    tag_events(reassembler.added(batch_id).drop("last_id"))
                )

        with meanwhile(
            run.spark,
            *(partial(reassemble, reassembler) for reassembler in reassemblers),
        ):
            with monitor.quarantining(rejects, batch_id):
                tagged_df = tag_events(
                    commands.with_user_commands(
                        events.drop("line"), patterns=all_patterns
                    )
                )
                matcher = monitor.matcher()
        retracted_df = union_all(
            reassembler.withdrawn(batch_id) for reassembler in reassemblers
        )
        monitor.raise_alerts(
            union_all([tagged_df, *reassembled_dfs]), batch_id, retracted_df, matcher
        )

    run.each_batch(run.read("hdfs_audit_log"), process_batch)
    return monitor.alerts.read()


def _make_hbase_sink(run: StreamRun, monitor: PolicyMonitor, rules: str) -> Sink:
    def process_batch(lines: DataFrame, batch_id: int) -> None:
        events, rejects = parse_hbase_lines(filter_hbase_lines(lines), once=True)
        with monitor.quarantining(rejects, batch_id):
            sensitivity_rules = read_table(run.spark, rules, "sensitivity_rules")
            monitor.raise_alerts(
                tagging.tag_hbase_events(events, sensitivity_rules), batch_id
            )

    return process_batch


def _make_security_sink(monitor: PolicyMonitor) -> Sink:
    def process_batch(lines: DataFrame, batch_id: int) -> None:
        events, rejects = parse_security_lines(filter_security_lines(lines), once=True)
        with monitor.quarantining(rejects, batch_id):
            monitor.raise_alerts(events, batch_id)

    return process_batch


def monitor_hbase_audit(run: StreamRun, policies: str, rules: str) -> DataFrame:
    """Raise throttled alerts on sensitive scopes and denied requests in the HBase access log."""
    monitor = PolicyMonitor(run, HBASE, policies)
    run.each_batch(
        filter_hbase_lines(run.read("service_log")),
        _make_hbase_sink(run, monitor, rules),
    )
    return monitor.alerts.read()


def monitor_authorization(run: StreamRun, policies: str) -> DataFrame:
    """Raise throttled alerts on denied and repeated logins."""
    monitor = PolicyMonitor(run, SECURITY, policies)
    run.each_batch(
        filter_security_lines(run.read("service_log")), _make_security_sink(monitor)
    )
    return monitor.alerts.read()


def monitor_json_stream(
    run: StreamRun, policies: str, schema: EventSchema = QUERY_LOG_SCHEMA
) -> DataFrame:
    """Raise throttled alerts on any JSON event stream, using the policies for its log type."""
    monitor = PolicyMonitor(run, Application.of_json_events(schema), policies)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        events, rejects = parse_json_lines(lines, schema, once=True)
        events = schema.with_time(events)
        if "user_name" not in events.columns:
            events = events.withColumn("user_name", F.lit(NOT_AVAILABLE))
        with monitor.quarantining(rejects, batch_id):
            monitor.raise_alerts(events, batch_id)

    run.each_batch(schema.lines(run.read("service_log")), process_batch)
    return monitor.alerts.read()


def monitor_hive_queries(
    spark: SparkSession, source: str, output: str, policies: str, rules: str
) -> DataFrame:
    """Raise throttled alerts on Hive statements that access sensitive tables or columns."""
    sensitivity_rules = read_table(spark, rules, "sensitivity_rules")
    with quarantining(
        tagging.invalid_patterns(sensitivity_rules, "hive"),
        f"{output}/invalid_patterns",
    ):
        extract_hive_access(spark, source, output)
    accesses = ChangeLog.open(spark, f"{output}/accesses")
    monitor = PolicyMonitor(
        StreamRun(spark, source, output, f"{output}/state"), HIVE, policies
    )
    for batch_id in monitor.alerts.batches_behind(accesses):
        tagged_df = tagging.tag_hive_accesses(
            accesses.added(batch_id), sensitivity_rules
        )
        monitor.raise_alerts(tagged_df, batch_id, accesses.withdrawn(batch_id))
    return monitor.alerts.read()


def count_hits_by_policy_revision(run: StreamRun, policies: str) -> DataFrame:
    """Count login policy hits using the revisions in effect at each line's arrival time."""
    monitor = PolicyMonitor(run, SECURITY, policies)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        events, rejects = parse_security_lines(lines)
        with monitor.quarantining(rejects, batch_id):
            monitor.count_hits_as_received(materialize(events), batch_id)

    run.each_batch(filter_security_lines(run.read("service_log")), process_batch)
    return monitor.hits.read()


def count_policy_activity(run: StreamRun, policies: str) -> DataFrame:
    """Count evaluated events, hits and alerts per login policy and minute."""
    monitor = PolicyMonitor(run, SECURITY, policies)
    evaluated_journal = run.journal("evaluated", ["line_id"])
    metrics_table = run.result(
        "policy_metrics", ["policy_id", "minute_start"], "minute_start"
    )
    view = WindowedView(
        lambda df: evaluation.compute_minute_counters(df, monitor.revisions(ACTIVE)),
        ["site"],
    )
    stages = DerivedSource(
        evaluation.by_stage, evaluated_journal, monitor.hits, monitor.alerts
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        events = parse_security_lines(lines).rows.select("line_id", "site", "ts")
        with meanwhile(
            run.spark, lambda: evaluated_journal.append_new(events, batch_id)
        ):
            _make_security_sink(monitor)(lines, batch_id)
        view.refresh(stages, metrics_table, batch_id)

    run.each_batch(filter_security_lines(run.read("service_log")), process_batch)
    return metrics_table.read()


def deliver_alerts(run: StreamRun, policies: str, rules: str) -> DataFrame:
    """Run the HBase and login monitors and route their alerts to an outbox per notification channel."""
    hbase_monitor, login_monitor = (
        PolicyMonitor(run, application, policies) for application in (HBASE, SECURITY)
    )
    outbox = run.result(
        "outbox", ["channel", "policy_id", "line_id"], split_by=["channel"]
    )
    view = build_throttled_view(
        delivery.DELIVERY_TIMELINE, delivery.delivery_throttle_interval()
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        revisions = read_table(run.spark, policies, "alert_policies")
        channels, invalid_notifications = delivery.parse_notification_channels(
            revisions
        )

        def route_to_channels(
            hbase_alerts: DataFrame, login_alerts: DataFrame
        ) -> DataFrame:
            alerts_by_application = {
                HBASE.name: hbase_alerts,
                SECURITY.name: login_alerts,
            }
            return delivery.route_alerts(
                union_with_source_name(alerts_by_application, "application"), channels
            )

        with (
            quarantining(
                invalid_notifications, f"{run.output}/invalid_notifications", batch_id
            ),
            meanwhile(
                run.spark, lambda: _make_security_sink(login_monitor)(lines, batch_id)
            ),
        ):
            _make_hbase_sink(run, hbase_monitor, rules)(lines, batch_id)
        view.refresh(
            DerivedSource(
                route_to_channels, hbase_monitor.alerts, login_monitor.alerts
            ),
            outbox,
            batch_id,
        )

    is_monitored = F.col("log_type").isin(HBASE.name, SECURITY.name)
    run.each_batch(run.read("service_log").filter(is_monitored), process_batch)
    return outbox.read()


def render_alerts(
    spark: SparkSession, source: str, output: str, application: str
) -> DataFrame:
    """Render a monitor's alerts as records with a human-readable message and a JSON context."""
    app_definition = definitions.get_application(application)
    alerts = ChangeLog.open(spark, source)
    records = ChangeLog(spark, f"{output}/alert_records", alerts.key, "ts")

    def render(alerts_df: DataFrame) -> DataFrame:
        rendered_df = delivery.render_alerts(
            alerts_df, app_definition.name, app_definition.fields
        )
        return rendered_df.select(
            *alerts.key, "site", "application", "ts", "message", "context"
        )

    for batch_id in records.batches_behind(alerts):
        RowView(render).refresh(alerts, records, batch_id)
    return records.read()


def audit_policy_hits(
    spark: SparkSession, source: str, policies: str, rules: str, zones: str
) -> DataFrame:
    """Evaluate the active HDFS policies against stored audit lines, without throttling."""
    lines = read_table(spark, source, "hdfs_audit_log")
    events = hdfs_audit.parse_audit_lines(lines).rows
    tagged_df = tagging.tag_audit_events(
        commands.with_user_commands(events, commands.detect_forced_uploads(lines)),
        read_table(spark, rules, "sensitivity_rules"),
        read_table(spark, zones, "ip_zones"),
    )
    active_policies = definitions.get_active_policies(
        read_table(spark, policies, "alert_policies"), HDFS
    )
    return evaluation.compute_policy_hits(tagged_df, active_policies, HDFS)


def report_policy_status(
    spark: SparkSession, source: str, output: str, policies: str, rules: str, zones: str
) -> DataFrame:
    """Write the status of every policy, with hit counts for active HDFS policies."""
    hit_counts = (
        audit_policy_hits(spark, source, policies, rules, zones)
        .groupBy("policy_id")
        .count()
    )
    latest_revisions = definitions.newest_revisions(
        read_table(spark, policies, "alert_policies")
    )
    was_evaluated = (F.col("application") == HDFS.name) & (F.col("status") == ACTIVE)
    report_df = latest_revisions.join(hit_counts, "policy_id", "left").select(
        "policy_id",
        "revision_id",
        "site",
        "application",
        "status",
        "reason",
        F.when(was_evaluated, F.zeroifnull("count")).alias("hits"),
    )
    table = SnapshotTable(spark, f"{output}/policy_status", ["policy_id"])
    table.replace(report_df)
    return table.read()
