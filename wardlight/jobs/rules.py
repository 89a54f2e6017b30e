"""Jobs that evaluate user-defined rules from a custom rules file or the metric rules table."""

from __future__ import annotations

import json
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import is_finite
from wardlight.logs.hbase_audit import filter_hbase_lines, parse_hbase_lines
from wardlight.logs.hdfs_audit import parse_audit_lines
from wardlight.logs.json_events import QUERY_LOG_SCHEMA, parse_json_lines
from wardlight.logs.security import parse_security_lines, filter_security_lines
from wardlight.operators.unions import union_with_source_name
from wardlight.policies import metric_rules
from wardlight.policies.custom_rules import (
    ALERT_KEY,
    Rule,
    validate_rules,
    get_expression_error,
)
from wardlight.policies.definitions import ACTIVE
from wardlight.session import materialize, meanwhile, run_concurrently
from wardlight.sources.folders import Folder
from wardlight.sources.inputs import read_table
from wardlight.sources.tables import AppendTable, ChangeLog
from wardlight.streaming.routing import Sink
from wardlight.streaming.runner import StreamRun
from wardlight.streaming.views import DerivedSource, View


def _read_event_stream(runner: StreamRun, stream: str) -> tuple[DataFrame, str]:
    """Return the events of the named stream and the name of their ID column."""
    match stream:
        case "hdfs":
            return parse_audit_lines(runner.read("hdfs_audit_log")).rows, "line_id"
        case "hbase":
            return (
                parse_hbase_lines(filter_hbase_lines(runner.read("service_log"))).rows,
                "line_id",
            )
        case "security":
            return (
                parse_security_lines(
                    filter_security_lines(runner.read("service_log"))
                ).rows,
                "line_id",
            )
        case "cql":
            events = parse_json_lines(
                QUERY_LOG_SCHEMA.lines(runner.read("service_log")), QUERY_LOG_SCHEMA
            ).rows
            return QUERY_LOG_SCHEMA.with_time(events), "line_id"
        case "metrics":
            return runner.read("metric_events").filter(is_finite("value")), "event_id"
    raise ValueError(f"unknown stream {stream!r}")


def monitor_custom_rules(runner: StreamRun, stream: str, rules: str) -> DataFrame:
    """Raise alerts on the hdfs, hbase, security, cql or metrics stream from a JSON list of rules.

    The rules file is reloaded for every micro-batch. New or edited rules start with empty state,
    unchanged rules keep theirs, and invalid rules are reported. A rule that fails on an event is
    recorded in ``failed_rules`` and skipped until it is edited. Returns the current rules' alerts.
    """
    events, id_col = _read_event_stream(runner, stream)
    millis_col = QUERY_LOG_SCHEMA.time_field if stream == "cql" else None
    empty_events = runner.spark.createDataFrame([], events.schema)
    failed_rules = runner.facts("failed_rules", ["version"], time=None)

    def load_rules() -> tuple[list[Rule], list[tuple[str, str]]]:
        return validate_rules(
            json.loads(Folder(runner.spark, rules).read_text()), empty_events, id_col
        )

    def apply_rule(rule: Rule, batch_df: DataFrame, batch_id: int) -> None:
        stage = rule.stage(id_col, millis_col)
        matches = runner.journal(f"{rule.version}_events", [id_col], rule.time)
        results = runner.stage(f"{rule.version}_results", [id_col], stage.time)
        matches.append_new(batch_df.filter(rule.where), batch_id)
        stage.view.refresh(matches, results, batch_id)
        hits = DerivedSource(
            partial(rule.hits, identity=id_col, millis=millis_col), results
        )
        rule.throttle(millis_col).refresh(
            hits, runner.result(rule.version, ALERT_KEY), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_rules, invalid_rules = load_rules()
        failed_versions = (
            {row.version for row in failed_rules.read().collect()}
            if failed_rules.exists()
            else set()
        )
        batch_df, failures = materialize(batch_df), []

        def try_apply_rule(rule: Rule) -> None:
            try:
                apply_rule(rule, batch_df, batch_id)
            except (PySparkException, Py4JJavaError) as error:
                if not (reason := get_expression_error(error)):
                    raise
                failures.append((rule.version, rule.name, reason))

        invalid_df = runner.spark.createDataFrame(
            invalid_rules, "definition string, reason string"
        )
        tasks = (
            partial(try_apply_rule, rule)
            for rule in valid_rules
            if rule.version not in failed_versions
        )
        with meanwhile(runner.spark, *tasks):
            runner.facts("invalid_rules", ["definition"], time=None).append_new(
                invalid_df, batch_id
            )
        if failures:
            failed_rules.append(
                runner.spark.createDataFrame(
                    failures, ["version", "rule_name", "reason"]
                )
            )

    runner.each_batch(events, process_batch)
    alert_tables = {
        rule.name: runner.result(rule.version, ALERT_KEY) for rule in load_rules()[0]
    }
    alerts = {
        name: table.read() for name, table in alert_tables.items() if table.exists()
    }
    alerts = alerts or {"": Rule("none").alerts(empty_events, id_col, millis_col)}
    return union_with_source_name(alerts, "rule_name")


def _run_metric_rules(runner: StreamRun, rules: str, *sinks: Sink) -> ChangeLog:
    """Send each micro-batch's matches to the sinks, and record failures and per-rule status."""
    readings_table = runner.journal("readings", ["event_id"])
    counters = runner.stage("counters", ["rule_id"], time=None)
    failures = runner.facts("rule_failures", ["rule_id", "event_id"])
    status = runner.result("rule_status", ["rule_id"], time=None)
    counter_cols = ("evaluated", "matched", "failed")
    is_active = F.col("status") == ACTIVE

    def sum_counters(counts: DataFrame) -> DataFrame:
        return counts.groupBy("rule_id").agg(
            *(F.sum(name).alias(name) for name in counter_cols)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table.append_new(batch_df, batch_id)
        rule_set = metric_rules.MetricRules(
            read_table(runner.spark, rules, "metric_rules")
        )
        readings = readings_table.changes(batch_id)
        outcomes = materialize(rule_set.evaluate(readings))
        matches = outcomes.filter("holds").drop("holds")
        with meanwhile(
            runner.spark, *(partial(sink, matches, batch_id) for sink in sinks)
        ):
            failed_df = outcomes.filter("holds IS NULL").select(
                "rule_id", "event_id", "ts", "value"
            )
            failures.append(
                failed_df.withColumn("cause", F.lit("division_by_zero")), batch_id
            )
            site_counts = readings.groupBy("site").agg(F.count("*").alias("evaluated"))
            rule_counts = outcomes.groupBy("rule_id").agg(
                F.count_if("holds").alias("matched"),
                F.count_if(F.isnull("holds")).alias("failed"),
            )
            counts = rule_set.checked.filter(is_active).join(site_counts, "site")
            counters.merge(
                counts.join(rule_counts, "rule_id", "left"), sum_counters, batch_id
            )
            totals = (
                F.when(is_active, F.zeroifnull(name)).alias(name)
                for name in counter_cols
            )
            status_df = rule_set.checked.join(counters.read(), "rule_id", "left")
            status.replace(
                status_df.select("rule_id", "site", "status", "reason", *totals)
            )

    runner.each_batch(
        _read_event_stream(runner, "metrics")[0].drop("topic"), process_batch
    )
    return status


def evaluate_metric_rules(runner: StreamRun, rules: str) -> DataFrame:
    """Count each metric rule's evaluations, matches and failures, without raising alerts.

    An invalid rule or a division by zero does not affect other rules or readings.
    """
    return _run_metric_rules(runner, rules).read()


def _split_by_kind(journal: AppendTable) -> AppendTable:
    """Return the journal partitioned by ``window_kind``, so each kind reads only its own matches.

    An existing journal keeps its current partitioning.
    """
    spark, path = journal.spark, journal.folder.path
    if journal.exists():
        return AppendTable.open(spark, path)
    return AppendTable(spark, path, journal.key, journal.time, split_by=["window_kind"])


def monitor_metric_rules(runner: StreamRun, rules: str) -> DataFrame:
    """Raise throttled alerts from a table of metric rules, and record rule status and failures.

    A rule fires on the reading at which its window aggregate meets the threshold: any reading in a
    sliding window, or the last one in a batch window. The table is reloaded for every micro-batch.
    """
    key = ["rule_id", "event_id"]
    time_matches = _split_by_kind(runner.journal("time_matches", key))
    count_matches = runner.journal("length_matches", key)
    time_hits = runner.stage("time_hits", key)
    count_windows = runner.stage("length_windows", key)
    alerts = runner.result("metric_alerts", key)

    def raise_alerts(matches: DataFrame, batch_id: int) -> None:
        def append_and_refresh(
            journal: AppendTable, df: DataFrame, view: View, results: ChangeLog
        ) -> None:
            journal.append(df, batch_id)
            view.refresh(journal, results, batch_id)

        is_count_based = metric_rules.is_count_window()
        branches = [
            (
                time_matches,
                matches.filter(~is_count_based),
                metric_rules.build_time_window_view(),
                time_hits,
            ),
            (
                count_matches,
                matches.filter(is_count_based),
                metric_rules.build_count_window_view(),
                count_windows,
            ),
        ]
        run_concurrently(
            runner.spark, (partial(append_and_refresh, *branch) for branch in branches)
        )
        hits = DerivedSource(metric_rules.all_hits, time_hits, count_windows)
        metric_rules.build_alert_view().refresh(hits, alerts, batch_id)

    _run_metric_rules(runner, rules, raise_alerts)
    return alerts.read()
