"""Test metric rules against a Python reference and the outbox against the monitors' SQL specs."""

import json
import math
import re
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.samples import login, message, policy
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    append_parquet_file,
    make_df,
    rows,
    run_duckdb_query,
    collect_tuples,
)
from wardlight.functions.formulas import compile_comparison
from wardlight.functions.times import EPOCH, MINUTE, SECOND
from wardlight.jobs.rules import monitor_metric_rules
from wardlight.jobs.site import run_site_monitors
from wardlight.plans.access.queries import site_alert_outbox
from wardlight.plans.specifications import load_specification
from wardlight.policies.metric_rules import MetricRules
from wardlight.sources.inputs import load, get_table_path
from wardlight.sources.tables import AppendTable, ChangeLog

SAMPLE_DIR = data_dir("sf0.01")
OPERATORS = {
    "eq": lambda text, value: text == value,
    "ne": lambda text, value: text != value,
    "contains": lambda text, value: value in text,
    "regex": lambda text, value: re.fullmatch(value, text),
    "ieq": lambda text, value: text.lower() == value.lower(),
    "icontains": lambda text, value: value.lower() in text.lower(),
    "iregex": lambda text, value: re.fullmatch(value, text, re.IGNORECASE),
}
MEASURES = {
    "count": len,
    "sum": sum,
    "avg": lambda v: sum(v) / len(v),
    "min": min,
    "max": max,
}


def outcome(rule, event):
    matched_by_field = defaultdict(bool)
    for field, op, value in (
        condition.values() for condition in rule["conditions"] or ()
    ):
        matched_by_field[field] |= bool(OPERATORS[op](event[field] or "NA", value))
    try:
        return all(matched_by_field.values()) and eval(
            rule["formula"] or "True", {"value": event["value"]}
        )
    except ZeroDivisionError:
        return None


def window(rule, history, end_index):
    """Return the ``(time, id, value)`` rows of the window that fires at ``end_index``, if any."""
    kind = rule["window_kind"]
    size = rule["window_size"]
    time = history[end_index][0]
    if kind.startswith("length"):
        should_fire = kind == "length_slide" or (end_index + 1) % size == 0
        return (
            history[max(0, end_index + 1 - size) : end_index + 1] if should_fire else []
        )
    if kind == "arrival_batch":
        start = time - (time - EPOCH) % (size * SECOND)
        batch = [row for row in history if start <= row[0] < start + size * SECOND]
        return batch if batch[-1] == history[end_index] else []
    return [row for row in history[: end_index + 1] if row[0] > time - size * SECOND]


def spaced(history, minutes):
    last_emitted_at = None
    for row in history:
        if (minutes or 0) >= 0 and (
            last_emitted_at is None
            or row[0] - last_emitted_at >= (minutes or 0) * MINUTE
        ):
            last_emitted_at = row[0]
            yield row


def reference_alerts(rule, matches):
    time_col = (
        "received_at" if (rule["window_kind"] or "").startswith("arrival") else "ts"
    )
    groups = defaultdict(list)
    for match in matches:
        group_key = (
            (match[rule["group_field"]] or "NA") if rule["group_field"] else "all"
        )
        groups[group_key].append((match[time_col], match["event_id"], match["value"]))

    def is_hit(history, index):
        values = [value for *_, value in window(rule, history, index)]
        aggregate = values and MEASURES[rule["measure"]](values)
        return values and eval(f"{aggregate} {rule['compare_op']} {rule['threshold']}")

    for group_key, history in groups.items():
        history.sort()
        hits = (
            row
            for i, row in enumerate(history)
            if not rule["window_kind"] or is_hit(history, i)
        )
        for time, event_id, _ in spaced(hits, rule["alert_dedup_min"]):
            yield rule["rule_id"], event_id, group_key, time


@pytest.fixture(scope="module")
def by_hand(spark):
    """Return the expected ``(rule, outcomes, alerts)`` for each active rule on its site's events."""
    events = {
        row["event_id"]: row for row in rows(load(spark, SAMPLE_DIR, "metric_events"))
    }.values()
    valid_events = [
        row
        for row in events
        if row["value"] is not None and math.isfinite(row["value"])
    ]
    validated_df = MetricRules(load(spark, SAMPLE_DIR, "metric_rules")).checked
    results = []
    for rule in rows(validated_df.filter("status = 'active'")):
        site_events = [event for event in valid_events if event["site"] == rule["site"]]
        outcomes = [outcome(rule, event) for event in site_events]
        matches = [event for event, is_match in zip(site_events, outcomes) if is_match]
        results.append((rule, outcomes, list(reference_alerts(rule, matches))))
    return results


def test_compile_comparison_rejects_malformed_and_evaluates_valid_formulas(spark):
    malformed = [
        "",
        "value",
        "value >",
        "1 < value < 3",
        "depth > 1",
        "value ** 2 > 1",
        "1 = 1",
    ]
    malformed += [
        "value // 2 > 1",
        "2 value > 1",
        "(1 > 0) + 1 > 0",
        "value(1) > 0",
        "1_0 > 1",
    ]
    assert [compile_comparison(formula, F.lit(2.0)) for formula in malformed] == [
        None
    ] * len(malformed)
    cases = {
        "1/value==.5": True,
        "-(value - 007) * 2 != 1e1": False,
        "1 > 0 / (value - 2)": None,
    }
    cases |= {"1 + value * 3 <= 7": True, "1e308 * 9 - 1e308 * 9 > 0": False}
    comparisons = F.array(
        *(compile_comparison(formula, F.lit(2.0)) for formula in cases)
    )
    assert collect_tuples(spark.range(1), comparisons) == [(list(cases.values()),)]


def test_metric_rule_validation_reports_first_error(spark):
    valid_rule = {"window_kind": "event_slide", "window_size": 1, "measure": "avg"}
    valid_rule |= {"compare_op": "==", "threshold": 0.0, "enabled": True}
    cases = [
        ({}, None),
        ({"window_kind": None, "measure": "median"}, None),
        ({"conditions": [("rack", "regex", "(")], "formula": ""}, "condition"),
        ({"conditions": [("host", "regex", "(")], "formula": ""}, "pattern"),
        ({"formula": "value + 1", "group_field": "rack"}, "formula"),
        ({"group_field": "rack", "window_size": 0}, "group"),
        *(({name: None}, "window") for name in ("window_size", "measure", "threshold")),
        ({"window_size": 0}, "window"),
        ({"threshold": math.inf}, "window"),
        ({"compare_op": "!="}, "window"),
        ({"window_kind": "session"}, "window"),
    ]
    rules = [
        {"rule_id": n, **valid_rule, **overrides}
        for n, (overrides, _) in enumerate(cases)
    ]
    validated_df = MetricRules(make_df(spark, "metric_rules", rules)).checked
    assert collect_tuples(validated_df, "rule_id", "reason") == [
        (n, reason) for n, (_, reason) in enumerate(cases)
    ]


def test_metric_rule_counts_and_alerts_match_reference_with_late_events(
    spark, run, tmp_path, by_hand
):
    events = rows(load(spark, SAMPLE_DIR, "metric_events"))
    for batch in ([row for row in events if row["event_id"] % 40], events):
        append_parquet_file(tmp_path / "input", "metric_events", batch)
        alerts_df = monitor_metric_rules(
            run, get_table_path(SAMPLE_DIR, "metric_rules")
        )
    expected = sorted(alert for *_, rule_alerts in by_hand for alert in rule_alerts)
    assert (
        collect_tuples(alerts_df, "rule_id", "event_id", "group_key", "ts") == expected
    )

    status_df = ChangeLog.open(spark, f"{run.output}/rule_status").read()
    expected_counts = [
        (rule["rule_id"], len(outcomes), outcomes.count(True), outcomes.count(None))
        for rule, outcomes, _ in by_hand
    ]
    counts_df = status_df.filter("coalesce(evaluated, matched, failed) IS NOT NULL")
    assert collect_tuples(
        counts_df, "rule_id", "evaluated", "matched", "failed"
    ) == sorted(expected_counts)
    failures_df = AppendTable.open(spark, f"{run.output}/rule_failures").read()
    assert failures_df.count() == sum(failed for *_, failed in expected_counts) > 0


def targets_by_channel(notifications):
    try:
        entries = json.loads(notifications or "[]")
    except ValueError:
        entries = []
    targets = defaultdict(set)
    target_fields = {"email": "recipients", "kafka": "topic", "store": None}
    for entry in entries:
        channels = (
            [entry["notificationType"]]
            if "notificationType" in entry
            else ["email", "store"]
        )
        for channel in target_fields.keys() & channels:
            targets[channel] |= {entry.get(target_fields[channel])} - {None}
    return targets


def test_outbox_contains_alerts_from_all_monitors(spark, by_hand):
    key_cols = {"hdfs": ["line_id", "origin"], "hive": ["job_id", "resource"]}
    all_alerts, rules = [], {}
    for row in run_duckdb_query(load_specification("policy_alerts"), SAMPLE_DIR):
        alert_key = [
            row[name] for name in key_cols.get(row["application"], ["line_id"])
        ]
        rules[rule_key := (row["application"], row["policy_id"])] = row
        all_alerts.append(
            (rule_key, row["who"], row["ts"].replace(tzinfo=EPOCH.tzinfo), alert_key)
        )
    for rule, _, alerts in by_hand:
        rules[rule_key := ("metric", str(rule["rule_id"]))] = rule
        all_alerts += [
            (rule_key, group_key, time, [event_id])
            for _, event_id, group_key, time in alerts
        ]

    expected = []
    for (rule_key, subject), alerts in groupby(
        sorted(all_alerts), lambda alert: alert[:2]
    ):
        history = [alert[2:] for alert in alerts]
        rule = rules[rule_key]
        for channel, targets in targets_by_channel(rule["notifications"]).items():
            for time, alert_key in spaced(
                history, channel == "email" and rule["email_dedup_min"]
            ):
                alert_ref = ":".join(map(str, alert_key))
                epoch_ms = (time - EPOCH) // (SECOND / 1000)
                row = (
                    channel,
                    *rule_key,
                    alert_ref,
                    rule["site"],
                    epoch_ms,
                    subject,
                    sorted(targets),
                )
                expected.append(row)
    assert len({row[1] for row in expected}) == 6
    outbox_df = site_alert_outbox(spark, SAMPLE_DIR)
    assert_same_rows(
        rows(outbox_df), [dict(zip(outbox_df.columns, row)) for row in expected]
    )


def test_rerun_updates_outbox_and_keeps_extreme_timestamps_distinct(spark, tmp_path):
    email_config = {
        "notifications": '[{"notificationType": "email"}]',
        "email_dedup_min": 10,
    }
    two_hit_window = {"window_sec": 60, "group_field": "user_name", "min_count": 2}
    revisions = [
        policy(1, "login", "security", **email_config),
        policy(2, "spaced", "cql", alert_dedup_min=10, **email_config),
        policy(3, "twice", "cql", **two_hit_window, **email_config),
    ]
    append_parquet_file(
        tmp_path / "alert_policies.parquet", "alert_policies", revisions
    )
    timestamps = [1709510400000000000 + hour * 3_600_000 for hour in range(3)]
    timestamps += [2**63 - 1, 2**63 - 60_000, -(2**63)]
    queries = [
        message(10 + n, json.dumps({"timestamp": t}), "cql")
        for n, t in enumerate(timestamps)
    ]
    paths = (str(tmp_path / name) for name in ("", "output", "state"))
    job_args = (spark, *paths, ["security", "cql"])

    append_parquet_file(
        tmp_path / "service_log.parquet",
        "service_log",
        [login(2, at(120)), *queries[::2]],
    )
    assert ("login", "2") in collect_tuples(
        run_site_monitors(*job_args), "policy_id", "alert_ref"
    )
    append_parquet_file(
        tmp_path / "service_log.parquet", "service_log", [login(1, at(60)), *queries]
    )
    assert collect_tuples(run_site_monitors(*job_args), "policy_id", "alert_ref") == [
        ("login", "1"),
        *(("spaced", alert_ref) for alert_ref in ("10", "11", "12", "14", "15")),
        ("twice", "13"),
    ]
