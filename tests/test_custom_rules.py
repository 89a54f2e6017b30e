"""Tests for custom alert rules in batch and streaming mode."""

import json
import random
from pathlib import Path

import pytest

from tests.samples import login, message
from tests.support import at, append_parquet_file, make_df, collect_tuples
from wardlight.jobs.rules import monitor_custom_rules
from wardlight.operators.unions import union_with_source_name
from wardlight.policies.custom_rules import Rule, validate_rules
from wardlight.sources.tables import AppendTable

HIGH_MEAN_RULE = {
    "group_by": ["host"],
    "measures": {"mean": ["avg", "value"]},
    "having": "mean > 4",
}
SPIKE_RULE = {
    "group_by": ["host"],
    "steps": ["value < 3", "value > 6", "value < 3"],
    "size": 900,
}
ALL_RULE_KINDS = [
    {"name": "single", "where": "value = 9", "dedup_min": 30},
    {
        "name": "sliding_time",
        "window": "sliding_time",
        "size": 1500,
        **HIGH_MEAN_RULE,
        "dedup_min": 5,
    },
    {"name": "sliding_count", "window": "sliding_count", "size": 3, **HIGH_MEAN_RULE},
    {"name": "cumulative", "window": "cumulative", **HIGH_MEAN_RULE, "group_by": []},
    {
        "name": "time_batch",
        "window": "time_batch",
        "size": 420,
        "time": "received_at",
        **HIGH_MEAN_RULE,
    },
    {"name": "count_batch", "window": "count_batch", "size": 4, **HIGH_MEAN_RULE},
    {
        "name": "anchored_batch",
        "window": "anchored_batch",
        "size": 420,
        **HIGH_MEAN_RULE,
    },
    {"name": "sequence", **SPIKE_RULE},
    {"name": "attempts", **SPIKE_RULE, "overlapping": False},
    {"name": "drop", "rising": "-value", "by": 7, "size": 300, "from_other": "host"},
]


def test_alert_includes_group_key_and_event_context(spark):
    events_df = make_df(
        spark,
        "id long, ts timestamp, host string, value double",
        [(n, at(n), "h", 2.0 * n) for n in range(4)],
    )
    rule = Rule("busy", window="sliding_count", size=2, **HIGH_MEAN_RULE)
    ((group_key, ts, event_id, context),) = collect_tuples(rule.alerts(events_df, "id"))
    assert (json.loads(group_key), ts, event_id) == ({"host": "h"}, at(3), 3)
    assert json.loads(context).items() >= {"value": 6.0, "mean": 5.0}.items()


@pytest.mark.parametrize(
    "fault, reason",
    [
        ({"where": "valu > 1"}, "UNRESOLVED_COLUMN"),
        ({"having": "value >"}, "PARSE_SYNTAX_ERROR"),
        ({"window": "hopping"}, "unknown window"),
        (
            {"window": "cumulative", "measures": {"m": ["median", "value"]}},
            "unknown window measure",
        ),
        ({"colour": "red"}, "colour"),
        ({"name": "../up"}, "no usable rule name"),
        ({"name": "fine"}, "another rule"),
    ],
)
def test_invalid_rule_is_rejected_with_reason(spark, fault, reason):
    definitions = [{"name": "fine"}, {"name": "faulty", **fault}]
    valid_rules, ((_, actual_reason),) = validate_rules(
        definitions, make_df(spark, "metric_events", []), "event_id"
    )
    assert valid_rules == [Rule("fine")]
    assert reason in actual_reason


def test_json_event_rules_distinguish_very_large_timestamps(spark, run, tmp_path):
    count_is_two = {"measures": {"n": ["count", "1"]}, "having": "n = 2"}
    definitions = [
        {"name": "spaced", "dedup_min": 10},
        {"name": "twice", "window": "sliding_time", "size": 60, **count_is_two},
        {"name": "second", "window": "cumulative", **count_is_two},
        {"name": "pairs", "window": "count_batch", "size": 2, **count_is_two},
    ]
    (tmp_path / "rules.json").write_text(json.dumps(definitions))
    # Simulate a producer that sends epoch nanoseconds. Timestamps decrease as IDs increase.
    timestamps = [
        1709510400000000000 + offset for offset in (7_259_999, 7_200_000, 3_600_000, 0)
    ]
    log_records = [
        message(n, json.dumps({"timestamp": t}), "cql")
        for n, t in enumerate(timestamps)
    ]
    for batch in (log_records[::2], log_records[1::2]):
        append_parquet_file(Path(run.input), "service_log", batch)
        alerts_df = monitor_custom_rules(run, "cql", str(tmp_path / "rules.json"))
    assert collect_tuples(alerts_df, "rule_name", "event_id", "ts_ms") == [
        ("pairs", 0, timestamps[1]),
        ("pairs", 2, timestamps[3]),
        ("second", 2, timestamps[2]),
        *(("spaced", n, timestamps[n]) for n in (1, 2, 3)),
        ("twice", 0, timestamps[0]),
    ]


def test_out_of_order_stream_matches_batch_alerts_for_all_rule_kinds(
    spark, run, tmp_path
):
    rng = random.Random(6)

    def make_metric_events(first_id, count, day):
        return [
            {
                "event_id": first_id + offset,
                "host": rng.choice(["hot", "hot", None]),
                "ts": at(minutes=rng.randrange(-100, 100), days=day),
                "received_at": at(minutes=rng.randrange(200), days=day),
                "value": float(rng.randrange(10)),
            }
            for offset in range(count)
        ]

    # The second batch follows a long gap, and the third has late events in both earlier time ranges.
    batches = [
        make_metric_events(0, 150, 0),
        make_metric_events(200, 60, 5),
        make_metric_events(300, 4, 0) + make_metric_events(400, 4, 5),
    ]
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps(ALL_RULE_KINDS))
    for batch in batches:
        append_parquet_file(Path(run.input), "metric_events", batch + batches[0][:3])
        streaming_alerts_df = monitor_custom_rules(run, "metrics", str(rules_path))

    events_df = make_df(spark, "metric_events", sum(batches, []))
    batch_alerts_by_rule = {
        rule["name"]: Rule(**rule).alerts(events_df, "event_id")
        for rule in ALL_RULE_KINDS
    }
    expected = collect_tuples(union_with_source_name(batch_alerts_by_rule, "rule_name"))
    assert {row[0] for row in expected} == set(batch_alerts_by_rule)
    assert collect_tuples(streaming_alerts_df) == expected


def test_editing_rule_resets_only_its_own_state(spark, run, tmp_path):
    count_rule = {
        "window": "cumulative",
        "measures": {"n": ["count", "1"]},
        "having": "n = 2",
    }
    rules_path = tmp_path / "rules.json"
    for line_id, predicate in enumerate(["true", "NOT allowed"]):
        definitions = [
            {"name": "kept", **count_rule},
            {"name": "edited", "where": predicate, **count_rule},
            {"name": "1"},
        ]
        rules_path.write_text(json.dumps(definitions))
        append_parquet_file(
            Path(run.input), "service_log", [login(line_id, at(line_id))]
        )
        alerts_df = monitor_custom_rules(run, "security", str(rules_path))
    assert collect_tuples(alerts_df, "rule_name", "event_id") == [("kept", 1)]
    assert AppendTable.open(spark, f"{run.output}/invalid_rules").read().count() == 1


def test_rule_failure_is_isolated_and_reported_and_nan_does_not_alert(
    spark, run, tmp_path
):
    rules_path = tmp_path / "rules.json"
    definitions = [
        {"name": "divides", "where": "1/value > 2"},
        {"name": "high", "where": "value > 9"},
    ]
    rules_path.write_text(json.dumps(definitions))
    for first_id, values in [(0, [0.0, 10.0, float("nan")]), (3, [0.1, 11.0])]:
        events = [
            {"event_id": n, "ts": at(n), "value": v}
            for n, v in enumerate(values, first_id)
        ]
        append_parquet_file(Path(run.input), "metric_events", events)
        alerts_df = monitor_custom_rules(run, "metrics", str(rules_path))
    assert collect_tuples(alerts_df, "rule_name", "event_id") == [
        ("high", 1),
        ("high", 4),
    ]
    failed_rules_df = AppendTable.open(spark, f"{run.output}/failed_rules").read()
    ((name, reason),) = collect_tuples(failed_rules_df, "rule_name", "reason")
    assert name == "divides" and "DIVIDE_BY_ZERO" in reason
