"""Tests for policy validation and matching, sensitivity tagging and notification channels."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.samples import policy
from tests.support import at, make_df, rows, collect_tuples
from wardlight.functions.patterns import valid_pattern_or_null
from wardlight.policies import (
    catalog,
    conditions,
    definitions,
    delivery,
    evaluation,
    tagging,
)
from wardlight.policies.definitions import HDFS, SECURITY
from wardlight.session import overridden

LOGIN_SCHEMA = (
    "line_id long, site string, ts timestamp, user_name string, allowed boolean"
)
ACCESS_SCHEMA = f"""{LOGIN_SCHEMA}, host string, cmd string, src string, dst string,
    sensitivity_type string, security_zone string"""


def test_reports_first_validation_error_of_latest_revision(spark):
    denied_condition = ("allowed", "eq", "false")
    window_config = {"window_sec": 60, "min_count": 2, "group_field": "user_name"}
    revisions = [
        policy(1, "fixed", "security", ("nope", "eq", "x")),
        policy(2, "fixed", "security", denied_condition, **window_config),
        policy(3, "unknown", "Security", None),
        policy(4, "foreign field", "security", ("cmd", "regex", "(")),
        policy(5, "null element", "security", denied_condition, None),
        policy(6, "null value", "security", ("allowed", "eq", None)),
        policy(7, "odd op", "security", ("allowed", "EQ", "x")),
        policy(
            8, "bad pattern", "security", ("user_name", "iregex", "a)(b"), window_sec=0
        ),
        policy(9, "no count", "security", **{**window_config, "min_count": None}),
        policy(10, "no group", "security", **{**window_config, "group_field": None}),
        policy(11, "off", "security", ("user_name", "regex", "("), enabled=False),
        policy(12, "everything", "security", conditions=None),
    ]
    validated_df = definitions.newest_revisions(
        make_df(spark, "alert_policies", revisions)
    )
    assert collect_tuples(validated_df, "revision_id", "status", "reason") == [
        (2, "active", None),
        (3, "invalid", "application"),
        *((revision_id, "invalid", "condition") for revision_id in range(4, 8)),
        (8, "invalid", "pattern"),
        (9, "invalid", "window"),
        (10, "invalid", "window"),
        (11, "disabled", "pattern"),
        (12, "active", None),
    ]


@pytest.mark.parametrize("unrelated", [0, 600])
def test_policy_matches_are_independent_of_policy_count(spark, unrelated):
    users = ["ana", "ANA", "hanna", None]
    logins = [(n, "north", at(), user, n % 2 == 0) for n, user in enumerate(users)]
    logins.append((9, "south", at(), "ana", True))
    cases = {
        "all": ([], [0, 1, 2, 3]),
        "eq": ([("user_name", "eq", "NA")], [3]),
        "ne": ([("user_name", "ne", "ana")], [1, 2, 3]),
        "contains": ([("user_name", "contains", "an")], [0, 2]),
        "regex": ([("user_name", "regex", "an|.NA")], [1]),
        "ieq": ([("user_name", "ieq", "Ana")], [0, 1]),
        "icontains": ([("user_name", "icontains", "nN")], [2]),
        "iregex": ([("user_name", "iregex", "a.A")], [0, 1]),
        "long list": (
            [("user_name", "eq", name) for name in [*map(str, range(1500)), "ANA"]],
            [1],
        ),
        "either and": (
            [
                ("user_name", "eq", "ana"),
                ("allowed", "eq", "false"),
                ("user_name", "eq", "ANA"),
            ],
            [1],
        ),
    }
    cases |= {
        f"other {n}": ([("user_name", "regex", f"x{n}")], []) for n in range(unrelated)
    }
    revisions = [
        policy(n, name, "security", *case[0])
        for n, (name, case) in enumerate(cases.items())
    ]
    policies_df = definitions.get_active_policies(
        make_df(spark, "alert_policies", revisions), SECURITY
    )
    matches_df = evaluation.match_policies(
        make_df(spark, LOGIN_SCHEMA, logins), policies_df, SECURITY
    )
    expected = [(name, line_id) for name, case in cases.items() for line_id in case[1]]
    assert collect_tuples(matches_df, "policy_id", "line_id") == sorted(expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_event_prefilter_preserves_all_matches(spark, broadcast_limit):
    north = {"site": "north"}
    south = {"site": "south"}
    events = [
        {"line_id": 1, **north, "cmd": "open", "allowed": False, "src": "/a"},
        {"line_id": 2, **north, "cmd": "open", "allowed": True, "src": "/a"},
        {"line_id": 3, **north, "cmd": "open", "allowed": False, "src": "/b"},
        {"line_id": 4, **north},
        {"line_id": 5, **north, "cmd": "NA", "src": ""},
        {"line_id": 6, **north, "cmd": ""},
        {"line_id": 7, **south, "src": "/a"},
        {"line_id": 7, **south, "cmd": "open", "src": "/b"},
        {"line_id": 8, "site": "west"},
        {"line_id": 9, "cmd": "open", "allowed": False, "src": "/a"},
    ]
    denied_conditions = (
        ("cmd", "eq", "open"),
        ("cmd", "iregex", "OP.*"),
        ("allowed", "ne", "true"),
    )
    revisions = [
        policy(
            1,
            "mixed",
            "hdfs",
            *denied_conditions,
            ("src", "contains", "a"),
            ("dst", "eq", "NA"),
        ),
        policy(2, "missing", "hdfs", ("cmd", "eq", "NA"), ("allowed", "eq", "NA")),
        policy(3, "empty", "hdfs", ("cmd", "eq", "")),
        policy(4, "path only", "hdfs", ("src", "eq", "/a"), **south),
        policy(5, "command only", "hdfs", ("cmd", "eq", "open"), **south),
        policy(6, "everything", "hdfs", site="west"),
        policy(7, "nowhere", "hdfs", ("src", "eq", "/a"), site=None),
    ]
    policies_df = definitions.get_active_policies(
        make_df(spark, "alert_policies", revisions), HDFS
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        matches_df = evaluation.match_policies(
            make_df(spark, ACCESS_SCHEMA, events * 2), policies_df, HDFS
        )
        actual = collect_tuples(matches_df, "revision_id", "line_id")
        assert evaluation.match_policies(
            make_df(spark, ACCESS_SCHEMA, []), policies_df, HDFS
        ).isEmpty()
    assert actual == sorted(
        [(1, 1), (2, 4), (2, 5), (3, 6), (4, 7), (5, 7), (6, 8)] * 2
    )


def test_skips_path_conditions_when_no_policy_matches_the_command(spark, monkeypatch):
    original_passed_tests = conditions.passed_tests
    evaluated_paths = set()

    def spy_passed_tests(values_df, *args):
        evaluated_paths.update(
            collect_tuples(values_df.filter("field = 'src'"), "text")
        )
        return original_passed_tests(values_df, *args)

    monkeypatch.setattr(conditions, "passed_tests", spy_passed_tests)
    events = [
        {"site": "north", "cmd": cmd, "src": f"/{cmd}"} for cmd in ("open", "delete")
    ]
    delete_policy = policy(
        1, "deletions", "hdfs", ("cmd", "eq", "delete"), ("src", "regex", "/.*")
    )
    policies_df = definitions.get_active_policies(
        make_df(spark, "alert_policies", [delete_policy]), HDFS
    )
    matches_df = evaluation.match_policies(
        make_df(spark, ACCESS_SCHEMA, events), policies_df, HDFS
    )
    assert collect_tuples(matches_df, "src") == list(evaluated_paths) == [("/delete",)]


def test_equality_and_non_equality_predicates_reuse_the_values_exchange(spark):
    values_df = make_df(
        spark, "site string, text string", [("north", "a"), ("north", "b")]
    )
    predicates = [("north", "eq", "a", 1), ("north", "ne", "a", 2)]
    predicates_df = make_df(
        spark, "site string, op string, operand string, outcome int", predicates
    )
    matched_df = conditions.passed_tests(values_df, predicates_df, ["site"])
    assert sorted(map(tuple, matched_df.collect())) == [
        ("north", "a", 1),
        ("north", "b", 2),
    ]
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[site#\d+, text#\d+\]", plan)


def test_returns_no_hits_without_policies(spark):
    policies_df = definitions.get_active_policies(
        make_df(spark, "alert_policies", []), SECURITY
    )
    logins_df = make_df(spark, LOGIN_SCHEMA, [(1, "north", at(), "ana", False)])
    assert evaluation.compute_policy_hits(logins_df, policies_df, SECURITY).isEmpty()


@pytest.fixture(scope="module")
def rules(spark):
    rule_specs = [
        ("hdfs", "/Data/Ärzte", "HEALTH"),
        ("hdfs", "/data/ärzte", "LATER"),
        ("hdfs", "/data/x/.*", "LITERAL"),
        ("hdfs", "/data2/y", "OTHER"),
        ("hbase", "pay[", "BROKEN"),
        ("hbase", "hr:open", None),
        ("hbase", "^HR:|^$", "STAFF"),
        ("hive", "/hr/pay(", "BROKEN"),
        ("hive", "/hr/pay/wage|/hr", "WAGE"),
    ]
    return make_df(
        spark,
        "sensitivity_rules",
        [(n, "north", *rule) for n, rule in enumerate(rule_specs)],
    )


def make_site_df(spark, column, *values):
    return make_df(
        spark, f"site string, {column} string", [("north", value) for value in values]
    )


def test_path_rules_match_full_normalised_path_case_insensitively(spark, rules):
    expected = {
        "/DATA//x/../ÄRZTE/": "HEALTH",
        "/data/ärzte/a": "NA",
        "/data/x/a": "NA",
        "": "NA",
        None: "NA",
    }
    tagged_df = tagging.tag_by_path(make_site_df(spark, "src", *expected), rules)
    assert dict(collect_tuples(tagged_df, "src", "sensitivity_type")) == expected


def test_first_valid_matching_pattern_takes_precedence_even_with_null_type(
    spark, rules
):
    expected = {"hr:pay[": "STAFF", "hr:open": "NA", "": "NA", None: "NA"}
    tagged_df = tagging.tag_hbase_events(make_site_df(spark, "scope", *expected), rules)
    assert dict(collect_tuples(tagged_df, "scope", "sensitivity_type")) == expected
    assert collect_tuples(tagging.invalid_patterns(rules, "hbase"), "resource") == [
        ("pay[",)
    ]


@pytest.mark.parametrize("unrelated", [0, 1200])
def test_pattern_matches_are_independent_of_rule_count(spark, rules, unrelated):
    unrelated_rules = [
        (100 + n, "north", "hbase", f"^y{n}", "OTHER") for n in range(unrelated)
    ]
    rules = rules.union(make_df(spark, "sensitivity_rules", unrelated_rules))
    scopes_df = make_site_df(spark, "scope", "HR:hr:open", "HR:x", "HR:x", "x", None)
    pattern = valid_pattern_or_null(F.col("resource"))
    tagged_df = tagging.tag_by_pattern(
        scopes_df, "scope", tagging.filter_rules_by_kind(rules, "hbase"), pattern
    )
    assert collect_tuples(tagged_df, "scope", "sensitivity_type") == [
        (None, None),
        ("HR:hr:open", None),
        ("HR:x", "STAFF"),
        ("HR:x", "STAFF"),
        ("x", None),
    ]


def test_child_resources_match_only_at_a_path_separator(spark, rules):
    def collect_labels(label_fn, kind, *resources):
        labelled_rows = rows(
            label_fn(
                make_site_df(spark, "resource", *resources).withColumn(
                    "kind", F.lit(kind)
                )
            )
        )
        return {
            row["resource"]: (row["sensitivity_type"], row["child_types"])
            for row in labelled_rows
        }

    assert collect_labels(
        lambda df: catalog.label_files(df, rules), "hdfs", "/", "/data", "/data2/y"
    ) == {
        "/": (None, ["HEALTH", "LATER", "LITERAL", "OTHER"]),
        "/data": (None, ["LATER", "LITERAL"]),
        "/data2/y": ("OTHER", []),
    }
    assert collect_labels(
        lambda df: catalog.label_tables(df, rules, "hive"),
        "hive",
        "/hr",
        "/hr/pay",
        "/HR",
    ) == {
        "/hr": ("WAGE", ["BROKEN"]),
        "/hr/pay": (None, ["WAGE"]),
        "/HR": (None, []),
    }


def test_zone_lookup_uses_highest_entry_id_as_of_last_poll(spark):
    zone_updates = [
        (2, "h", "inner", at(30)),
        (1, "h", "stale", at(90)),
        (3, "h", None, at(180)),
    ]
    events = [("h", at(seconds)) for seconds in (59, 60, 179, 180)]
    events_df = make_df(spark, "host string, received_at timestamp", events)
    tagged_df = tagging.tag_zone_as_of_poll(
        events_df, make_df(spark, "ip_zones", zone_updates)
    )
    assert [
        row[1:]
        for row in collect_tuples(tagged_df, "received_at", "entry_id", "security_zone")
    ] == [
        (None, "NA"),
        (2, "inner"),
        (2, "inner"),
        (3, "NA"),
    ]


def test_keeps_valid_channels_when_other_entries_are_invalid(spark):
    notification_configs = [
        '[{"notificationType": "kafka"}, {"notificationType": "Email"}, 3]',
        '[{"notificationType": null}, {"notificationType": "store"}]',
        '[{"notificationType": "em',
        '{"notificationType": "store"}',
        "[]",
        None,
    ]
    revisions = [
        policy(n, "p", "hbase", notifications=config)
        for n, config in enumerate(notification_configs)
    ]
    channels_df, errors_df = delivery.parse_notification_channels(
        make_df(spark, "alert_policies", revisions)
    )
    assert collect_tuples(channels_df, "revision_id", "channel") == [
        (0, "kafka"),
        (1, "email"),
        (1, "store"),
    ]
    assert collect_tuples(errors_df, "revision_id", "reason") == [
        (0, "malformed_definition"),
        (0, "unknown_channel"),
        (2, "malformed_definition"),
        (3, "malformed_definition"),
    ]


def test_renders_unescaped_message_and_json_context(spark):
    alerts_df = make_df(
        spark, LOGIN_SCHEMA, [(1, "north", at(), 'a"b', None)]
    ).withColumn("policy_id", F.lit("5%"))
    (record,) = rows(delivery.render_alerts(alerts_df, "security", SECURITY.fields))
    assert record["message"] == (
        'The Policy "5%" has been detected with the below information: '
        'allowed="NA" timestamp="1709510400000" user_name="a"b" '
    )
    assert json.loads(record["context"]) == {
        "allowed": "NA",
        "timestamp": "1709510400000",
        "user_name": 'a"b',
    }
