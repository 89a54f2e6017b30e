"""Tests that jobs read and parse input once and quarantine the same rows as the default parsers."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.samples import audit, format_log_time, login, message, page, policy
from tests.support import at, append_parquet_file, make_df, collect_tuples
from wardlight.functions.times import MINUTE
from wardlight.jobs import access, ingest, jobpages, rules
from wardlight.logs.hbase_audit import parse_hbase_lines
from wardlight.logs.hdfs_audit import parse_audit_lines
from wardlight.logs.json_events import QUERY_LOG_SCHEMA, parse_json_lines
from wardlight.logs.security import parse_security_lines
from wardlight.operators.chains import throttle
from wardlight.operators.timeline import Timeline
from wardlight.session import get_checkpoint_root
from wardlight.sources.tables import AppendTable
from wardlight.streaming.runner import StreamRun

PARSERS = {
    "hdfs": parse_audit_lines,
    "security": parse_security_lines,
    "hbase": parse_hbase_lines,
    "cql": partial(parse_json_lines, schema=QUERY_LOG_SCHEMA),
}
# These lines, and the malformed ones below, are synthetic test data.
VALID_LINES = {
    "hdfs": audit(1, at(), "delete", "/a")["line"],
    "security": login(1, at())["line"],
    "hbase": f"{format_log_time(at())} TRACE Logger: Access denied for user ana; reason: none"
    "; remote address: /10.0.0.7; request: get; context: (user=ana, scope=t, action=READ)",
    "cql": '{"timestamp": 1709510400000, "user": "ana"}',
}


def make_mixed_lines(log_type):
    """Return one valid and four invalid lines, each appearing twice."""
    texts = [VALID_LINES[log_type], None, "", " ", VALID_LINES[log_type][:30]]
    return [message(line_id, text, log_type) for line_id, text in enumerate(texts)] * 2


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator incremented each time a stream or job page row is read."""
    counter = spark.sparkContext.accumulator(0)
    count_udf = F.udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()

    def with_row_counter(read_fn):
        return lambda *args: read_fn(*args).filter(count_udf())

    monkeypatch.setattr(StreamRun, "read", with_row_counter(StreamRun.read))
    monkeypatch.setattr(jobpages, "read_table", with_row_counter(jobpages.read_table))
    return counter


@pytest.mark.parametrize("log_type", PARSERS)
def test_single_pass_parsing_returns_same_events_and_rejects(spark, log_type):
    null_key_lines = [
        message(None, text, log_type, site=None)
        for text in (VALID_LINES[log_type], None)
    ]
    for records, row_counts in [
        ([*make_mixed_lines(log_type), *null_key_lines], (3, 9)),
        ([], (0, 0)),
    ]:
        lines_df = make_df(spark, "service_log", records)
        parse = PARSERS[log_type]
        for actual_df, expected_df, row_count in zip(
            parse(lines_df, once=True), parse(lines_df), row_counts
        ):
            actual = collect_tuples(actual_df)
            assert (actual, actual_df.dtypes, len(actual)) == (
                collect_tuples(expected_df),
                expected_df.dtypes,
                row_count,
            )


@pytest.mark.parametrize("log_type", PARSERS)
def test_monitor_reads_each_line_once(spark, run, tmp_path, rows_read, log_type):
    policies_path = append_parquet_file(
        tmp_path / "policies", "alert_policies", [policy(1, "all", log_type)]
    )
    rules_path = append_parquet_file(tmp_path / "rules", "sensitivity_rules", [])
    zones_path = append_parquet_file(tmp_path / "zones", "ip_zones", [])
    monitors = {
        "hdfs": partial(access.monitor_hdfs_audit, rules=rules_path, zones=zones_path),
        "security": access.monitor_authorization,
        "hbase": partial(access.monitor_hbase_audit, rules=rules_path),
        "cql": access.monitor_json_stream,
    }
    lines = make_mixed_lines(log_type)
    append_parquet_file(
        Path(run.input),
        "hdfs_audit_log" if log_type == "hdfs" else "service_log",
        lines,
    )
    assert collect_tuples(monitors[log_type](run, policies_path), "line_id") == [(0,)]
    quarantine_df = AppendTable.open(
        spark, f"{run.output}/{log_type}_quarantine"
    ).read()
    invalid_lines = [(row["line_id"], row["line"]) for row in lines[1:5]]
    assert collect_tuples(quarantine_df, "line_id", "line") == invalid_lines
    assert rows_read.value == len(lines)


def test_topics_are_read_once_and_quarantine_preserves_raw_bytes(spark, run, rows_read):
    valid = [(name, 0, line.encode()) for name, line in VALID_LINES.items()]
    invalid = [
        ("", 1, b"nameless", "unknown_topic"),
        (None, 2, b"\xfe", "unknown_topic"),
        ("other", 3, None, "unknown_topic"),
        ("hdfs", 4, None, "empty_line"),
        ("hdfs", 5, b"", "empty_line"),
        ("hbase", 6, b"\xff cut", "unreadable_time"),
        ("cql", 7, "{\N{REPLACEMENT CHARACTER}".encode(), "not_a_json_object"),
    ]
    records = [
        (topic, 0, offset, at(), None, value)
        for topic, offset, value, *_ in valid + invalid
    ] * 2
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    initial_checkpoints = set(checkpoint_root.iterdir())
    for batch in ([], records):
        append_parquet_file(Path(run.input), "topic_records", batch)
        outcomes_df = ingest.ingest_topics(
            run, [f"{name}={name}" for name in VALID_LINES]
        )
    events = collect_tuples(
        outcomes_df.filter("outcome = 'event'"), "topic", "user_name"
    )
    assert events == [(name, "ana") for name in sorted(VALID_LINES)]
    quarantine_df = AppendTable.open(spark, f"{run.output}/quarantine").read()
    assert Counter(
        collect_tuples(quarantine_df, "topic", "msg_offset", "value", "reason")
    ) == Counter(invalid)
    assert set(checkpoint_root.iterdir()) == initial_checkpoints
    assert rows_read.value == len(records)


def test_configuration_pages_are_read_once(spark, tmp_path, rows_read):
    def make_conf_xml(statement):
        settings = {
            "hive.query.string": statement,
            "hive.current.database": "d",
        }.items()
        properties = (
            f"<property><name>{k}</name><value>{v}</value></property>"
            for k, v in settings
        )
        return f"<conf>{''.join(properties)}</conf>"

    bodies = [make_conf_xml("SELECT a FROM t"), make_conf_xml(" "), None, "<conf>"]
    pages = [page(n, "conf_xml", body, f"job_{n}") for n, body in enumerate(bodies)] * 2
    input_path = append_parquet_file(tmp_path / "pages", "job_pages", pages)
    output_path = tmp_path / "output"
    access_df = jobpages.extract_hive_access(spark, input_path, str(output_path))
    assert collect_tuples(access_df, "job_id", "resource") == [("job_0", "/d/t/a")]
    for table, expected in [
        ("unsupported_statements", [("job_1", "empty_statement")]),
        ("quarantine", [("job_2", "empty_page"), ("job_3", "unreadable_page")]),
    ]:
        rejected_df = AppendTable.open(spark, f"{output_path}/{table}").read()
        assert collect_tuples(rejected_df, "job_id", "reason") == expected
    assert rows_read.value == len(pages)


def test_throttle_does_not_trigger_count_action(spark, monkeypatch):
    hits_df = make_df(
        spark, "id long, ts timestamp", [(1, at()), (2, at(1)), (3, at(60))]
    )
    monkeypatch.setattr(
        type(hits_df), "count", lambda _: pytest.fail("the rows were counted")
    )
    timeline = Timeline([], "ts", ["id"])
    assert collect_tuples(throttle(hits_df, timeline, MINUTE), "id") == [(1,), (3,)]
    assert collect_tuples(throttle(hits_df.limit(0), timeline, MINUTE)) == []


@pytest.mark.parametrize("begun_unsplit", [False, True])
def test_matches_are_partitioned_by_window_kind_unless_existing_layout_differs(
    spark, run, tmp_path, monkeypatch, begun_unsplit
):
    per_event_rule = {"rule_id": 1, "site": "north", "enabled": True}
    window = {"window_kind": "event_slide", "window_size": 60, "measure": "count"}
    windowed_rule = {
        **per_event_rule,
        **window,
        "rule_id": 2,
        "compare_op": ">=",
        "threshold": 2.0,
    }
    rules_path = append_parquet_file(
        tmp_path / "rules", "metric_rules", [per_event_rule, windowed_rule]
    )

    def append_event_and_collect_alerts(event_id):
        event = {
            "event_id": event_id,
            "site": "north",
            "ts": at(event_id),
            "value": 1.0,
        }
        append_parquet_file(Path(run.input), "metric_events", [event, event])
        return collect_tuples(
            rules.monitor_metric_rules(run, rules_path), "rule_id", "event_id"
        )

    with monkeypatch.context() as patch:
        if begun_unsplit:
            patch.setattr(rules, "_split_by_kind", lambda table: table)
        assert append_event_and_collect_alerts(1) == [(1, 1)]
    assert append_event_and_collect_alerts(2) == [(1, 1), (1, 2), (2, 2)]
    partition_dirs = AppendTable.open(spark, f"{run.state}/time_matches").folders()
    assert (
        any("/window_kind=event_slide/" in name for name in partition_dirs)
        != begun_unsplit
    )
