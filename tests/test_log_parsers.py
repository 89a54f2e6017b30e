"""Tests for parsing log lines into events. All lines, including malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.samples import audit, message
from tests.support import at, make_df, rows, collect_tuples
from wardlight.logs import commands, gc, hdfs_audit, security
from wardlight.logs.hbase_audit import parse_hbase_lines
from wardlight.logs.json_events import (
    QUERY_LOG_SCHEMA,
    EventField,
    EventSchema,
    parse_json_lines,
)

TIME = "2024-03-04 00:00:01,500"


@pytest.fixture
def lines(spark):
    return lambda *texts: make_df(
        spark, "service_log", [message(*item) for item in enumerate(texts)]
    )


def reject_reasons(parsed):
    return [reason for _, reason in collect_tuples(parsed.rejects, "line_id", "reason")]


def test_audit_values_are_delimited_by_field_markers(lines):
    parsed = hdfs_audit.parse_audit_lines(
        lines(
            f"{TIME} x allowed=TRUE  ugi=ana/n@R (auth:X)\tip=/10.0.0.7"
            " cmd=open src=/é b dst=null perm=",
            f"{TIME} allowed=yes ugi= ip=/ cmd=rename src=/a/cmd=x/dt=1\n dst=/b\tc perm=x perm=y",
        )
    )
    assert collect_tuples(
        parsed.rows,
        "line_id",
        "ts",
        "user_name",
        "host",
        "cmd",
        "src",
        "dst",
        "allowed",
    ) == [
        (0, at(1.5), "ana", "10.0.0.7", "open", "/é b", None, True),
        (1, at(1.5), "", "", "rename", "/a/cmd=x/dt=1", "/b\tc", False),
    ]


def test_malformed_audit_lines_are_rejected_with_a_reason(lines):
    fields = "allowed=true ugi=ana ip=/1 cmd=open src=/a dst=null perm=null"
    parsed = hdfs_audit.parse_audit_lines(
        lines(
            None,
            " \t",
            f"2024-02-30 00:00:00,000 {fields}",
            f"{TIME} {fields[:-10]}",
            f"{TIME} {fields.replace('/a', '/perm=1')}",
            f"{TIME} src=early {fields}",
        )
    )
    assert parsed.rows.isEmpty()
    assert (
        reject_reasons(parsed)
        == ["empty_line"] * 2 + ["unreadable_time"] + ["missing_or_misplaced_field"] * 3
    )


def test_forced_upload_detection_requires_all_steps_within_an_hour(spark):
    def make_upload_lines(first_id, target, minutes, renamed_to=None):
        temp_path = f"{target}._COPYING_"
        steps = [
            ("getfileinfo", temp_path),
            ("create", temp_path),
            ("getfileinfo", temp_path),
            ("delete", target),
        ]
        initial_lines = [
            audit(first_id + n, at(), *step) for n, step in enumerate(steps)
        ]
        return [
            *initial_lines,
            audit(
                first_id + 4,
                at(minutes=minutes),
                "rename",
                temp_path,
                renamed_to or target,
            ),
        ]

    log_lines = (
        make_upload_lines(10, "/ok", 60) * 2
        + make_upload_lines(20, "/slow", 60.1)
        + make_upload_lines(30, "/moved", 1, "/other")
    )
    uploads_df = commands.detect_forced_uploads(
        make_df(spark, "hdfs_audit_log", log_lines)
    )
    assert collect_tuples(uploads_df, "line_id", "cmd", "src", "dst") == [
        (10, "user:copyFromLocal", None, "/ok")
    ]


def test_parses_and_routes_security_lines(lines):
    input_df = lines(
        f"{TIME} INFO Logger: Authorization SUCCESSFUL for Ana/n@R (auth:KERBEROS) for protocol=x",
        f"{TIME} WARN Logger: Auth failed for 10.0.0.7:4711:null (no ticket)",
        f"{TIME} WARN Logger: Auth failed for ana: too short",
        f"{TIME} no colon before any blank here",
        f"{TIME} INFO Logger: Auth successful for ana@R",
    )
    parsed = security.parse_security_lines(input_df)
    assert collect_tuples(parsed.rows, "line_id", "user_name", "allowed") == [
        (0, "Ana", True),
        (1, "10.0.0.7:4711:null", False),
        (4, "ana", True),
    ]
    assert reject_reasons(parsed) == ["short_message"] * 2
    assert collect_tuples(
        security.route_security_lines(input_df), "line_id", "topic", "msg_key"
    ) == [
        (0, "security", None),
        (1, "failed_auth", "10.0.0.7"),
        (2, "failed_auth", "ana"),
        (3, "security", None),
        (4, "security", "ana"),
    ]


def test_routing_key_uses_first_matching_pattern(lines):
    routing_key = security.extract_routing_key(
        F.col("line"), r"ugi=(\w+)", r"user (\w+)"
    )
    keyed_df = lines("user bo ugi=ana", "user bo", "nobody").withColumn(
        "key", routing_key
    )
    assert collect_tuples(keyed_df, "line_id", "key") == [
        (0, "ana"),
        (1, "bo"),
        (2, None),
    ]


def test_parses_hbase_lines(lines):
    def make_line(address, context, status="allowed"):
        prefix = (
            f"{TIME} TRACE AccessController: Access {status} for user x; reason: a; b"
        )
        return f"{prefix}; remote address: {address}; request: get; context: ({context}"

    parsed = parse_hbase_lines(
        lines(
            make_line(
                "/10.0.0.7",
                "user=ana (auth:SIMPLE),scope=orders,family=info, action=READ)",
            ),
            make_line("", "scope=a, scope = ns:t ,family=f,note)", "denied"),
            make_line("h", "user=, scope=orders, family=, action=)"),
            make_line("h", "user=ana"),
            make_line("h", "user=ana)", "pending"),
        )
    )
    assert collect_tuples(
        parsed.rows, "line_id", "user_name", "host", "action", "scope", "status"
    ) == [
        (0, "ana", "10.0.0.7", "READ", "default:orders:info", "allowed"),
        (1, None, "", None, "ns:t:f", "denied"),
        (2, "", "h", "", "orders", "allowed"),
    ]
    assert reject_reasons(parsed) == ["unknown_layout"] * 2


def test_json_fields_are_coerced_to_schema_types(lines):
    cases = [
        ('"user": "a", "user": "b", "User": "c", "timestamp": "-17"', "b", -17),
        ('"user": "", "timestamp": 9223372036854775807', "", 2**63 - 1),
        ('"user": ["a", "b"], "timestamp": 9223372036854775808', "a,b", -1),
        ('"user": [], "timestamp": 1.0', "", -1),
        ('"user": ["a", null], "timestamp": true', "NA", -1),
        ('"user": ["a", 1], "timestamp": ["1"]', "NA", -1),
        ('"user": 123456789012345678901', "123456789012345678901", -1),
        ('"user": false, "extra": {"k": 1, "k": 2}', "false", -1),
        ('"user": 1.0, "extra": 1e999', "NA", -1),
        ('"user": "a", "user": null', "NA", -1),
        ('"user": {"name": "a"}', "NA", -1),
    ]
    input_df = lines(
        *(f"{{{members}}}" for members, _, _ in cases), "", "[{}]", "{} {}", '"text"'
    )
    parsed = parse_json_lines(input_df, QUERY_LOG_SCHEMA)
    expected = [(line_id, *case[1:]) for line_id, case in enumerate(cases)]
    assert collect_tuples(parsed.rows, "line_id", "user_name", "ts_ms") == expected
    assert reject_reasons(parsed) == ["empty_message"] + ["not_a_json_object"] * 3


def test_custom_schema_sets_types_and_defaults(lines):
    fields = [
        {"name": "at", "type": "long"},
        {"name": "rows", "type": "int", "member": "row.count", "default": 0},
        {"name": "share", "type": "double"},
        {"name": "cached", "type": "boolean"},
    ]
    schema_json = json.dumps({"log_type": "x", "time_field": "at", "fields": fields})
    input_df = lines(
        '{"at": 5, "row.count": 3, "share": 0.5, "cached": false}',
        '{"row.count": 3e10}',
    )
    events_df = parse_json_lines(input_df, EventSchema.from_json(schema_json)).rows
    assert collect_tuples(events_df, "at", "rows", "share", "cached") == [
        (-1, 0, None, True),
        (5, 3, 0.5, False),
    ]
    with pytest.raises(ValueError, match="unsupported type"):
        EventField("tags", "map")


GC_TIME = "2024-03-03T17:00:03.000-0700: 9.5:"
GC_CPU_TIMES = "[Times: user=0.30 sys=0.00, real=0.77 secs]"
YOUNG_GC_LINE = (
    f"{GC_TIME} [GC 9.5: [ParNew: 800K->100K(900K), 0.12 secs]"
    f" 5000K->4300K(9000K), 0.13 secs] {GC_CPU_TIMES}"
)
CONCURRENT_MODE_FAILURE = (
    " (concurrent mode failure): 70K->20K(80K), 14.1 secs] 75K->60K(90K),"
    f" [CMS Perm : 12K->4K(13K)], 14.6 secs] {GC_CPU_TIMES} "
)


def test_parses_gc_pause_types(lines):
    parsed = gc.parse_gc_lines(
        lines(
            YOUNG_GC_LINE,
            f"{GC_TIME} [GC [1 CMS-initial-mark: 70K(80K)] 71K(90K), 0.06 secs] {GC_CPU_TIMES}",
            f"{GC_TIME} [GC[YG occupancy: 3 K (9 K)] [1 CMS-remark: 60K(80K)]"
            f" 64K(90K), 0.19 secs] {GC_CPU_TIMES}",
            f"{GC_TIME} [ParNew (promotion failed): 6K->5K(9K), 0.2 secs]"
            f"[CMS-concurrent-sweep: 3/4 secs] {GC_CPU_TIMES}",
            CONCURRENT_MODE_FAILURE,
            f"{GC_TIME} [CMS-concurrent-mark: 3.1/3.4 secs] {GC_CPU_TIMES}",
            YOUNG_GC_LINE[:-5],
            YOUNG_GC_LINE.replace("03-03", "13-03"),
            "Heap after GC",
        )
    )
    pauses_df = parsed.rows.drop("site", "source_host", "line")
    empty_stats = (False, 0, 0)
    assert collect_tuples(pauses_df) == [
        (
            0,
            at(3),
            "YoungGC",
            0.13,
            True,
            800,
            900,
            *empty_stats,
            *empty_stats,
            True,
            5000,
            9000,
        ),
        (
            1,
            at(3),
            "TenuredGC",
            0.06,
            *empty_stats,
            False,
            70,
            80,
            *empty_stats,
            *empty_stats,
        ),
        (
            2,
            at(3),
            "TenuredGC",
            0.19,
            *empty_stats,
            True,
            60,
            80,
            *empty_stats,
            *empty_stats,
        ),
        (
            3,
            at(3),
            "YoungGC",
            0.77,
            True,
            6,
            9,
            *empty_stats,
            *empty_stats,
            *empty_stats,
        ),
        (
            4,
            None,
            "FullGC",
            14.6,
            *empty_stats,
            True,
            70,
            80,
            True,
            12,
            13,
            *empty_stats,
        ),
    ]
    assert reject_reasons(parsed) == ["cut_line", "unreadable_time", "no_pause_marker"]


def test_forward_fills_timestamps_per_host_across_large_id_gaps(spark):
    log_lines = [
        message(-(2**50), CONCURRENT_MODE_FAILURE),
        message(5, YOUNG_GC_LINE),
        message(2**20, CONCURRENT_MODE_FAILURE),
        message(2**62, CONCURRENT_MODE_FAILURE),
        message(6, CONCURRENT_MODE_FAILURE, source_host="nn2"),
    ]
    pauses_df = gc.forward_fill_timestamps(
        gc.parse_gc_lines(make_df(spark, "service_log", log_lines)).rows
    )
    ts_by_line_id = {row["line_id"]: row["ts"] for row in rows(pauses_df)}
    assert ts_by_line_id == {
        -(2**50): None,
        5: at(3),
        2**20: at(3),
        2**62: at(3),
        6: None,
    }


def test_alerts_when_total_pause_time_equals_threshold(spark):
    schema = (
        "line_id long, site string, source_host string, ts timestamp, pause_sec double"
    )
    pauses_df = make_df(
        spark, schema, [(n, "north", "nn1", at(n), 0.3) for n in range(100)]
    )
    alerts_df = gc.pause_alerts(
        pauses_df.withColumn("perm_gced", F.col("line_id") == 99)
    )
    assert collect_tuples(alerts_df, "rule_name", "line_id", "paused_sec") == [
        ("full_gc", 99, 0.3),
        ("long_pauses", 99, 30.0),
    ]
