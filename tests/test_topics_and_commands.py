"""Tests for topic ingestion into events and rejects, and command patterns in the audit monitor."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.samples import audit, policy
from tests.support import at, append_parquet_file, make_df, collect_tuples
from wardlight.jobs import access, ingest
from wardlight.logs.commands import parse_command_patterns
from wardlight.sources.inputs import decode_records
from wardlight.sources.tables import AppendTable

DOUBLE_RENAME_PATTERN = {
    "name": "user:shuffle",
    "key": "src",
    "within_sec": 60,
    "steps": [
        {"where": "cmd = 'rename'"},
        {"where": "cmd = 'rename'", "equals": "a.dst"},
    ],
    "fields": {"dst": "b.dst", "allowed": "false"},
}


def record(offset, value, topic="audit"):
    return topic, 1, offset, at(), [("site", b"north")], value


def test_pattern_step_matches_destination_of_previous_step(spark):
    renames = [
        (1, 0, "/a", "/b"),
        (2, 60, "/b", "/c"),
        (3, 121, "/c", "/d"),
        (4, 200, "/same", "/same"),
        (5, 300, "/e", "null"),
        (6, 301, "null", "/f"),
    ]
    lines = [
        audit(line_id, at(seconds), "rename", *paths)
        for line_id, seconds, *paths in renames
    ]
    (pattern,) = parse_command_patterns(json.dumps([DOUBLE_RENAME_PATTERN]))
    matches_df = pattern.find(make_df(spark, "hdfs_audit_log", lines * 2))
    columns = "cmd", "line_id", "last_id", "src", "dst", "allowed"
    assert collect_tuples(matches_df, *columns) == [
        ("user:shuffle", 1, 2, "/a", "/c", False)
    ]
    with pytest.raises(ValueError, match="share a key"):
        replace(pattern, overlapping=False)


def test_ingest_records_every_message_outcome_and_feeds_audit_monitor(
    spark, run, tmp_path
):
    renames = [
        audit(0, at(n), "rename", f"/{n}", f"/{n + 1}")["line"].encode()
        for n in range(2)
    ]
    # Two valid messages followed by deliberately corrupted ones.
    records = [
        record(n, value)
        for n, value in enumerate([*renames, None, b"", b" ", b"\xff cut"])
    ]
    for batch in (records[:4], [*records, record(0, renames[0], "other")]):
        append_parquet_file(tmp_path / "input", "topic_records", batch)
        outcomes_df = ingest.ingest_topics(run, ["audit=hdfs"], max_partitions=10)
    expected = [
        "event",
        "event",
        "empty",
        "empty",
        "unparsable",
        "unparsable",
        "unparsable",
    ]
    assert [
        row[-1] for row in collect_tuples(outcomes_df, "topic", "msg_offset", "outcome")
    ] == expected
    quarantined = collect_tuples(
        AppendTable.open(spark, f"{run.output}/quarantine").read(), "value"
    )
    assert (b"\xff cut",) in quarantined

    (tmp_path / "patterns.json").write_text(json.dumps([DOUBLE_RENAME_PATTERN]))
    shuffle_policy = policy(1, "shuffle", "hdfs", ("cmd", "eq", "user:shuffle"))
    monitor_dirs = {
        name: str(tmp_path / f"monitor_{name}") for name in ("output", "state")
    }
    alerts_df = access.monitor_hdfs_audit(
        replace(run, input=f"{run.output}/audit_events", **monitor_dirs),
        append_parquet_file(tmp_path / "policies", "alert_policies", [shuffle_policy]),
        append_parquet_file(tmp_path / "rules", "sensitivity_rules", []),
        append_parquet_file(tmp_path / "zones", "ip_zones", []),
        str(tmp_path / "patterns.json"),
    )
    assert collect_tuples(alerts_df, "line_id", "src", "dst") == [(1, "/0", "/2")]


def test_decode_records_never_silently_drops_messages(spark):
    records_df = make_df(spark, "topic_records", [record(0, b"no json", "security")])
    keyed_df = records_df.withColumn("key", F.lit(b"ana"))
    lines_df = decode_records(keyed_df, "service_log")
    assert collect_tuples(lines_df) == [(1, "north", "NA", "security", at(), "no json")]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        decode_records(keyed_df, "metric_events").collect()
