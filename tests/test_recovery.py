"""Tests for job recovery and idempotency across crashes, reruns, and policy or lookup updates."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import audit, login, message, page, policy
from tests.support import at, append_parquet_file, collect_tuples
from wardlight.jobs import access, ingest, metrics
from wardlight.sources.folders import Folder
from wardlight.sources.tables import AppendTable, ChangeLog

DENIED_CONDITION = ("allowed", "eq", "false")
TWO_HIT_WINDOW = {"window_sec": 600, "group_field": "user_name", "min_count": 2}


def test_crash_before_each_table_commit_recovers_exactly_once(
    spark, run, tmp_path, monkeypatch
):
    revisions = [
        policy(
            1,
            "twice",
            "security",
            DENIED_CONDITION,
            **TWO_HIT_WINDOW,
            alert_dedup_min=10,
        ),
        policy(2, "broken", "security", ("allowed", "regex", "(")),
    ]
    policies_path = append_parquet_file(
        tmp_path / "policies", "alert_policies", revisions
    )
    append_parquet_file(
        Path(run.input),
        "service_log",
        [login(m, at(minutes=m)) for m in (5, 6, 12, 16)],
    )
    assert collect_tuples(
        access.monitor_authorization(run, policies_path), "line_id"
    ) == [(6,), (16,)]

    # The late-arriving denied login at minute 1 shifts the first alert and its throttle window.
    late_logins = [
        login(1, at(minutes=1)),
        login(5, at(minutes=5)),
        login(15, at(minutes=15)),
    ]
    append_parquet_file(
        Path(run.input), "service_log", [*late_logins, message(99, "cut", "security")]
    )
    original_publish = Folder.publish
    crashed_paths = set()

    def crash_once_per_table(folder, staged, name):
        if folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise ConnectionError("machine lost")
        original_publish(folder, staged, name)

    monkeypatch.setattr(Folder, "publish", crash_once_per_table)
    for _ in ("matches", "hits", "alerts"):
        with pytest.raises(StreamingQueryException, match="machine lost"):
            access.monitor_authorization(run, policies_path)
    assert collect_tuples(
        access.monitor_authorization(run, policies_path), "line_id", "n"
    ) == [(5, 2), (15, 3)]

    changelog = ChangeLog.open(spark, f"{run.output}/security_alerts")
    assert collect_tuples(changelog.changes(1), "line_id", "withdrawn") == [
        (5, False),
        (6, True),
        (15, False),
        (16, True),
    ]
    for table, expected in [
        ("quarantine", "unreadable_time"),
        ("invalid_policies", "pattern"),
    ]:
        rejected_df = AppendTable.open(spark, f"{run.output}/security_{table}").read()
        assert collect_tuples(rejected_df, "reason") == [(expected,)]


def test_policy_update_resets_only_that_policy(run, tmp_path):
    initial_revisions = [
        policy(n, name, "security", DENIED_CONDITION, **TWO_HIT_WINDOW)
        for n, name in enumerate(["edited", "kept", "off"])
    ]
    policies_path = append_parquet_file(
        tmp_path / "policies", "alert_policies", initial_revisions
    )
    append_parquet_file(Path(run.input), "service_log", [login(1, at(1))])
    assert access.count_hits_by_policy_revision(run, policies_path).isEmpty()

    new_revisions = [
        policy(
            3,
            "edited",
            "security",
            DENIED_CONDITION,
            **TWO_HIT_WINDOW,
            modified_at=at(2),
        ),
        policy(
            4,
            "off",
            "security",
            DENIED_CONDITION,
            **TWO_HIT_WINDOW,
            modified_at=at(2),
            enabled=False,
        ),
    ]
    append_parquet_file(Path(policies_path), "alert_policies", new_revisions)
    append_parquet_file(
        Path(run.input), "service_log", [login(2, at(2)), login(3, at(3))]
    )
    assert collect_tuples(
        access.count_hits_by_policy_revision(run, policies_path),
        "policy_id",
        "line_id",
        "n",
    ) == [
        ("edited", 3, 2),
        ("kept", 2, 2),
        ("kept", 3, 3),
    ]


def test_running_monitor_reloads_policies_and_ignores_duplicate_lines(
    spark, run, tmp_path
):
    policies_path = append_parquet_file(
        tmp_path / "policies", "alert_policies", [policy(1, "any", "security")]
    )
    append_parquet_file(Path(run.input), "service_log", [login(1, at(1))])
    with ThreadPoolExecutor() as pool:
        alerts_future = pool.submit(
            access.monitor_authorization, replace(run, every="1 second"), policies_path
        )
        while not (spark.streams.active or alerts_future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(
                Path(policies_path), "alert_policies", [policy(2, "any", "security")]
            )
            append_parquet_file(
                Path(run.input), "service_log", [login(1, at(1)), login(2, at(2))]
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_tuples(alerts_future.result(), "line_id", "revision_id") == [
        (1, 1),
        (2, 2),
    ]


def test_late_event_updates_upload_start_and_alert(run, tmp_path):
    upload_policy = policy(1, "upload", "hdfs", ("cmd", "eq", "user:copyFromLocal"))
    lookup_paths = (
        append_parquet_file(tmp_path / "policies", "alert_policies", [upload_policy]),
        append_parquet_file(tmp_path / "rules", "sensitivity_rules", []),
        append_parquet_file(tmp_path / "zones", "ip_zones", []),
    )
    temp_path = "/f._COPYING_"
    steps = [
        ("getfileinfo", temp_path),
        ("create", temp_path),
        ("getfileinfo", temp_path),
        ("delete", "/f"),
        ("rename", temp_path, "/f"),
    ]
    append_parquet_file(
        Path(run.input),
        "hdfs_audit_log",
        [audit(n, at(n), *step) for n, step in enumerate(steps, 1)],
    )
    assert collect_tuples(
        access.monitor_hdfs_audit(run, *lookup_paths), "line_id", "dst"
    ) == [(1, "/f")]

    append_parquet_file(
        Path(run.input), "hdfs_audit_log", [audit(9, at(-60), "getfileinfo", temp_path)]
    )
    assert collect_tuples(
        access.monitor_hdfs_audit(run, *lookup_paths), "line_id", "dst"
    ) == [(9, "/f")]


def test_lookup_update_applies_only_to_new_rows_in_running_stream(
    run, tmp_path, monkeypatch
):
    zones_path = append_parquet_file(
        tmp_path / "zones", "ip_zones", [(1, "10.0.0.7", "inner", at(-60))]
    )
    first_line = audit(1, at(), "open", "/a")
    for lines in ([first_line], [first_line, audit(2, at(60), "open", "/a")]):
        append_parquet_file(Path(run.input), "hdfs_audit_log", lines)
    original_publish = Folder.publish

    def publish_and_update_zones(folder, staged, name):
        original_publish(folder, staged, name)
        append_parquet_file(
            Path(zones_path), "ip_zones", [(2, "10.0.0.7", "outer", at(-30))]
        )

    monkeypatch.setattr(Folder, "publish", publish_and_update_zones)
    tagged_df = ingest.tag_audit_zones(replace(run, files_per_batch=1), zones_path)
    assert collect_tuples(tagged_df, "line_id", "security_zone") == [
        (1, "inner"),
        (2, "outer"),
    ]


def test_hive_alerts_and_rendered_records_use_earliest_page_per_job(spark, tmp_path):
    output_path = str(tmp_path / "output")
    policies_path = append_parquet_file(
        tmp_path / "policies", "alert_policies", [policy(1, "any", "hive")]
    )
    rules_path = append_parquet_file(tmp_path / "rules", "sensitivity_rules", [])
    for fetch_id, table, expected in [(5, "a", "a"), (9, "b", "a"), (1, "c", "c")]:
        query_xml = f"<name>hive.query.string</name><value>drop table {table}</value>"
        conf_page = page(
            fetch_id, "conf_xml", f"<conf><property>{query_xml}</property></conf>"
        )
        input_path = append_parquet_file(
            tmp_path / f"pages{fetch_id}", "job_pages", [conf_page]
        )
        alerts_df = access.monitor_hive_queries(
            spark, input_path, output_path, policies_path, rules_path
        )
        assert collect_tuples(alerts_df, "resource") == [(f"/null/{expected}",)]
    rendered_df = access.render_alerts(
        spark, f"{output_path}/hive_alerts", output_path, "hive"
    )
    assert collect_tuples(rendered_df, "resource") == [("/null/c",)]


def test_ingest_rerun_appends_only_new_rows(spark, tmp_path):
    output_path = str(tmp_path / "output")
    for line_id in (1, 2):
        input_path = append_parquet_file(
            tmp_path / "lines",
            "hdfs_audit_log",
            [audit(line_id, at(), "open", "/a"), message(0, None)],
        )
        events_df = ingest.ingest_hdfs_audit(spark, input_path, output_path)
    assert collect_tuples(events_df, "line_id") == [(1,), (2,)]
    assert collect_tuples(
        spark.read.parquet(f"{output_path}/quarantine"), "line_id", "reason"
    ) == [(0, "empty_line")]


def test_rejects_new_state_directory_for_existing_output(run, tmp_path):
    append_parquet_file(Path(run.input), "service_log", [login(1, at())])
    ingest.route_security_log(run)
    assert (Path(run.output) / "messages" / "batch=0" / "topic=failed_auth").is_dir()
    with pytest.raises(FileExistsError, match="another state folder"):
        ingest.route_security_log(replace(run, state=str(tmp_path / "other")))


def test_sink_receives_each_message_once_across_restarts(run):
    routes = metrics.Routes.from_json(
        '{"topics": {"a": null, "b": null}, "branches": {"high": "value > 1"}}'
    )
    received = []
    for event_id, topic in enumerate("abc"):
        event = {
            "event_id": event_id,
            "topic": topic,
            "ts": at(),
            "value": event_id * 2.0,
        }
        append_parquet_file(Path(run.input), "metric_events", [event, event])
        branches_df = metrics.fan_out_metrics(
            run,
            routes,
            lambda batch_df, _: received.extend(collect_tuples(batch_df, "topic")),
        )
    assert received == [("a",), ("a",), ("b",), ("b",)]
    assert collect_tuples(branches_df, "branch", "event_id") == [
        ("high", 1),
        ("high", 1),
    ]
