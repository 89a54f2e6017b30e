"""Round-trip tests for the file, message and database sources."""

import gzip
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.samples import login
from tests.support import (
    assert_same_rows,
    at,
    append_parquet_file,
    make_df,
    rows,
    collect_tuples,
)
from wardlight.functions.times import DAY, HOUR, MINUTE
from wardlight.jobs import ingest
from wardlight.sources import files, messages
from wardlight.sources.database import DatabaseTable, get_database_url
from wardlight.sources.inputs import read_table, stream_records
from wardlight.sources.tables import ChangeLog

SCHEMA = "id long, ts timestamp, name string, value double"
EDGE_CASE_ROWS = [
    (0, at(0.000001), None, None),
    (1, at(days=6, minutes=630), "", math.nan),
    (2, at(days=1), ' padded "é😀"\n ', math.inf),
    (3, at(days=2), "long" * 20_000, -math.inf),
    (4, at(days=3), "x", 0.1 + 0.2),
]


def test_message_round_trip_preserves_values(spark):
    input_df = make_df(spark, SCHEMA, EDGE_CASE_ROWS)
    encoded_df = messages.encode_messages(input_df, F.col("id"))
    assert_same_rows(rows(messages.decode_messages(encoded_df, SCHEMA)), rows(input_df))


def test_message_decodes_to_zero_or_more_records(spark):
    values = ['[{"id": 1}, {"id": 2}]', '{"id": 3}', '{"id', "", None]
    messages_df = make_df(spark, "value string", [(value,) for value in values])
    assert collect_tuples(messages.decode_messages(messages_df, "id long")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_parse_kafka_url():
    assert messages.parse_kafka_url("kafka://a:1,b:2/audit") == ("a:1,b:2", "audit")
    with pytest.raises(ValueError, match="servers/topic"):
        messages.parse_kafka_url("kafka://a:1")


def test_forwards_alerts_and_retractions(spark, run, monkeypatch):
    # No Kafka broker is available in tests, so replace the topic with a file sink.
    monkeypatch.setattr(
        ingest, "topic_writer", lambda df, path: df.writeStream.option("path", path)
    )
    alerts_table = ChangeLog(spark, run.input, ["id"])
    for key in (1, 2):
        alerts_table.replace(make_df(spark, "id long", [(key,)]))
        ingest.forward_to_topic(run)
    assert collect_tuples(spark.read.parquet(run.output)) == [
        ("1", '{"id":1,"withdrawn":false,"batch":0}'),
        ("1", '{"id":1,"withdrawn":true,"batch":1}'),
        ("2", '{"id":2,"withdrawn":false,"batch":1}'),
    ]


def test_database_preserves_values_and_pushes_down_filters(spark, capsys):
    input_df = make_df(spark, SCHEMA, EDGE_CASE_ROWS)
    table = DatabaseTable(
        get_database_url(spark), "odd_rows", input_df.schema, connections=3
    )
    table.write(input_df.filter("id < 2"))
    table.write(input_df.filter("id >= 2"), append=True)
    assert_same_rows(rows(table.read(spark, at(), at(days=7))), rows(input_df))

    filtered_df = table.read(spark, at(days=1), at(days=3)).filter("id > 2")
    assert collect_tuples(filtered_df, "id") == [(3,)]
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "numPartitions=3" in plan and "*GreaterThan(id,2)" in plan


def test_template_expands_to_distinct_paths():
    hourly_paths = files.expand_template(
        "logs/${yyyy/MM-dd}/${HH}", at(days=2, minutes=612), DAY
    )
    assert list(hourly_paths.items())[::23] == [
        ("logs/2024/03-06/00", at(days=2)),
        ("logs/2024/03-06/23", at(days=2) + 23 * HOUR),
    ]
    assert list(files.expand_template("${HH}-${mm}", at(minutes=7), 3 * MINUTE)) == [
        "00-06",
        "00-07",
        "00-08",
    ]
    assert list(files.expand_template("${dd}", at(minutes=90), HOUR)) == ["04"]


def test_reads_only_directories_in_requested_period(spark, tmp_path):
    for name in ("03/23", "04/00", "04/07", "05/00"):
        (tmp_path / f"day+ {name}").mkdir(parents=True)
        (tmp_path / f"day+ {name}" / "audit.log").write_text(f"{name}\n{name}\n")
    lines_df = files.read_dated_folders(
        spark, str(tmp_path), "day+ ${dd}/${HH}", at(5), DAY
    )
    assert (
        collect_tuples(lines_df)
        == [(at(), "04/00")] * 2 + [(at() + 7 * HOUR, "04/07")] * 2
    )
    assert len(lines_df.inputFiles()) == 2
    assert files.read_dated_folders(spark, str(tmp_path), "${dd}", at(), DAY).isEmpty()


@pytest.mark.parametrize("header", [True, False])
def test_read_user_exports(spark, tmp_path, header):
    for name in ("ana", "Ana"):
        partition_dir = tmp_path / f"user_name={name}" / "log_day=2024-03-04"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.csv").write_text(
            "cmd,src\n" * header + 'open,"/a,""é""\n\\"\ncmd,src\n'
        )
    users_df = make_df(
        spark, "user_name string", [("ana",), ("ana",), ("absent",), (None,)]
    )
    exports_df = files.read_user_exports(
        spark, str(tmp_path), users_df, "cmd string, src string", header
    )
    assert collect_tuples(exports_df, "user_name", "log_day", "cmd", "src") == [
        ("ana", at().date(), "cmd", "src"),
        ("ana", at().date(), "open", '/a,"é"\n\\'),
    ]


def export(root: Path, user: str, day: int = 4) -> None:
    partition_dir = root / f"user_name={user}" / f"log_day=2024-03-{day:02}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.csv").write_text(f"day\n{day}\n{day}\n")


def test_lists_only_partitions_of_requested_users(spark, tmp_path):
    export(tmp_path, "ana")
    # Deliberately malformed partition value: the read would fail if this directory were listed.
    malformed_dir = tmp_path / "user_name=bo" / "log_day=never"
    malformed_dir.mkdir(parents=True)
    (malformed_dir / "part.csv").write_text("day\n0\n")
    users_df = make_df(spark, "user_name string", [("ana",), ("absent",)])
    exports_df = files.read_user_exports(spark, str(tmp_path), users_df, "day int")
    assert collect_tuples(exports_df) == [("ana", 4, at().date())] * 2
    empty_df = files.read_user_exports(
        spark, str(tmp_path), users_df.limit(0), "day int"
    )
    assert empty_df.isEmpty() and empty_df.columns == ["user_name", "day", "log_day"]


def test_small_export_files_are_packed_into_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    user_names = [f"user{i}" for i in range(40 * sc.defaultParallelism)]
    for name in user_names:
        export(tmp_path, name)
    users_df = make_df(spark, "user_name string", [(name,) for name in user_names])
    sc.setLocalProperty("spark.jobGroup.id", "small exports")
    try:
        actual = rows(
            files.read_user_exports(spark, str(tmp_path), users_df, "day int")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(actual) == 2 * len(user_names)
    assert spark.conf.getAll == original_conf

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small exports"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert 0 < sum(stage.numTasks for stage in stages if stage) < len(user_names) / 2


@pytest.mark.parametrize("users_per_scan", [1, 3, 4])
def test_exports_are_complete_regardless_of_users_per_scan(
    spark, tmp_path, users_per_scan
):
    root = tmp_path / "exports [a], b+"
    user_by_partition = {
        "ana": "ana",
        "007": "007",
        "svc%2Fetl": "svc/etl",
        "é +}": "é +}",
    }
    for name in (*user_by_partition, "unlisted"):
        export(root, name, 4)
        export(root, name, 5)
    users_df = make_df(
        spark,
        "user_name string",
        [(name,) for name in (*user_by_partition.values(), "absent")],
    )
    exports_df = files.read_user_exports(
        spark, str(root), users_df, "day int", True, users_per_scan
    )
    days = [(4, at().date()), (5, at(days=1).date())] * 2
    assert collect_tuples(exports_df) == sorted(
        (name, *day) for name in user_by_partition.values() for day in days
    )


def test_input_can_be_partitioned_by_any_column(spark, run):
    for line_id, site in enumerate(["north", "south"]):
        append_parquet_file(
            Path(run.input) / f"site={site}" / "hour=1",
            "service_log",
            [login(line_id, at())],
        )
        ingest.route_security_log(run)
    input_df = read_table(spark, run.input, "service_log")
    assert collect_tuples(input_df, "line_id", "site") == [(0, "north"), (1, "south")]
    assert input_df.columns == run.read("service_log").columns
    assert collect_tuples(ingest.route_security_log(run), "line_id") == [(0,), (1,)]


def test_log_files_are_ingested_once(run):
    nested_dir = Path(run.input) / "a" / "b"
    nested_dir.mkdir(parents=True)
    assert ingest.collect_log_files(run).isEmpty()
    (nested_dir / "plain.log").write_text("same\nsame\n")
    ingest.collect_log_files(run)
    (nested_dir.parent / "packed.log.gz").write_bytes(gzip.compress(" é \n".encode()))
    actual = collect_tuples(ingest.collect_log_files(run), "line", "path")
    assert [(line, Path(path).name) for line, path in actual] == [
        (" é ", "packed.log.gz"),
        ("same", "plain.log"),
        ("same", "plain.log"),
    ]


@pytest.mark.parametrize("loop, expected", [(False, "ab"), (True, "aaabb")])
def test_stream_records_with_and_without_looping(spark, run, loop, expected):
    table = run.facts("seen", (), time=None)
    run.each_batch(
        stream_records(spark, [("a",), ("b",)], "name string", 5, loop), table.append
    )
    assert "".join(name for (name,) in collect_tuples(table.read())) == expected
