"""Tests for output tables: atomic batches, idempotent writes, retractions and snapshots."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, collect_tuples
from wardlight.sources.spans import TimeRanges
from wardlight.sources.tables import AppendTable, ChangeLog, SnapshotTable

SCHEMA = "id long, ts timestamp, value double"


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "a [table] *")


@pytest.fixture
def given(spark):
    def build_df(*records):
        return make_df(
            spark, SCHEMA, [(key, at(days=day), value) for key, day, value in records]
        )

    return build_df


def content(table):
    return collect_tuples(table.read(), "id", "value")


def test_append_is_idempotent_per_batch_id(spark, path, given):
    table = AppendTable(spark, path, ["id"], "ts")
    table.append(given((1, 0, 1.0), (1, 0, 1.0)), batch_id=0)
    table.append(given((2, 0, 2.0)), batch_id=0)
    assert content(table) == [(1, 1.0), (1, 1.0)]


def test_append_new_deduplicates_by_key(spark, path, given):
    table = AppendTable(spark, path, ["id"], "ts")
    table.append_new(given((1, 0, 1.0), (1, 0, 1.0), (None, 1, 0.0)))
    table.append_new(given((1, 0, 1.0), (None, 1, 0.0), (2, 2, 2.0)))
    assert content(AppendTable.open(spark, path)) == [(None, 0.0), (1, 1.0), (2, 2.0)]
    assert collect_tuples(table.changes(1), "id") == [(2,)]


def test_failed_write_is_not_committed(spark, path, given):
    table = AppendTable(spark, path, ["id"], "ts")
    with pytest.raises(Exception, match="lost"):
        table.append(
            given((1, 0, 1.0)).withColumn("value", F.raise_error("lost").cast("double"))
        )
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(given((2, 0, 2.0)))
    assert content(table) == [(2, 2.0)]


def test_empty_table_preserves_schema(spark, path, given):
    table = ChangeLog(spark, path, ["id"], "ts")
    table.upsert(given())
    assert table.read().dtypes == given().dtypes
    assert content(table) == []


def test_read_prunes_day_partitions(spark, path, given):
    table = AppendTable(spark, path, ["id"], "ts")
    table.append(given(*((day, day, 0.0) for day in range(4))))
    input_files = table.read(TimeRanges.between(at(days=1.5), at(days=3))).inputFiles()
    assert {Path(name).parent.name for name in input_files} == {
        "day=2024-03-05",
        "day=2024-03-06",
    }


def test_time_ranges_merge_adjacent_hours(spark):
    timestamps = [at(minutes=minute) for minute in (5, 59, 60, 200)] + [None]
    df = make_df(spark, "ts timestamp", [(ts,) for ts in timestamps])
    time_ranges = TimeRanges.of(df, "ts")
    expected_ranges = [
        TimeRanges.between(at(minutes=60 * start), at(minutes=60 * end)).ranges[0]
        for start, end in [(0, 2), (3, 4)]
    ]
    assert time_ranges == TimeRanges(tuple(expected_ranges), undated=True)
    assert df.filter(time_ranges.may_hold("ts")).count() == len(timestamps)
    assert [
        time_ranges.touches(day) for day in ("2024-03-03", "2024-03-04", "undated")
    ] == [False, True, True]


def test_partition_metadata_stores_consecutive_batches_as_ranges(spark, path, given):
    table = AppendTable(spark, path, ["id"], "ts")
    for batch_id, day in enumerate([0, 0, 0, 1, 0], start=7):
        table.append(given((batch_id, day, 0.0)), batch_id)
    batch_ranges = AppendTable.open(spark, path).metadata()["contents"]
    assert batch_ranges == {
        "day=2024-03-04": [[7, 9], [11, 11]],
        "day=2024-03-05": [[10, 10]],
    }


def test_changelog_records_only_changed_rows(spark, path, given):
    table = ChangeLog(spark, path, ["id"], "ts")
    table.upsert(given((1, 0, 1.0), (2, 0, 2.0), (3, 0, 3.0)))
    table.upsert(
        given((1, 0, 1.0), (2, 0, 2.5)), superseded=given((3, 0, 0.0)).drop("value")
    )
    assert collect_tuples(table.changes(1), "id", "value", "withdrawn") == [
        (2, 2.0, True),
        (2, 2.5, False),
        (3, 3.0, True),
    ]
    table.upsert(given((2, 5, 2.0), (3, 0, 3.0)), at_any_time=True)
    assert content(table) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    table.replace(given((3, 0, 3.0)))
    assert content(table) == [(3, 3.0)]


def test_merge_is_idempotent_per_batch_id(spark, path, given):
    def sum_values(df):
        return df.groupBy("id", "ts").agg(F.sum("value").alias("value"))

    table = ChangeLog(spark, path, ["id", "ts"], "ts")
    for batch_id in (0, 1, 1):
        table.merge(
            given((1, 0, 1.0), (1, 0, 2.0), (batch_id + 5, 1, 1.0)),
            sum_values,
            batch_id,
        )
    assert content(table) == [(1, 6.0), (5, 1.0), (6, 1.0)]


def test_downstream_job_can_stream_table_changes(spark, path, given, run):
    source_table = ChangeLog(spark, path, ["id"], "ts")
    target_table = run.facts("copy", ())
    for value in (1.0, 2.0):
        source_table.upsert(given((1, 0, value)))
        run.each_batch(
            source_table.follow().withColumnRenamed("batch", "revision"),
            target_table.append,
        )
    assert collect_tuples(target_table.read(), "revision", "value", "withdrawn") == [
        (0, 1.0, False),
        (1, 1.0, True),
        (1, 2.0, False),
    ]


def test_snapshot_overwrites_only_affected_day_partitions(spark, path, given):
    table = SnapshotTable(spark, path, ["id"], "ts")
    table.replace(
        given((1, 0, 1.0), (2, 1, 2.0), (3, 1, 3.0), (4, 2, 4.0)), loaded=True
    )
    table.upsert(given((2, 1, 2.5)))
    table.replace(given(), TimeRanges.between(at(days=2), at(days=3)))
    assert content(table) == [(1, 1.0), (2, 2.5), (3, 3.0)]
    assert sorted(table.folders()) == [
        "batch=0/day=2024-03-04",
        "batch=1/day=2024-03-05",
    ]
    assert table.superseded_folders() == [
        "batch=0/day=2024-03-05",
        "batch=0/day=2024-03-06",
    ]
    assert table.metadata()["notes"] == {"loaded": True}
