"""Tests for aggregation, pagination and table maintenance of tagged entities."""

import logging
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    append_parquet_file,
    make_df,
    rows,
    collect_tuples,
)
from wardlight.functions.times import MINUTE
from wardlight.jobs import entities
from wardlight.operators import aggregates, ranking
from wardlight.operators.aggregates import TimeBuckets
from wardlight.operators.changes import diff_snapshots
from wardlight.operators.suggestions import SearchFragment, suggest_values
from wardlight.sources.entities import EntityStore
from wardlight.sources.tables import AppendTable, SnapshotTable


@pytest.fixture(scope="module")
def racks(spark):
    records = [
        ("c1", "r1", 12, at(0)),
        ("c1", "r1", 20, at(1060)),
        ("c1", "r2", 10, at(1070)),
        ("c2", None, -9, at(2122)),
        ("c2", "unassigned", -15, at(3599)),
        ("c2", "", None, at(3600)),
    ]
    return make_df(
        spark, "cluster string, rack string, hosts int, ts timestamp", records
    )


def test_null_tags_group_as_unassigned_and_max_can_be_negative(racks):
    grouped_df = aggregates.aggregate_by_tags(
        racks, ["rack"], n=F.count("*"), most=F.max("hosts")
    )
    assert collect_tuples(grouped_df) == [
        ("", 1, None),
        ("r1", 2, 20),
        ("r2", 1, 10),
        ("unassigned", 2, -9),
    ]


def test_global_aggregate_of_empty_input_returns_one_row(racks):
    summary_df = aggregates.aggregate_by_tags(
        racks.limit(0), [], n=F.count("*"), hosts=F.sum("hosts")
    )
    assert collect_tuples(summary_df) == [(0, None)]


def test_series_buckets_align_to_range_start_and_are_zero_filled(racks):
    buckets = TimeBuckets(at(-100), at(3600), 20 * MINUTE)
    series_df = aggregates.aggregate_series_arrays(
        racks, ["cluster"], buckets, hosts=F.sum("hosts")
    )
    assert collect_tuples(series_df) == [
        ("c1", [42.0, 0.0, 0.0, 0.0]),
        ("c2", [0.0, -9.0, 0.0, -15.0]),
    ]
    with pytest.raises(ValueError, match="non-empty range"):
        TimeBuckets(at(), at(), MINUTE)


def test_rollup_hierarchy_ranks_siblings(racks):
    rollup_df = aggregates.rollup_hierarchy(
        racks, ["cluster", "rack"], [F.desc("n")], n=F.count("*")
    )
    assert collect_tuples(rollup_df) == [
        (1, "c1", None, 3, 1),
        (1, "c2", None, 3, 2),
        (2, "c1", "r1", 2, 1),
        (2, "c1", "r2", 1, 2),
        (2, "c2", "", 1, 2),
        (2, "c2", "unassigned", 2, 1),
    ]


def test_pagination_does_not_skip_or_repeat_tied_rows(spark):
    tied_df = make_df(
        spark, "id long, ts timestamp", [(n, at(n // 4 / 1e6)) for n in range(10)]
    )
    pages = [
        collect_tuples(page, "place", "id") for page in ranking.pages(tied_df, 3, "id")
    ]
    assert [[key for _, key in page] for page in pages] == [
        [8, 9, 4],
        [5, 6, 7],
        [0, 1, 2],
        [3],
    ]


def test_only_prefix_search_falls_back_to_all_values(racks):
    fragments = [
        SearchFragment("cluster", "x", at_start=True),
        SearchFragment("rack", "R", True),
        SearchFragment("hosts", "7"),
    ]
    expected = [("cluster", "c1"), ("cluster", "c2"), ("rack", "r1"), ("rack", "r2")]
    assert collect_tuples(suggest_values(racks, fragments)) == expected


def test_snapshot_diff_is_null_and_nan_safe(spark):
    schema = "id long, b double, a string"
    old_df = make_df(
        spark, schema, [(1, math.nan, None), (2, None, "x"), (3, None, None)]
    )
    new_df = make_df(
        spark, schema, [(1, math.nan, None), (2, 0.0, "X"), (4, None, None)]
    )
    assert collect_tuples(diff_snapshots(old_df, new_df, ["id"])) == [
        (2, "changed", ["a", "b"]),
        (3, "deleted", []),
        (4, "added", []),
    ]


FIELDS = ["ts", "queue", "num_maps"]


@pytest.fixture
def stored(spark, tmp_path):
    runs = [
        {"run_id": n, "ts": at(days=n % 4), "queue": "etl", "num_maps": n}
        for n in range(40)
    ]
    entities.load_job_runs(
        spark,
        append_parquet_file(tmp_path / "runs", "job_runs", runs),
        str(tmp_path / "table"),
    )
    return str(tmp_path / "table"), {run["run_id"]: run for run in runs}


def test_rerun_of_interrupted_merge_matches_applying_changes_sequentially(
    spark, tmp_path, stored, monkeypatch
):
    table_path, expected = stored
    rng = random.Random(3)
    changes = [
        {
            "change_id": change_id,
            "op": rng.choice(["CREATE", "UPDATE", "UPDATE", "DELETE", "update"]),
            "changed_at": at(),
            "run_id": rng.choice([7, rng.randrange(60)]),
            "ts": rng.choice([None, at(days=rng.randrange(6))]),
            "queue": rng.choice([None, "", "ops"]),
            "num_maps": rng.choice([None, change_id]),
        }
        for change_id in range(300)
    ]
    for change in changes:
        key, values = change["run_id"], {name: change[name] for name in FIELDS}
        if change["op"] == "DELETE":
            expected.pop(key, None)
        elif change["op"] == "UPDATE" and key in expected:
            expected[key] |= {
                name: value for name, value in values.items() if value is not None
            }
        elif change["op"] in ("CREATE", "UPDATE"):
            expected[key] = {"run_id": key, **values}

    paths = (
        table_path,
        append_parquet_file(tmp_path / "feed", "job_run_changes", changes * 2),
        str(tmp_path / "bad"),
    )
    original_replace = SnapshotTable.replace

    def fail_on_second_batch(self, *args, **kwargs):
        if self.has_batch(1):
            raise InterruptedError
        original_replace(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "replace", fail_on_second_batch)
        entities.merge_entity_changes(spark, *paths)
    for _ in range(2):
        merged_df = entities.merge_entity_changes(spark, *paths, batches=1)
        assert_same_rows(
            rows(merged_df.select("run_id", *FIELDS)), list(expected.values())
        )
    unknown_op_ids = [
        (change["change_id"],) for change in changes if change["op"] == "update"
    ]
    assert (
        collect_tuples(AppendTable.open(spark, paths[2]).read(), "change_id")
        == unknown_op_ids
    )


def test_lists_and_aggregates_stored_entities(spark, stored):
    query_args = spark, stored[0], at(days=1), at(days=3)
    listed_df = entities.list_entities(
        *query_args, "num_maps < 6", ["run_id", "num_maps / 2 AS half"]
    )
    assert collect_tuples(listed_df) == [(1, 0.5), (2, 1.0), (5, 2.5)]
    measures = ["most=max(num_maps)", "runs=count(*)"]
    assert collect_tuples(entities.aggregate_entities(*query_args, measures)) == [
        (38, 20)
    ]
    daily_df = entities.aggregate_entities(
        *query_args, measures, ["site"], top=1, interval=1440 * MINUTE
    )
    assert collect_tuples(daily_df) == [
        ("unassigned", 38, 1, [37.0, 38.0], [10.0, 10.0])
    ]


def test_purge_drops_empty_partitions_and_rewrites_only_affected_ones(
    spark, stored, caplog
):
    table_path, _ = stored
    with caplog.at_level(logging.INFO, "wardlight"):
        remaining_df = entities.purge_entities(
            spark, table_path, "run_id % 4 = 0 OR run_id = 1 OR status = 'x'"
        )
    assert remaining_df.count() == 29
    assert "deleted 11 rows" in caplog.text

    store = EntityStore.open(spark, table_path)
    assert sorted(store.table.folders()) == [
        "batch=0/day=2024-03-06",
        "batch=0/day=2024-03-07",
        "batch=1/day=2024-03-05",
    ]
    assert store.delete_where(F.col("run_id") == 1) == 0
    assert store.table.last_batch() == 1
    with pytest.raises(FileExistsError):
        EntityStore.create(remaining_df, table_path, ["run_id"])


def test_change_audit_deduplicates_replayed_changes(spark, tmp_path):
    change = {"change_id": 1, "op": "DELETE", "changed_at": at(1.9), "run_id": 5}
    for _ in range(2):
        feed_path = append_parquet_file(tmp_path / "feed", "job_run_changes", [change])
        audit_df = entities.record_change_audit(
            spark, feed_path, str(tmp_path / "output")
        )
    assert collect_tuples(audit_df) == [
        (1, "job_runs", 5, "DELETE", entities.UNKNOWN_USER, at(1))
    ]
