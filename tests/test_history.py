"""Test that a micro-batch's scans and leftover files do not grow with the stored history."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    append_parquet_file,
    make_df,
    rows,
    collect_tuples,
)
from wardlight.functions.times import EPOCH, MINUTE, SECOND
from wardlight.logs.gc import forward_fill_timestamps
from wardlight.operators.running import running_count
from wardlight.operators.timeline import Timeline
from wardlight.session import (
    get_checkpoint_root,
    materialize,
    measured,
    run_concurrently,
)
from wardlight.sources.batches import BatchStore
from wardlight.sources.tables import AppendTable, ChangeLog
from wardlight.streaming import windows
from wardlight.streaming.pauses import PauseTimestampFiller

SCHEMA = "id long, key string, ts timestamp"
PAUSE_SCHEMA = "line_id long, site string, source_host string, ts timestamp"
TIMELINE = Timeline(["key"], "ts", ["id"])


@contextmanager
def opened_days(monkeypatch):
    original_scan = BatchStore._scan
    scanned_days = set()

    def scan_and_record_days(table, folders, spans=None):
        scanned_days.update(name.rpartition("=")[2] for name in folders)
        return original_scan(table, folders, spans)

    with monkeypatch.context() as patch:
        patch.setattr(BatchStore, "_scan", scan_and_record_days)
        yield scanned_days


@pytest.mark.parametrize("kind", ["totals", "throttle"])
def test_new_key_and_very_late_row_do_not_scan_intervening_partitions(
    spark, run, monkeypatch, kind
):
    if kind == "totals":
        view = windows.cumulative(TIMELINE, n=running_count())
        late_row_key = "new"
    else:
        view = windows.build_throttled_view(TIMELINE, 10 * MINUTE)
        late_row_key = "daily"
    source = run.journal("rows", ["id"])
    target = run.result("view", ["id"])
    history = [(day, "daily", at(days=day)) for day in range(20)] + [
        (50, "idle", at(days=3))
    ]
    source.append(make_df(spark, SCHEMA, history), 0)
    view.refresh(source, target, 0)

    now = at(60, days=19)
    batch = [(60, "new", now), (61, "idle", now), (62, "daily", now)]
    source.append(
        make_df(spark, SCHEMA, [*batch, (63, late_row_key, EPOCH - SECOND)]), 1
    )
    with opened_days(monkeypatch) as scanned_days:
        view.refresh(source, target, 1)
    assert scanned_days <= {
        "undated",
        "1969-12-31",
        "2024-03-07",
        "2024-03-22",
        "2024-03-23",
    }
    assert_same_rows(rows(target.read()), rows(view.compute(source.read())))


def test_pause_without_timestamp_scans_only_partition_of_previous_line(
    spark, run, monkeypatch
):
    pauses = run.result("pauses", ["line_id"])
    filler = PauseTimestampFiller(run, pauses)
    history = [(10 * day, "s", "daily", at(days=day)) for day in range(20)]
    filler.advance(
        make_df(spark, PAUSE_SCHEMA, [*history, (35, "s", "idle", at(days=3))]), 0
    )

    batch = [
        (500, "s", "daily", None),
        (501, "s", "idle", None),
        (502, "s", "new", None),
    ]
    with opened_days(monkeypatch) as scanned_days:
        filler.advance(make_df(spark, PAUSE_SCHEMA, batch), 1)
    assert scanned_days <= {"undated", "2024-03-07", "2024-03-23"}
    expected = [(500, at(days=19)), (501, at(days=3)), (502, None)]
    assert collect_tuples(pauses.changes(1), "line_id", "ts") == expected


def test_late_lines_update_stored_pause_timestamps_even_after_crash(
    spark, run, monkeypatch
):
    def make_lines_df(timestamps):
        return make_df(
            spark,
            PAUSE_SCHEMA,
            [(line_id, "s", None, ts) for line_id, ts in timestamps.items()],
        )

    def simulate_crash(*_):
        raise ConnectionError("machine lost")

    # Timestamps are out of order, so line IDs interleave across day partitions.
    # Lines 12 and 20 are delivered twice.
    first_batch = {
        2: None,
        10: at(),
        12: None,
        20: at(days=5),
        23: None,
        30: at(9),
        33: None,
    }
    late_batch = {1: at(days=2), 12: None, 20: at(days=5), 21: None, 22: at(days=7)}
    replayed_batch = {31: None, 32: at(days=8), 34: at(days=9), 40: None}
    pauses = run.result("pauses", ["line_id"])
    PauseTimestampFiller(run, pauses).advance(make_lines_df(first_batch), 0)
    PauseTimestampFiller(run, pauses).advance(make_lines_df(late_batch), 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ChangeLog, "revise", simulate_crash)
        PauseTimestampFiller(run, pauses).advance(make_lines_df(replayed_batch), 2)
    PauseTimestampFiller(run, pauses).advance(make_lines_df(replayed_batch), 2)

    forward_filled = collect_tuples(
        pauses.read().filter("timed_by != line_id"), "line_id", "timed_by"
    )
    assert forward_filled == [
        (2, 1),
        (12, 10),
        (21, 20),
        (23, 22),
        (31, 30),
        (33, 32),
        (40, 34),
    ]
    assert_same_rows(
        rows(pauses.read()),
        rows(
            forward_fill_timestamps(
                make_lines_df(first_batch | late_batch | replayed_batch)
            )
        ),
    )


@pytest.mark.parametrize("kind", [AppendTable, ChangeLog])
def test_empty_batch_writes_no_data(spark, tmp_path, monkeypatch, kind):
    table = kind(spark, str(tmp_path), ["id"], "ts")
    table.append_new(make_df(spark, SCHEMA, [(1, "a", at())]), 0)
    monkeypatch.setattr(
        BatchStore, "_stage", lambda *_: pytest.fail("rows were staged")
    )
    table.append_new(make_df(spark, SCHEMA, []), 1)
    assert table.has_batch(1) and not table.has_changes(1)
    assert collect_tuples(table.read(), "id") == [(1,)]


def test_small_batches_are_compacted_without_data_loss(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), ["id"], "ts")
    for i in range(1, 14):
        table.upsert(make_df(spark, SCHEMA, [(0, f"v{i}", at()), (i, "once", at())]))
        assert len(table.folders()) <= 10
    expected = [(0, "v13"), *((i, "once") for i in range(1, 14))]
    assert collect_tuples(table.changes(1), "key", "withdrawn") == [
        ("once", False),
        ("v1", True),
        ("v2", False),
    ]
    assert (
        collect_tuples(ChangeLog.open(spark, str(tmp_path)).read(), "id", "key")
        == expected
    )
    superseded = table.superseded_folders()
    input_files = str(table.read().inputFiles())
    assert superseded and not any(
        f"{tmp_path}/{name}/" in input_files for name in superseded
    )


def test_batch_cleans_up_its_checkpoints(spark, run):
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    append_parquet_file(Path(run.input), "events", [{"event_id": 1}])
    existing_paths = set(checkpoint_root.iterdir())
    created_paths = []

    def process_batch(batch_df, _):
        run_concurrently(
            spark, [lambda: materialize(batch_df), lambda: measured(batch_df)]
        )
        created_paths.extend(set(checkpoint_root.iterdir()) - existing_paths)

    run.each_batch(run.read("events"), process_batch)
    assert len(created_paths) == 2 and set(checkpoint_root.iterdir()) == existing_paths
