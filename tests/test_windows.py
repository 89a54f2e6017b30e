"""Check windows, running aggregates and throttling against brute force on tied and skewed data."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, make_df, rows, collect_tuples
from wardlight.functions.times import EPOCH, MINUTE, SECOND, micros
from wardlight.operators import windows
from wardlight.operators.chains import MAX_TOP_LEVEL_ROWS_SETTING, throttle
from wardlight.operators.detectors import DetectorRegistry, new_value_detector
from wardlight.operators.lateness import GracePeriodWindows
from wardlight.operators.running import (
    RunningAggregate,
    running_count,
    previous_row,
    with_running_aggregates,
)
from wardlight.operators.timeline import SLICE_SETTING, Timeline

SCHEMA = "id long, key string, ts timestamp, value double"
TIMELINE = Timeline(["key"], "ts", ["id"], slice_width=20 * SECOND)


@pytest.fixture(scope="module")
def records():
    """Return skewed rows (half on one key) with timestamp ties, a null key and pre-1970 times."""
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", "hot", "a", "", None]),
            "ts": EPOCH + rng.randrange(-300, 300) * SECOND,
            "value": rng.choice([None, -3.5, 0.25, 7.0, rng.uniform(-9, 9)]),
        }
        for row_id in rng.sample(range(-400, 400), 800)
    ]


@pytest.fixture(scope="module")
def events(spark, records):
    return make_df(spark, SCHEMA, records).repartition(4)


def group_by_key(records):
    by_key = defaultdict(list)
    for row in sorted(records, key=lambda row: (row["ts"], row["id"])):
        by_key[row["key"]].append(row)
    return by_key.values()


def reference_aggregates(window_rows):
    values = [row["value"] for row in window_rows if row["value"] is not None]
    return {
        "n": len(window_rows),
        "total": sum(values) if values else None,
        "mean": sum(values) / len(values) if values else None,
        "least": min(values, default=None),
        "most": max(values, default=None),
    }


def measures():
    agg_funcs = {"total": "sum", "mean": "avg", "least": "min", "most": "max"}
    return {
        "n": windows.row_count(),
        **{n: (f, F.col("value")) for n, f in agg_funcs.items()},
    }


def aggregate_columns():
    return {
        name: getattr(F, function)(value)
        for name, (function, value) in measures().items()
    }


@pytest.mark.parametrize("seconds", [1, 7, 90, 100_000])
def test_sliding_time_window(events, records, seconds):
    duration = seconds * SECOND
    expected = [
        {
            **row,
            **reference_aggregates(
                [prev for prev in history[: i + 1] if prev["ts"] > row["ts"] - duration]
            ),
        }
        for history in group_by_key(records)
        for i, row in enumerate(history)
    ]
    windowed_df = windows.sliding_time_window(events, TIMELINE, duration, **measures())
    assert_same_rows(rows(windowed_df), expected)


def test_duplicate_rows_get_consecutive_counts(spark):
    duplicates_df = make_df(spark, SCHEMA, [(1, "a", at(), 1.0)] * 5)
    assert collect_tuples(
        windows.detect_bursts(duplicates_df, TIMELINE, 60 * MINUTE, 4, "n"), "n"
    ) == [(4,), (5,)]


def test_sliding_sum_keeps_precision_after_large_value_expires(spark):
    readings_df = make_df(
        spark, SCHEMA, [(1, "a", at(0), 1e300), (2, "a", at(70), 0.1)]
    )
    windowed_df = windows.sliding_time_window(
        readings_df, TIMELINE, MINUTE, total=("sum", F.col("value"))
    )
    assert collect_tuples(windowed_df, "id", "total") == [(1, 1e300), (2, 0.1)]


def test_window_join_includes_all_rows_with_same_timestamp(events, records):
    duration = 30 * SECOND
    expected = [
        {
            **row,
            **reference_aggregates(
                [
                    other
                    for other in history
                    if row["ts"] - duration < other["ts"] <= row["ts"]
                ]
            ),
        }
        for history in group_by_key(records)
        for row in history
    ]
    joined_df = windows.join_window_measures(
        events, events, TIMELINE, duration, **measures()
    )
    assert_same_rows(rows(joined_df), expected)


def test_sliding_count_window(events, records, monkeypatch):
    monkeypatch.setattr(windows, "_ROWS_PER_BLOCK", 16)
    expected = [
        {**row, **reference_aggregates(history[max(i - 4, 0) : i + 1])}
        for history in group_by_key(records)
        for i, row in enumerate(history)
    ]
    windowed_df = windows.sliding_count_window(
        events, TIMELINE, 5, **aggregate_columns()
    )
    assert_same_rows(rows(windowed_df), expected)


def test_tumbling_count_window(events, records):
    expected = [
        {
            "key": batch[0]["key"],
            "batch_no": i // 7,
            "is_closed": len(batch) == 7,
            **reference_aggregates(batch),
        }
        for history in group_by_key(records)
        for i in range(0, len(history), 7)
        for batch in [history[i : i + 7]]
    ]
    assert_same_rows(
        rows(windows.tumbling_count_window(events, TIMELINE, 7, **aggregate_columns())),
        expected,
    )


def test_event_anchored_window(events, records):
    duration, expected = 4 * SECOND, []
    for remaining in group_by_key(records):
        while remaining:
            batch = [
                row for row in remaining if row["ts"] < remaining[0]["ts"] + duration
            ]
            remaining = remaining[len(batch) :]
            bounds = {
                "anchor_ts": batch[0]["ts"],
                "closed_ts": remaining[0]["ts"] if remaining else None,
            }
            expected.append(
                {"key": batch[0]["key"], **bounds, **reference_aggregates(batch)}
            )
    windowed_df = windows.event_anchored_window(
        events, TIMELINE, duration, **aggregate_columns()
    )
    assert_same_rows(rows(windowed_df), expected)


def test_count_window_events(events, records):
    expected = [(row["id"], "current", row["ts"]) for row in records] + [
        (expired["id"], "expired", incoming["ts"])
        for history in group_by_key(records)
        for expired, incoming in zip(history, history[3:])
    ]
    emitted_df = windows.count_window_events(events, TIMELINE, 3)
    assert collect_tuples(emitted_df, "id", "phase", "emitted_at") == sorted(expected)


def test_running_aggregates(events, records):
    expected = [
        {
            "id": row["id"],
            "n": i + 1,
            "lowest_later": reference_aggregates(history[i + 1 :])["least"],
            "previous": history[i - 1]["id"] if i else None,
        }
        for history in group_by_key(records)
        for i, row in enumerate(history)
    ]
    aggregated_df = with_running_aggregates(
        events,
        TIMELINE,
        n=running_count(),
        lowest_later=RunningAggregate(
            F.min, F.col("value"), backward=True, exclusive=True
        ),
        before=previous_row(TIMELINE),
    )
    previous_id = F.col("before.id").alias("previous")
    assert_same_rows(
        rows(aggregated_df.select("id", "n", "lowest_later", previous_id)), expected
    )


def test_short_burst_on_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(SLICE_SETTING, "0.01")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    burst_df = session.range(40_000).select(
        "id", F.timestamp_micros(F.col("id") * 100).alias("ts")
    )
    counts_df = windows.detect_bursts(
        burst_df, Timeline([], "ts", ["id"]), MINUTE, 1, "n"
    )
    assert counts_df.filter("n != id + 1").isEmpty()
    partition_sizes = collect_tuples(counts_df.groupBy(F.spark_partition_id()).count())
    assert max(count for _, count in partition_sizes) < 10_000


def test_timeline_without_partition_key(events, records):
    numbered_df = with_running_aggregates(
        events, Timeline([], "ts", ["id"], 20 * SECOND), n=running_count()
    )
    sorted_records = sorted(records, key=lambda row: (row["ts"], row["id"]))
    assert collect_tuples(numbered_df, "n", "id") == [
        (n, row["id"]) for n, row in enumerate(sorted_records, 1)
    ]


@pytest.mark.parametrize(
    "gap", [timedelta(microseconds=1), SECOND, 2.5 * SECOND, 5 * MINUTE]
)
@pytest.mark.parametrize("top_rows", [10, 1000])
def test_throttle(spark, records, gap, top_rows):
    session = spark.newSession()
    session.conf.set(MAX_TOP_LEVEL_ROWS_SETTING, top_rows)
    events_df = make_df(session, SCHEMA, records).repartition(4)
    expected = []
    for history in group_by_key(records):
        last_emitted_ts = None
        for row in history:
            if last_emitted_ts is None or row["ts"] - last_emitted_ts >= gap:
                last_emitted_ts = row["ts"]
                expected.append(row)
    assert_same_rows(rows(throttle(events_df, TIMELINE, gap)), expected)


@pytest.mark.parametrize("top_rows, levels", [(20_000, 0), (2000, 1), (10, 3)])
def test_throttle_on_constant_rate_key_with_non_converging_chains(
    spark, top_rows, levels
):
    session = spark.newSession()
    session.conf.set(MAX_TOP_LEVEL_ROWS_SETTING, top_rows)
    events_df = session.range(20_000).select(
        "id", F.timestamp_millis(F.col("id") * 10).alias("ts")
    )
    throttled_df = throttle(
        events_df, Timeline([], "ts", ["id"]), timedelta(milliseconds=365)
    )
    assert collect_tuples(throttled_df, "id") == [
        (row_id,) for row_id in range(0, 20_000, 37)
    ]
    plan = throttled_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == levels + 1 and "Range" not in plan


def test_throttle_gap_per_key(spark):
    gaps = {"spaced": 10.0, "zero": 0.0, "unset": None, "muted": -1.0}
    data = [
        (m, key, at(minutes=m), gap)
        for key, gap in gaps.items()
        for m in (0, 6, 10, 12, 21)
    ]
    gap = F.col("value").cast("long") * micros(MINUTE)
    throttled = collect_tuples(
        throttle(make_df(spark, SCHEMA, data), TIMELINE, gap), "key", "id"
    )
    assert [minute for key, minute in throttled if key == "spaced"] == [0, 10, 21]
    assert [key for key, _ in throttled if key != "spaced"] == ["unset"] * 5 + [
        "zero"
    ] * 5


def test_new_value_detector(events, records):
    expected = []
    for history in group_by_key(records):
        for i, row in enumerate(history):
            seen = {prev["value"] for prev in history[:i]}
            if seen and row["value"] not in seen:
                context = {
                    "previous_value": history[i - 1]["value"],
                    "known_values": len(seen),
                }
                expected.append({**row, **context})
    registry = DetectorRegistry()
    registry.register("novelty", new_value_detector("value"))
    assert_same_rows(rows(registry.run("novelty", events, TIMELINE)), expected)
    with pytest.raises(ValueError, match="no detector"):
        registry.run("other", events, TIMELINE)


def test_window_closes_only_after_grace_period_is_exceeded(spark):
    seconds_in_arrival_order = [10, 65, 59, 65.001, 30, 61]
    arrivals = [
        (n, at(minutes=n), at(s)) for n, s in enumerate(seconds_in_arrival_order)
    ]
    grace_windows = GracePeriodWindows(
        Timeline([], "received_at", ["id"]), MINUTE, 5 * SECOND
    )
    events_df = make_df(spark, "id long, received_at timestamp, ts timestamp", arrivals)
    with_latest_ts_df = with_running_aggregates(
        events_df, grace_windows.arrival, latest_ts=grace_windows.latest_time()
    )
    counts_df = grace_windows.with_closed_flag(
        grace_windows.add_up(grace_windows.tallies(with_latest_ts_df))
    )
    assert collect_tuples(counts_df) == [(at(0), 2, 1, True), (at(60), 3, 0, False)]


def test_rejects_invalid_window_arguments(events):
    with pytest.raises(ValueError, match="positive length"):
        windows.detect_bursts(events, TIMELINE, timedelta(0), 1, "n")
    with pytest.raises(ValueError, match="positive size"):
        windows.tumbling_count_window(events, TIMELINE, 0)
    with pytest.raises(ValueError, match="unknown window measure"):
        windows.sliding_time_window(
            events, TIMELINE, SECOND, n=("median", F.col("value"))
        )
