"""Timestamp skew tests for running aggregates, windows and policies.

The input has a single key, and nearly all of its rows share one timestamp.
"""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from wardlight.functions.times import MINUTE
from wardlight.logs.json_events import QUERY_LOG_SCHEMA
from wardlight.operators.running import (
    RunningAggregate,
    running_count,
    previous_row,
    with_running_aggregates,
)
from wardlight.operators.timeline import TIMESTAMP_SKEW_SETTING, Timeline
from wardlight.operators.windows import row_count, sliding_time_window
from wardlight.policies.definitions import HIVE, Application
from wardlight.policies.evaluation import compute_hits_from_matches

TIMELINE = Timeline(["key"], "ts", ["id"], crowded=True)
NUM_TIED_ROWS = 4000
# Tied rows, the last timestamp whose one-minute window includes them, and the first that excludes them.
MILLIS = [-1] * NUM_TIED_ROWS + [59_998, 59_999]
WINDOW_COUNTS = [*range(1, NUM_TIED_ROWS + 2), 2]


@pytest.fixture
def events(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(list(enumerate(MILLIS)), "id long, millis long")
    return df.withColumns(
        {"key": F.lit(None).cast("string"), "ts": F.timestamp_millis("millis")}
    )


def collect_checking_skew(df, *columns):
    """Collect the columns as sorted tuples, asserting each partition has under half of the rows."""
    records = df.select(F.spark_partition_id(), *columns).collect()
    partition_ids = [row[0] for row in records]
    assert max(map(partition_ids.count, set(partition_ids))) < len(records) / 2
    return sorted(row[1:] for row in records)


def test_running_aggregates_span_partitions_within_one_timestamp(events):
    aggregated_df = with_running_aggregates(
        events,
        TIMELINE,
        n=running_count(),
        before=previous_row(TIMELINE),
        after=RunningAggregate(F.min, F.col("id"), backward=True, exclusive=True),
    )
    ids = [None, *range(len(MILLIS)), None]
    expected = [(i, i + 1, ids[i], ids[i + 2]) for i in range(len(MILLIS))]
    assert aggregated_df.columns == [*events.columns, "n", "before", "after"]
    assert (
        collect_checking_skew(aggregated_df, "id", "n", "before.id", "after")
        == expected
    )


def test_timestamp_skew_setting_applies_to_any_timeline(events):
    events.sparkSession.conf.set(TIMESTAMP_SKEW_SETTING, "true")
    windowed_df = sliding_time_window(
        events, Timeline(["key"], "ts", ["id"]), MINUTE, n=row_count()
    )
    assert collect_checking_skew(windowed_df, "id", "n") == list(
        enumerate(WINDOW_COUNTS)
    )


@pytest.mark.parametrize(
    "application",
    [HIVE, Application.of_json_events(QUERY_LOG_SCHEMA)],
    ids=lambda app: app.name,
)
def test_policy_windows_avoid_skew_for_events_without_timestamps(events, application):
    matches_df = events.withColumns(
        {
            "revision_id": F.lit(1),
            "group_value": F.lit("ana"),
            "user_name": F.lit("ana"),
            "window_sec": F.lit(60),
            "min_count": F.lit(1),
            "line_id": F.col("id"),
            "job_id": F.format_string("job_%05d", "id"),
            "resource": F.lit("/db/t"),
            QUERY_LOG_SCHEMA.time_field: F.col("millis"),
        }
    )
    hits_df = compute_hits_from_matches(matches_df, application)
    assert collect_checking_skew(hits_df, "id", "n") == list(enumerate(WINDOW_COUNTS))


def test_empty_input_returns_no_windows(events):
    assert (
        collect_tuples(
            sliding_time_window(events.limit(0), TIMELINE, MINUTE, n=row_count()), "n"
        )
        == []
    )
