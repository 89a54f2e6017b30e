"""Tests comparing sequence pattern matching with brute-force reference implementations."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at, make_df, collect_tuples
from wardlight.functions.times import SECOND
from wardlight.operators import chains
from wardlight.operators.sequences import (
    match_first_increase,
    match_non_overlapping_sequence,
    match_sequence,
)
from wardlight.operators.timeline import Timeline

SCHEMA = "id long, key string, ts timestamp, kind string, value double"
TIMELINE = Timeline(["key"], "ts", ["id"], slice_width=5 * SECOND)
PATTERN = "abac"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(2)
    generated_rows = [
        (
            event_id,
            rng.choice(["hot", "hot", "cold", None]),
            at(rng.randrange(900)),
            rng.choice("aabcx"),
            float(rng.randrange(-10, 10)),
        )
        for event_id in rng.sample(range(2000), 2000)
    ]
    return sorted(generated_rows, key=lambda row: (row[2], row[0]))


@pytest.fixture(scope="module")
def events(spark, records):
    return make_df(spark, SCHEMA, records).repartition(4)


def steps():
    return [F.col("kind") == kind for kind in PATTERN]


def iter_following_events(records, index, within):
    start = records[index]
    for row in records[index + 1 :]:
        if within is not None and row[2] - start[2] > within:
            return
        if row[1] == start[1]:
            yield row


@pytest.mark.parametrize(
    "within, slice_seconds", [(12 * SECOND, 5), (12 * SECOND, 1), (None, 5)]
)
def test_overlapping_matches(events, records, within, slice_seconds):
    expected = []
    for index, start in enumerate(records):
        if start[3] == PATTERN[0]:
            following = iter_following_events(records, index, within)
            ids = [
                next((row[0] for row in following if row[3] == kind), None)
                for kind in PATTERN[1:]
            ]
            expected.append((start[0], None if None in ids else ids))
    timeline = replace(TIMELINE, slice_width=slice_seconds * SECOND)
    matches_df = match_sequence(events, timeline, steps(), within)
    assert collect_tuples(
        matches_df.withColumn("ids", F.col("later.id")), "id", "ids"
    ) == sorted(expected)


def test_non_overlapping_matches(events, records):
    within = 12 * SECOND
    expected = []
    partial_matches = {}
    for row in records:
        partial_match = partial_matches.setdefault(row[1], [])
        if partial_match and row[2] - partial_match[0][2] > within:
            partial_match.clear()
        if row[3] == PATTERN[len(partial_match)]:
            partial_match.append(row)
        if len(partial_match) == len(PATTERN):
            expected.append(
                (partial_match[0][0], [step[0] for step in partial_match[1:]])
            )
            partial_match.clear()
    matches_df = match_non_overlapping_sequence(events, TIMELINE, steps(), within)
    completed_df = matches_df.withColumn("ids", F.col("later.id")).dropna(subset="ids")
    assert len(expected) > 50
    assert collect_tuples(completed_df, "id", "ids") == sorted(expected)


@pytest.mark.parametrize("other", [None, "kind"])
def test_match_first_increase(events, records, other):
    within, expected = 6 * SECOND, []
    for index, first in enumerate(records):
        for second in iter_following_events(records, index, within):
            if second[4] - first[4] >= 8 and not (other and second[3] == first[3]):
                expected.append((first[0], second[0]))
                break
    pairs_df = match_first_increase(
        events, TIMELINE, F.col("value"), F.lit(8), within, other
    )
    assert collect_tuples(
        pairs_df.select(F.col("first.id").alias("a"), "second.id")
    ) == sorted(expected)


def test_interleaved_keys_with_tied_timestamps_match_independently(spark):
    kind_key_pairs = ["aA", "bA", "aB", "xB", "bB", "aA", "aB"]
    tied_df = make_df(
        spark,
        SCHEMA,
        [(n, key, at(), kind) for n, (kind, key) in enumerate(kind_key_pairs)],
    )
    matches_df = match_sequence(tied_df, TIMELINE, steps()[:3], SECOND)
    assert collect_tuples(matches_df.dropna(subset="later"), "key", "later.id") == [
        ("A", [1, 5]),
        ("B", [4, 6]),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 59), st.integers(0, 5), max_size=40))
def test_slice_summary_maps_each_chain_start_to_its_end(durations):
    starts = np.array(sorted(durations), np.int64)
    ends = starts + np.array([durations[start] for start in starts], np.int64)
    zeros = starts * 0
    columns = {"_at": starts, "_until": ends, "_step": starts // 5}
    intervals = pa.table(
        columns | dict.fromkeys(["_slice", "_tie", "_until_tie"], zeros)
    )
    summary = chains._summarise_slices(intervals, zeros).to_pydict()
    chain_end_by_start = dict(zip(summary["_at"], summary["_until"]))
    for blocked_until in range(-1, 5):
        chain = []
        for start, end in zip(starts, ends):
            if start > (chain[-1][1] if chain else blocked_until):
                chain.append((start, end))
        if chain:
            assert chain_end_by_start[chain[0][0]] == chain[-1][1]
