"""Test that mixing follows the earliest-deadline-first schedule, within one block of target."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import table, has_python_stage
from tests.support import rows, collect_tuples
from wardlight.llm import deadlines
from wardlight.llm.mixing import balance_sources, mix_sources


def corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return table(
        spark, "documents", [{"doc_id": n, "source": s} for n, s in enumerate(sources)]
    )


def reference_schedule(weights, n_slots):
    block_counts = dict.fromkeys(sorted(weights), 0)
    for slot in range(n_slots):
        released = [
            name
            for name in block_counts
            if floor(block_counts[name] / weights[name]) <= slot
        ]
        next_source = min(
            released, key=lambda name: ceil((block_counts[name] + 1) / weights[name])
        )
        block_counts[next_source] += 1
        yield next_source


# With the second set of weights, ordering by deadline alone would schedule "a" too early.
@pytest.mark.parametrize(
    "parts", [{"a": 5, "b": 3, "c": 2}, {"a": 11} | dict.fromkeys("bcdefg", 1)]
)
def test_mix_matches_reference_schedule_and_stays_within_one_block_of_target(
    spark, parts
):
    total, n_slots = sum(parts.values()), 75
    weights = {name: Fraction(part, total) for name, part in parts.items()}
    mixed_df = mix_sources(
        corpus(spark, dict.fromkeys(parts, 150)), parts, 3, n_slots, resolution=total
    )
    sampled = rows(mixed_df.filter("slot IS NOT NULL").orderBy("position"))
    assert [row["position"] for row in sampled] == list(range(3 * n_slots))
    assert len({row["doc_id"] for row in sampled}) == len(sampled)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in sampled)
    source_order = [row["source"] for row in sampled[::3]]
    assert source_order == list(reference_schedule(weights, n_slots))
    for end in range(1, n_slots + 1):
        assert all(
            abs(source_order[:end].count(name) - w * end) < 1
            for name, w in weights.items()
        )
    assert not has_python_stage(mixed_df)


def test_mix_is_independent_of_partitioning(spark):
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    sizes = {"a": 300, "b": 40}
    weights = {"a": 0.5, "b": 0.5}
    expected = collect_tuples(
        mix_sources(corpus(single_partition_session, sizes).coalesce(1), weights)
    )
    assert (
        collect_tuples(mix_sources(corpus(spark, sizes).repartition(5), weights))
        == expected
    )


def test_epochs_repeat_sources_and_unsampled_rows_are_retained(spark):
    docs_df = corpus(spark, {"a": 2, None: 3, "zero": 1, "unlisted": 1})
    docs_df = docs_df.union(docs_df.filter("doc_id = 0")).withColumns(
        {"slot": F.lit("clash"), "lane": F.lit("own"), "rank": F.lit("own")}
    )
    mixed_df = mix_sources(
        docs_df, {"a": 1, None: 1, "zero": 0, "absent": 2}, 1, epochs=2
    )
    actual = rows(mixed_df)
    assert mixed_df.columns.count("slot") == 1 and {row["lane"] for row in actual} == {
        "own"
    }
    sampled = [row for row in actual if row["position"] is not None]
    assert Counter(row["source"] for row in sampled) == {"a": 6, None: 6}
    assert len({row["position"] for row in sampled}) == 12
    assert sorted(row["source"] for row in actual if row not in sampled) == [
        "unlisted",
        "zero",
    ]


def test_sources_weighted_below_resolution_share_a_lane(spark):
    sizes = {"large": 50} | {f"tiny{n}": 1 for n in range(50)}
    mixed_df = mix_sources(corpus(spark, sizes), sizes, 1, resolution=10)
    source_order = [
        source for _, source in collect_tuples(mixed_df, "position", "source")
    ]
    assert len(source_order) == 100 and set(source_order[1::2]) == {"large"}


def test_balancing_downsamples_only_the_oversized_source(spark):
    sizes = {"hot": 400} | dict.fromkeys("abcde", 40)
    mixed_df = balance_sources(corpus(spark, sizes))
    counts_df = mixed_df.groupBy("source").agg(F.count("position"))
    assert dict(collect_tuples(counts_df)) == sizes | {"hot": 200}


def test_weight_rounding_drops_no_documents_from_normal_sized_sources(spark):
    # The weight of source "rare" is just under 1.5 units of the schedule's resolution.
    doc_id = F.col("doc_id")
    source = F.when(doc_id < 20, "rare").when(doc_id < 10_020, "usual").otherwise("hot")
    docs_df = spark.range(75_000).toDF("doc_id").withColumn("source", source)
    counts_df = (
        balance_sources(docs_df).groupBy("source").agg(F.count("position").alias("n"))
    )
    counts = dict(collect_tuples(counts_df, "source", "n"))
    assert (counts["rare"], counts["usual"]) == (20, 10_000)
    assert counts["hot"] == pytest.approx((64_980 * 25_000) ** 0.5, rel=0.001)


def test_thousands_of_skewed_sources_meet_quotas_and_deadlines(spark):
    # 7,200 sources of 8 documents and 800 of 48: the average is 12, so the quotas are 8 and 24.
    source = F.expr("IF(doc_id < 57600, doc_id % 7200, 7200 + doc_id % 800)")
    docs_df = spark.range(96_000).toDF("doc_id").withColumn("source", source)
    sampled = rows(balance_sources(docs_df).filter("position IS NOT NULL"))
    quotas = {n: 8 if n < 7200 else 24 for n in range(8000)}
    assert Counter(row["source"] for row in sampled) == quotas
    assert sorted(row["position"] for row in sampled) == list(range(len(sampled)))
    for row in sampled:
        weight = Fraction(quotas[row["source"]], len(sampled))
        block = row["block"]
        assert floor(block / weight) == row["release"] <= row["slot"]
        assert row["slot"] < row["deadline"] == ceil((block + 1) / weight)


def test_low_weight_sources_match_reference_schedule_when_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(deadlines, "_TASK_BITS", 4)
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    parts = {"a": 23, "b": 7, "c": 3, "d": 2} | dict.fromkeys("efghij", 1)
    weights = {name: Fraction(part, 41) for name, part in parts.items()}
    mixed_df = mix_sources(
        corpus(no_coalesce_session, dict.fromkeys(parts, 60)),
        parts,
        1,
        100,
        resolution=1,
    )
    actual = collect_tuples(mixed_df.filter("slot IS NOT NULL"), "slot", "source")
    assert actual == list(enumerate(reference_schedule(weights, 100)))
    assert not has_python_stage(mixed_df)


def test_low_weight_sources_keep_their_proportions_with_a_dominant_source(spark):
    docs_df = corpus(spark, {"heavy": 200, "a": 8, "b": 50, None: 50})
    weights = {"heavy": 37, "a": 1.5, "b": 1, None: 0.5}
    mixed_df = mix_sources(docs_df, weights, 1, 400, epochs=2, resolution=10)
    sampled = rows(mixed_df.filter("slot IS NOT NULL"))
    assert Counter(row["source"] for row in sampled) == {
        "heavy": 360,
        "a": 15,
        "b": 10,
        None: 5,
    }
    assert len({row["slot"] for row in sampled}) == len(sampled)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in sampled)
