"""Tests that check load balancing and heavy-hitter estimates against exact counts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir, make_df, rows, run_duckdb_query, collect_tuples
from wardlight.operators.balance import find_heavy_hitters, plan_routing
from wardlight.plans.activity.queries import heavy_key_estimate, key_balance_routing
from wardlight.plans.specifications import with_dependencies


def assert_close_to_greedy(routes, num_buckets):
    greedy_loads = [0] * num_buckets
    actual_loads = Counter()
    for weight, bucket in sorted(routes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += weight
        actual_loads[bucket] += weight
    assert set(actual_loads) <= set(range(num_buckets))
    assert max(actual_loads.values()) <= 1.05 * max(greedy_loads)


@pytest.mark.parametrize("skew", [0.8, 2.0, 50.0])
def test_high_cardinality_routing_is_close_to_greedy_packing(spark, skew):
    rng = random.Random(4)
    user_weights = [(f"user{n}", int(rng.paretovariate(skew))) for n in range(20_000)]
    weights_df = make_df(
        spark, "user string, weight long", [*user_weights, (None, 3), ("idle", 0)]
    )
    routed_df = plan_routing(weights_df, "user", 4).assign(weights_df)
    assert_close_to_greedy(collect_tuples(routed_df, "weight", "bucket"), 4)
    assert routed_df.count() == 20_002
    assert collect_tuples(
        plan_routing(weights_df.repartition(5), "user", 4).assign(weights_df)
    ) == collect_tuples(routed_df)


def test_unseen_keys_are_distributed_evenly(spark):
    routing = plan_routing(
        make_df(spark, "user string, weight long", [("ana", 5)]), "user", 4
    )
    unseen_df = routing.assign(
        spark.range(400).select(F.col("id").cast("string").alias("user"))
    )
    assert all(
        60 < count < 140
        for _, count in collect_tuples(unseen_df.groupBy("bucket").count())
    )


def test_sample_users_are_balanced_by_exact_weights(spark):
    time_filter = "ts >= '2024-03-09 00:00:00+00' AND ts < '2024-03-11 00:00:00+00'"
    weights_sql = f"SELECT user_name, count(*) FILTER ({time_filter}) FROM hdfs_audit_ingest GROUP BY ALL"
    expected = run_duckdb_query(with_dependencies(weights_sql), data_dir("sf0.01"))
    routes_df = key_balance_routing(spark, data_dir("sf0.01"))
    assert collect_tuples(routes_df, "user_name", "weight") == sorted(
        tuple(row.values()) for row in expected
    )
    assert_close_to_greedy(collect_tuples(routes_df, "weight", "bucket"), 8)


def assert_within_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count >= total / 100} <= set(
        estimates
    )
    for key, (estimate, reported_total) in estimates.items():
        assert exact_counts[key] >= total / 200 >= abs(estimate - exact_counts[key])
        assert reported_total == total


def test_saturated_sketch_stays_within_error_bounds(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).when(
        row_id % 3 == 1, -2 - F.sqrt(row_id % 2500).cast("int")
    )
    keys_df = spark.range(0, 300_000, 1, 6).select(
        F.coalesce(key, row_id).cast("string").alias("key")
    )
    heavy_hitters = collect_tuples(find_heavy_hitters(keys_df, [], "key", 0.01))
    assert_within_bounds(
        {row[0]: row[1:] for row in heavy_hitters},
        dict(collect_tuples(keys_df.groupBy("key").count())),
    )


def test_sample_key_estimates_are_within_error_bounds(spark):
    messages = run_duckdb_query(
        "SELECT site, msg_key FROM hdfs_audit_log WHERE msg_key IS NOT NULL",
        data_dir("sf0.01"),
    )
    heavy_hitters = rows(heavy_key_estimate(spark, data_dir("sf0.01")))
    for site in {row["site"] for row in messages}:
        estimates = {
            r["msg_key"]: (r["messages"], r["site_messages"])
            for r in heavy_hitters
            if r["site"] == site
        }
        assert_within_bounds(
            estimates,
            Counter(row["msg_key"] for row in messages if row["site"] == site),
        )
