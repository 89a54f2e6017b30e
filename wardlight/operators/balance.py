"""Heavy-hitter detection and load balancing of keys across a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heapreplace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each non-heavy key accounts for under 1/128 of the average bucket load. These keys are hashed
# into shards, so the routing table size is bounded regardless of key cardinality.
_HEAVY_KEYS_PER_BUCKET = 128
_SHARDS_PER_BUCKET = 256
_MAX_BUCKETS = 2048


@dataclass(frozen=True)
class RoutingTable:
    """Bucket assignments for heavy keys, and for the hash shards that cover all other or unseen keys."""

    key: str
    shard_count: int
    heavy: DataFrame
    shards: DataFrame

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column without a shuffle; the bucket count bounds both broadcast tables."""
        routed_df = (
            df.withColumn("_shard", _shard(self.key, self.shard_count))
            .join(F.broadcast(self.heavy), self.key, "left")
            .join(F.broadcast(self.shards), "_shard")
        )
        return routed_df.select(
            *df.columns, F.coalesce("_own", "_shared").alias("bucket")
        )


def _shard(key: str, shard_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shard_count))


def _greedy_bin_pack(weights: Sequence[int], num_buckets: int) -> list[int]:
    """Assign items to the least-loaded bucket, heaviest first; zero-weight items go round-robin."""
    load_heap = [(0, bucket) for bucket in range(num_buckets)]
    assignments = [item % num_buckets for item in range(len(weights))]
    for item in sorted(range(len(weights)), key=lambda item: -weights[item]):
        if weights[item] > 0:
            load, assignments[item] = load_heap[0]
            heapreplace(load_heap, (load + weights[item], assignments[item]))
    return assignments


def plan_routing(weights_df: DataFrame, key: str, num_buckets: int) -> RoutingTable:
    """Build a routing table that balances distinct string keys across buckets by ``weight``."""
    if not 0 < num_buckets <= _MAX_BUCKETS:
        raise ValueError(f"the number of buckets must be from 1 to {_MAX_BUCKETS}")
    shard_count = num_buckets * _SHARDS_PER_BUCKET
    sharded_df = weights_df.select(
        key, "weight", _shard(key, shard_count).alias("_shard")
    )
    heavy_rows = (
        sharded_df.filter(F.col(key).isNotNull())
        .orderBy(F.desc("weight"), key)
        .limit(num_buckets * _HEAVY_KEYS_PER_BUCKET)
        .collect()
    )
    shard_weights = [0] * shard_count
    for shard, weight in sharded_df.groupBy("_shard").sum("weight").collect():
        shard_weights[shard] = weight
    for _, weight, shard in heavy_rows:
        shard_weights[shard] -= weight

    assignments = _greedy_bin_pack(
        [row["weight"] for row in heavy_rows] + shard_weights, num_buckets
    )
    spark = weights_df.sparkSession
    key_routes = [(row[key], bucket) for row, bucket in zip(heavy_rows, assignments)]
    shard_routes = list(enumerate(assignments[len(heavy_rows) :]))
    return RoutingTable(
        key,
        shard_count,
        heavy=spark.createDataFrame(key_routes, f"{key} string, _own int"),
        shards=spark.createDataFrame(shard_routes, "_shard long, _shared int"),
    )


def find_heavy_hitters(
    df: DataFrame, group_cols: Sequence[str], key: str, share: float
) -> DataFrame:
    """Find keys that make up roughly ``share`` or more of their group, using a fixed-size sketch.

    Every key with at least ``share`` of the rows is reported, and none with under half of that.
    ``estimate`` is within ``share / 4 * total`` of the true count, and ``total`` is exact. Only
    the sketches are shuffled.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must be from 0.0001 to 1")
    # The error of a frequent-items sketch that tracks m keys is less than 3.5 / m of the total.
    top_k = int(2 / share) + 1
    max_items_tracked = int(16 / share) + 1
    sketch = F.call_function(
        "approx_top_k", F.col(key), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(*group_cols)
        .agg(sketch.alias("top"), F.count("*").alias("total"))
        .select(*group_cols, F.inline("top").alias(key, "estimate"), "total")
        .filter(F.col("estimate") >= 0.75 * share * F.col("total"))
    )
