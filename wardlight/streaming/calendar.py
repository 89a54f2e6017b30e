"""An index of the days on which each key has rows, used to avoid scanning a table's full history."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.times import DAY, floor_to_multiple, micros
from wardlight.session import materialize_with_metrics
from wardlight.sources.batches import NUM_KEY_SHARDS
from wardlight.sources.spans import TimeRanges
from wardlight.sources.tables import SnapshotTable


def day_start_micros(time: Column | str) -> Column:
    """Return the start of a timestamp's UTC day in epoch microseconds."""
    return floor_to_multiple(F.unix_micros(time), micros(DAY))


class KeyDayIndex:
    """A table that maps each ``_key`` to its sorted ``_days``, sharded by a hash of the key."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, ["_key"], shards=NUM_KEY_SHARDS)

    def note(
        self, key_days_df: DataFrame, shards: Collection[int] | None = None
    ) -> DataFrame:
        """Index (``_key``, ``_day``) pairs and return at least those keys with all their days.

        ``shards`` are the shards of those keys, if known. The update is idempotent, so a batch
        can safely be replayed.
        """
        new_days_df = key_days_df.groupBy("_key").agg(
            F.sort_array(F.collect_set("_day")).alias("_new")
        )
        if not self.table.exists():
            self.table.replace(new_days_df.toDF("_key", "_days"))
            return self.table.read()
        all_days = F.array_union(
            *(F.coalesce(name, F.array()) for name in ("_days", "_new"))
        )
        has_new_days = (
            F.size(all_days) > F.size(F.coalesce("_days", F.array()))
        ).alias("_grew")
        merged_df = self.table.read(shards=shards).join(new_days_df, "_key", "full")
        merged_df = merged_df.select(
            "_key", F.sort_array(all_days).alias("_days"), has_new_days
        )
        merged_df, metrics = materialize_with_metrics(
            merged_df, grown=F.count_if("_grew")
        )
        if metrics["grown"]:
            self.table.replace(merged_df.drop("_grew"), shards=shards)
        return merged_df.drop("_grew")


def get_key_time_ranges(keys_df: DataFrame, start: Column, end: Column) -> TimeRanges:
    """Return the ranges from ``start`` to ``end`` (epoch microseconds) within each key's ``_days``."""
    day_start = F.col("_own")
    day_end = F.col("_own") + micros(DAY) - 1
    key_days_df = keys_df.withColumn("_own", F.explode("_days")).filter(
        (day_start <= end) & (day_end >= start)
    )
    return TimeRanges.of(
        key_days_df,
        *map(F.timestamp_micros, (F.greatest(day_start, start), F.least(day_end, end))),
    )


def session_end_micros(day: Column, max_gap: Column) -> Column:
    """Return the last microsecond before the key's next gap over ``max_gap``, or of its last day."""

    def is_session_end(day_start: Column, index: Column) -> Column:
        gap = F.get("_days", index + 1) - day_start
        return (day_start >= day) & (gap.isNull() | (gap > max_gap + micros(DAY)))

    days = F.col("_days").cast("array<decimal(20,0)>")
    return F.filter(days, is_session_end)[0].cast("long") + micros(DAY) - 1
