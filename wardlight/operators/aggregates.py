"""Grouped, time-bucketed and hierarchical aggregates over tagged entities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.times import micros, add_duration
from wardlight.operators.filters import in_range
from wardlight.operators.ranking import top_n

UNASSIGNED = "unassigned"


def fill_missing_tags(
    df: DataFrame, tags: Sequence[str], empty_too: bool = False
) -> DataFrame:
    """Replace null tags, and optionally empty strings, with "unassigned"."""

    def fill_tag(tag: str) -> Column:
        return F.coalesce(
            F.nullif(tag, F.lit("")) if empty_too else tag, F.lit(UNASSIGNED)
        )

    return df.withColumns({tag: fill_tag(tag) for tag in tags})


def aggregate_by_tags(
    df: DataFrame, tags: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate the measures per tag combination, or into a single row if there are no tags."""
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return fill_missing_tags(df, tags).groupBy(*tags).agg(*agg_exprs)


@dataclass(frozen=True)
class TimeBuckets:
    """Fixed-width time buckets aligned to ``start``; the last may be truncated at ``end``."""

    start: datetime
    end: datetime
    interval: timedelta
    time: str = "ts"

    def __post_init__(self):
        if self.end <= self.start or self.interval <= timedelta(0):
            raise ValueError(
                "a time series needs a non-empty range and a positive interval"
            )

    @property
    def numbers(self) -> Column:
        """An array of all bucket indices."""
        return F.sequence(
            F.lit(0), F.lit(-((self.start - self.end) // self.interval) - 1)
        )

    @property
    def number(self) -> Column:
        """The zero-based bucket index of a row."""
        elapsed = F.unix_micros(self.time) - F.unix_micros(F.lit(self.start))
        return F.call_function("div", elapsed, micros(self.interval)).cast("int")

    def covered(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the time range ``[start, end)``."""
        return df.filter(in_range(self.time, self.start, self.end))


def _build_bucket_maps(
    df: DataFrame,
    tags: Sequence[str],
    buckets: TimeBuckets,
    measures: dict[str, Column],
) -> DataFrame:
    """Build each group's ``points`` map of bucket index to measures, one entry per non-empty bucket."""
    point = F.struct(*(measure.alias(name) for name, measure in measures.items()))
    sparse_df = (
        fill_missing_tags(buckets.covered(df), tags)
        .groupBy(*tags, buckets.number.alias("bucket"))
        .agg(point.alias("point"))
    )
    points = F.map_from_entries(F.collect_list(F.struct("bucket", "point")))
    return sparse_df.groupBy(*tags).agg(points.alias("points"))


def aggregate_time_series(
    df: DataFrame, tags: Sequence[str], buckets: TimeBuckets, **measures: Column
) -> DataFrame:
    """Return one row per group and time bucket, filling gaps and null measures with 0."""
    dense_df = _build_bucket_maps(df, tags, buckets, measures).withColumn(
        "bucket", F.explode(buckets.numbers)
    )
    point = F.try_element_at("points", F.col("bucket"))
    offset = F.col("bucket") * micros(buckets.interval)
    return dense_df.select(
        *tags,
        "bucket",
        add_duration(F.lit(buckets.start), offset).alias("bucket_start"),
        *(F.coalesce(point[name], F.lit(0)).alias(name) for name in measures),
    )


def aggregate_series_arrays(
    df: DataFrame, tags: Sequence[str], buckets: TimeBuckets, **measures: Column
) -> DataFrame:
    """Return one row per group, with each measure as a zero-filled array of doubles in time order."""

    def build_series(name: str) -> Column:
        def get_bucket_value(bucket: Column) -> Column:
            return F.coalesce(
                F.try_element_at("points", bucket)[name].cast("double"), F.lit(0.0)
            )

        return F.transform(buckets.numbers, get_bucket_value).alias(name)

    return _build_bucket_maps(df, tags, buckets, measures).select(
        *tags, *map(build_series, measures)
    )


def get_top_series(
    df: DataFrame,
    tags: Sequence[str],
    buckets: TimeBuckets,
    count: int,
    rank_by: Column,
    **measures: Column,
) -> DataFrame:
    """Return the time series of the top ``count`` groups by ``rank_by`` over the whole range.

    The ranking aggregate is returned in the ``overall`` column.
    """
    df = fill_missing_tags(buckets.covered(df), tags)
    top_df = top_n(
        aggregate_by_tags(df, tags, overall=rank_by), [F.desc("overall")], tags, count
    )
    return top_df.join(
        aggregate_series_arrays(df.join(top_df, tags), tags, buckets, **measures), tags
    )


def rollup_hierarchy(
    df: DataFrame, tags: Sequence[str], order_by: Sequence[Column], **measures: Column
) -> DataFrame:
    """Roll up the measures at every level of a tag hierarchy, ranking siblings in ``place``.

    ``depth`` is the number of tags a node is grouped by; deeper tags are null. Siblings are
    ordered by ``order_by`` and then by their own tag.
    """
    depth = sum(1 - F.grouping(tag) for tag in tags).cast("int").alias("depth")
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    nodes_df = (
        fill_missing_tags(df, tags)
        .rollup(*tags)
        .agg(depth, *agg_exprs)
        .filter(F.col("depth") > 0)
    )
    parent_path = [
        F.when(F.col("depth") > level, F.col(tag)) for level, tag in enumerate(tags, 1)
    ]
    sibling_window = Window.partitionBy("depth", *parent_path).orderBy(*order_by, *tags)
    return nodes_df.select(
        "depth", *tags, *measures, F.row_number().over(sibling_window).alias("place")
    )
