"""Metric time series: packed storage, readings and rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import is_finite
from wardlight.functions.times import MINUTE, micros, period_start, add_duration
from wardlight.operators.filters import in_range
from wardlight.operators.timeline import Timeline

SERIES_TIMELINE = Timeline(["site", "host", "metric"], "ts", ["event_id"])

# Interval between consecutive points in a packed row.
POINT_INTERVAL = MINUTE

# Rollup granularities shown on dashboards, in minutes.
DASHBOARD_GRAINS = (1, 15, 30, 1440)


def readings(events: DataFrame, *metrics: str) -> DataFrame:
    """Return the events with a finite value, optionally filtered to the given metrics."""
    finite_df = events.filter(is_finite("value")).drop("topic", "received_at")
    return finite_df.filter(F.col("metric").isin(*metrics)) if metrics else finite_df


def value_statistics() -> dict[str, Column]:
    """Return the sum, avg, min and max aggregates of ``value``, keyed by output column name."""
    agg_funcs = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}
    return {f"{name}_value": agg_func("value") for name, agg_func in agg_funcs.items()}


def unpack_range(
    packed_df: DataFrame, metric: str, start: datetime, end: datetime
) -> DataFrame:
    """Explode one metric's non-null points from ``start`` to ``end``, each with its own ``ts``.

    Packed rows that overlap the range are read even if they begin before ``start``. An empty
    ``metric`` raises ``ValueError`` to avoid scanning every series.
    """
    if not metric:
        raise ValueError("a metric name is required")

    def point_timestamp(index: Column) -> Column:
        return add_duration("ts", index * micros(POINT_INTERVAL))

    overlaps_range = (F.col("ts") < F.lit(end)) & (
        point_timestamp(F.size("points")) > F.lit(start)
    )
    return (
        packed_df.filter((F.col("metric") == metric) & overlaps_range)
        .select("*", F.posexplode("points").alias("point_no", "value"))
        .withColumn("ts", point_timestamp(F.col("point_no")))
        .filter(F.col("value").isNotNull() & in_range("ts", start, end))
        .drop("points")
    )


def unpack_samples(packed_df: DataFrame) -> DataFrame:
    """Explode packed rows into one ``value`` row per finite point."""
    points_df = packed_df.withColumn("value", F.explode("points")).drop("points")
    return points_df.filter(is_finite("value"))


def minute_totals(values: DataFrame) -> DataFrame:
    """Compute partial aggregates per metric and minute that can be rolled up to coarser grains."""
    return values.groupBy(
        "metric", period_start("ts", MINUTE).alias("period_start")
    ).agg(
        F.count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
    )


def roll_up(minutes: DataFrame, grains: Sequence[int] = DASHBOARD_GRAINS) -> DataFrame:
    """Roll up :func:`minute_totals` to one row per grain, metric and epoch-aligned period."""
    period = period_start("period_start", F.col("grain_min") * micros(MINUTE))
    return (
        minutes.withColumn("grain_min", F.explode(F.lit(list(grains))))
        .groupBy("grain_min", "metric", period.alias("period_start"))
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("sum_value").alias("sum_value"),
        )
        .withColumn("avg_value", F.col("sum_value") / F.col("readings"))
    )
