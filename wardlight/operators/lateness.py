"""Event-time windows that close per key after a grace period.

Unlike a watermark, which advances with micro-batches and is shared by all keys, this depends only
on arrival order, and it counts the late events that are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.times import period_start, add_duration
from wardlight.operators.running import RunningAggregate
from wardlight.operators.timeline import Timeline


@dataclass(frozen=True)
class GracePeriodWindows:
    """Tumbling ``event_time`` windows, closed by any event more than ``grace`` past their end."""

    arrival: Timeline
    length: timedelta
    grace: timedelta
    event_time: str = "ts"

    def _is_past(self, latest_ts: Column, window_start: Column) -> Column:
        return latest_ts > add_duration(window_start, self.length + self.grace)

    def latest_time(self) -> RunningAggregate:
        """Return the running maximum event time, to compute in ``arrival`` order as ``latest_ts``."""
        return RunningAggregate(F.max, F.col(self.event_time))

    def tallies(self, arrivals_df: DataFrame, weight: Column | int = 1) -> DataFrame:
        """Compute each event's contribution to its window's ``counted`` and ``dropped`` totals."""
        window_start = period_start(self.event_time, self.length)
        is_late = self._is_past(F.col("latest_ts"), window_start)
        return arrivals_df.select(
            *self.arrival.keys,
            window_start.alias("period_start"),
            F.when(is_late, 0).otherwise(weight).alias("counted"),
            F.when(is_late, weight).otherwise(0).alias("dropped"),
            F.col(self.event_time).alias("last_ts"),
        )

    def add_up(self, counts_df: DataFrame) -> DataFrame:
        """Aggregate the counts into one row per key and window."""
        return counts_df.groupBy(*self.arrival.keys, "period_start").agg(
            F.sum("counted").alias("counted"),
            F.sum("dropped").alias("dropped"),
            F.max("last_ts").alias("last_ts"),
        )

    def with_closed_flag(self, windows_df: DataFrame) -> DataFrame:
        """Add an ``is_closed`` column. The input has only one row per key and window."""
        latest_ts = F.max("last_ts").over(Window.partitionBy(*self.arrival.keys))
        is_closed = self._is_past(latest_ts, F.col("period_start"))
        return windows_df.withColumn("is_closed", is_closed).drop("last_ts")
