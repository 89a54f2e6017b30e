"""Time ranges that let a read prune day partitions and Parquet row groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    floor_to_multiple,
    utc_day,
)
from wardlight.session import materialize_with_metrics

UNDATED_PARTITION = "undated"

_MAX_RANGES_IN_FILTER = 32


def day_partition(time: Column | str) -> Column:
    """Return the partition value for a timestamp: its UTC day, clamped to the years 1-9999."""
    day = utc_day(time)
    min_day = F.expr("DATE'0001-01-01'")
    max_day = F.expr("DATE'9999-12-31'")
    clamped_day = (
        F.when(day < min_day, min_day).when(day > max_day, max_day).otherwise(day)
    )
    return F.coalesce(clamped_day.cast("string"), F.lit(UNDATED_PARTITION))


def _format_day_partition(micros: int) -> str:
    ordinal = EPOCH.toordinal() + micros // (DAY // MICROSECOND)
    return date.fromordinal(min(max(ordinal, 1), date.max.toordinal())).isoformat()


def collect_unit_ranges(
    start_time: Column | str, end_time: Column | None = None, unit: timedelta = HOUR
) -> Column:
    """Return an aggregate that collects the distinct (start, end) pairs, floored to ``unit``."""
    times = (start_time, start_time if end_time is None else end_time)
    unit_micros = unit // MICROSECOND
    return F.collect_set(
        F.array(
            *(floor_to_multiple(F.unix_micros(time), unit_micros) for time in times)
        )
    )


def materialize_with_time_ranges(
    df: DataFrame, start_time: Column | str, end_time: Column | None = None
) -> tuple[DataFrame, TimeRanges]:
    """Materialize ``df`` and compute its :meth:`TimeRanges.of` in the same pass."""
    df, metrics = materialize_with_metrics(
        df, units=collect_unit_ranges(start_time, end_time)
    )
    return df, TimeRanges.from_units(metrics["units"])


@dataclass(frozen=True)
class TimeRanges:
    """Sorted, inclusive ranges of epoch microseconds; ``undated`` also matches null timestamps."""

    ranges: tuple[tuple[int, int], ...]
    undated: bool = False

    @classmethod
    def between(cls, start: datetime, end: datetime) -> TimeRanges:
        """Return the range from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls(
            (((start - EPOCH) // MICROSECOND, (end - EPOCH) // MICROSECOND - 1),)
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        start_time: Column | str,
        end_time: Column | None = None,
        unit: timedelta = HOUR,
    ) -> TimeRanges:
        """Return ``unit``-aligned ranges covering each ``start_time``, through ``end_time`` if given.

        Only distinct units are collected, so the result is bounded by the time span of the data
        rather than its row count.
        """
        return cls.from_units(
            df.agg(collect_unit_ranges(start_time, end_time, unit)).first()[0], unit
        )

    @classmethod
    def from_units(
        cls, unit_ranges: Sequence[Sequence[int | None]], unit: timedelta = HOUR
    ) -> TimeRanges:
        """Build merged time ranges from the result of :func:`collect_unit_ranges`."""
        unit_micros = unit // MICROSECOND
        merged: list[tuple[int, int]] = []
        for start, end in sorted(pair for pair in unit_ranges if None not in pair):
            if merged and start <= merged[-1][1] + 1:
                start, previous_end = merged.pop()
                end = max(end, previous_end + 1 - unit_micros)
            merged.append((start, end + unit_micros - 1))
        return cls(tuple(merged), any(None in pair for pair in unit_ranges))

    def touches(self, day: str) -> bool:
        """Return whether the given day partition overlaps any of these ranges."""
        if day == UNDATED_PARTITION:
            return self.undated
        return any(
            _format_day_partition(start) <= day <= _format_day_partition(end)
            for start, end in self.ranges
        )

    def may_hold(self, time_col: str) -> Column:
        """Return a predicate for Parquet pushdown that matches at least these ranges."""
        ranges = self.ranges
        if len(ranges) > _MAX_RANGES_IN_FILTER:
            ranges = ((ranges[0][0], ranges[-1][1]),)
        predicates = (
            F.col(time_col).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
            )
            for bounds in ranges
        )
        return reduce(
            or_, predicates, F.isnull(time_col) if self.undated else F.lit(False)
        )
