"""Row partitioning and ordering for windows, pattern matching and throttling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import SECOND, floor_to_multiple, micros

SLICE_SETTING = "spark.wardlight.sliceSeconds"
TIMESTAMP_SKEW_SETTING = "spark.wardlight.crowdedInstants"

BLOCK_COLUMN = "_block"
IS_PRIMARY_COLUMN = "_is_own"


@dataclass(frozen=True)
class Timeline:
    """Partitions rows by ``keys`` and orders them by the non-null timestamp ``time``, then ``ties``.

    ``slice_width`` is the time range of one key that a single task processes, and defaults to the
    session setting. It does not affect results; lower it if a hot key's slices spill.

    ``millis`` optionally names a column holding the same time as 64-bit epoch milliseconds.
    Sliding windows and throttles then use it, even for values outside the timestamp range.

    ``crowded`` indicates timestamp skew: any number of a key's rows may share one timestamp, for
    example a placeholder for missing times. Running aggregates and windows then slice by row count
    instead of by time.
    """

    keys: Sequence[str]
    time: str = "ts"
    ties: Sequence[str] = ()
    slice_width: timedelta | None = None
    millis: str | None = None
    crowded: bool = False

    def is_crowded(self, df: DataFrame) -> bool:
        """Check whether timestamp skew handling is enabled on this timeline or in the session."""
        return (
            self.crowded
            or df.sparkSession.conf.get(TIMESTAMP_SKEW_SETTING, "").lower() == "true"
        )

    def slice_for(self, df: DataFrame) -> timedelta:
        """Return the slice width for ``df``, falling back to the session setting."""
        return (
            self.slice_width
            or float(df.sparkSession.conf.get(SLICE_SETTING, "600")) * SECOND
        )

    @property
    def order(self) -> list[str]:
        """The sort columns within a key."""
        return [self.time, *([self.millis] if self.millis else []), *self.ties]

    @property
    def clock(self) -> Column:
        """The time in epoch microseconds."""
        if self.millis:
            return F.col(self.millis).cast("decimal(20,0)") * 1000
        return F.unix_micros(self.time)

    @property
    def key(self) -> Column:
        """The keys as a single join key that, unlike the separate columns, is null-safe."""
        return F.struct(*self.keys) if self.keys else F.lit(0)

    @property
    def key_text(self) -> Column:
        """The keys serialised as a non-null JSON string, for steps that run in Python."""
        json_options = {
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "timeZone": "UTC",
        }
        return F.to_json(F.struct(self.key), json_options)


def assign_overlapping_blocks(
    df: DataFrame, position: Column, width: Column | int, offset: Column | int
) -> DataFrame:
    """Bucket rows into blocks by ``position``, replicating each to the block of ``position + offset``.

    Each block then contains every row within ``offset`` of its primary rows. ``offset`` must not
    exceed ``width``. ``_block`` identifies the block, and ``_is_own`` is false on replicas.
    """
    primary_block = floor_to_multiple(position, width)
    blocks = F.array_distinct(
        F.array(primary_block, floor_to_multiple(position + offset, width))
    )
    return df.withColumn(BLOCK_COLUMN, F.explode(blocks)).withColumn(
        IS_PRIMARY_COLUMN, F.col(BLOCK_COLUMN) == primary_block
    )


def assign_lookahead_blocks(
    df: DataFrame, timeline: Timeline, lookahead: timedelta
) -> DataFrame:
    """Assign rows to time blocks that also include the rows up to ``lookahead`` past their end."""
    width = max(timeline.slice_for(df), 4 * lookahead)
    return assign_overlapping_blocks(
        df, timeline.clock, micros(width), micros(-lookahead)
    )
