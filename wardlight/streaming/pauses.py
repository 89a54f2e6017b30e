"""Forward-fill missing GC pause timestamps on a stream without scanning the full history.

A pause with no timestamp inherits that of its writer's previous line, so both are stored at the
same timestamp. A new line can therefore only affect rows at the timestamp of the preceding
timestamped line. An index of line ID ranges per writer and day is used to locate that line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import DAY, micros
from wardlight.logs.gc import WRITER_KEYS, forward_fill_timestamps
from wardlight.session import materialize, meanwhile
from wardlight.sources.batches import NUM_KEY_SHARDS
from wardlight.sources.spans import materialize_with_time_ranges
from wardlight.sources.tables import ChangeLog, SnapshotTable
from wardlight.streaming.calendar import day_start_micros
from wardlight.streaming.runner import StreamRun


class PauseTimestampFiller:
    """Keeps ``pauses`` equal to ``forward_fill_timestamps`` of all lines, in any arrival order."""

    def __init__(self, runner: StreamRun, pauses: ChangeLog):
        self._pauses = pauses
        self._ranges = SnapshotTable(
            runner.spark,
            f"{runner.state}/id_ranges",
            WRITER_KEYS,
            shards=NUM_KEY_SHARDS,
        )

    def advance(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of parsed lines, ignoring duplicates."""
        pauses, id_ranges = self._pauses, self._ranges
        if not pauses.exists():
            pauses.revise(forward_fill_timestamps(parsed_df.distinct()), None, batch_id)
        if not id_ranges.exists():
            id_ranges.replace(
                _merge_ranges_by_day(
                    _lines_to_id_ranges(_clear_filled_times(pauses.read()))
                )
            )
        if pauses.has_batch(batch_id):
            return
        incoming = id_ranges.locate(parsed_df.distinct())
        if not incoming.size:
            pauses.skip(batch_id)
            return

        stored_ranges_df = id_ranges.read(shards=incoming.shards)
        new_ranges_df = _merge_ranges_by_day(_lines_to_id_ranges(incoming.rows))
        merged_ranges_df = _merge_ranges_by_day(
            stored_ranges_df.unionByName(new_ranges_df)
        )
        # Commit the ID ranges first: a retry that sees the wider ranges only reads extra data.
        with meanwhile(
            pauses.spark,
            lambda: id_ranges.replace(merged_ranges_df, shards=incoming.shards),
        ):
            old_df = materialize(
                self._stored_at(
                    _find_predecessor_times(new_ranges_df, stored_ranges_df)
                )
            )
        lines_df = _clear_filled_times(old_df).unionByName(incoming.rows).distinct()
        pauses.revise(forward_fill_timestamps(lines_df), old_df, batch_id)

    def _stored_at(self, intervals_df: DataFrame) -> DataFrame:
        """Return each ``writer``'s pauses from ``since`` to ``until``; null selects undated pauses."""
        since = F.timestamp_micros("since")
        until = F.timestamp_micros("until")
        intervals_df, time_ranges = materialize_with_time_ranges(
            intervals_df, since, until
        )
        in_interval = F.col("ts").between(since, until) | (
            F.isnull("ts") & since.isNull()
        )
        join_condition = (F.struct(*WRITER_KEYS) == F.col("writer")) & in_interval
        return self._pauses.read(time_ranges).join(
            intervals_df, join_condition, "left_semi"
        )


def _clear_filled_times(pauses_df: DataFrame) -> DataFrame:
    """Reset the forward-filled timestamps of stored pauses to null."""
    original_ts = F.when(F.col("timed_by") == F.col("line_id"), F.col("ts"))
    return pauses_df.withColumn("ts", original_ts).drop("timed_by")


def _lines_to_id_ranges(lines_df: DataFrame) -> DataFrame:
    """Map each line to a single-ID range on its day; ``last`` also holds the line's timestamp."""
    first_id = F.col("line_id").alias("first_id")
    last_line = F.struct("line_id", "ts").alias("last")
    return lines_df.select(
        *WRITER_KEYS, day_start_micros("ts").alias("day_start"), first_id, last_line
    )


def _merge_ranges_by_day(ranges_df: DataFrame) -> DataFrame:
    bounds = F.min("first_id").alias("first_id"), F.max("last").alias("last")
    return ranges_df.groupBy(*WRITER_KEYS, "day_start").agg(*bounds)


def _find_predecessor_times(
    new_ranges_df: DataFrame, stored_ranges_df: DataFrame
) -> DataFrame:
    """Return the intervals that may hold the timestamped predecessor of any ID in ``new_ranges_df``.

    The predecessor is either on a day whose IDs overlap the range, or is the last line of the day
    with the closest lower IDs. Pauses that have no predecessor yet are stored as undated.
    """
    writer = F.struct(*WRITER_KEYS).alias("writer")
    last_id = F.col("last.line_id")
    lookup_df = new_ranges_df.select(
        writer, F.col("first_id").alias("low"), last_id.alias("high")
    )
    days_df = (
        stored_ranges_df.filter("day_start IS NOT NULL")
        .withColumn("writer", writer)
        .join(lookup_df, "writer")
    )
    overlapping_df = days_df.filter("first_id <= high AND last.line_id >= low").select(
        "writer", "day_start", F.col("day_start") + micros(DAY) - 1
    )
    last_line_micros = F.unix_micros(F.max("last")["ts"])
    preceding_days = days_df.filter("last.line_id < low").groupBy("writer", "low")
    nearest_df = preceding_days.agg(
        last_line_micros.alias("since"), last_line_micros.alias("until")
    ).drop("low")
    return nearest_df.union(overlapping_df).unionByName(
        lookup_df.select("writer"), allowMissingColumns=True
    )
