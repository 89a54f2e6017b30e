"""Incremental views that keep a result table equal to a batch computation over a growing source.

A view determines which results a micro-batch can affect, recomputes them from the stored source
rows, and writes the difference. Views can be chained, because a result table is also a source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import MINUTE, Duration, floor_to_multiple, micros
from wardlight.session import materialize, meanwhile, materialize_with_metrics
from wardlight.sources.spans import TimeRanges, materialize_with_time_ranges
from wardlight.sources.tables import AppendTable, ChangeLog
from wardlight.streaming.calendar import (
    KeyDayIndex,
    day_start_micros,
    session_end_micros,
    get_key_time_ranges,
)
from wardlight.streaming.runner import StreamRun

RESTART_COLUMN = "_restart"


class Source(Protocol):
    """The input of a view; ``time`` is the name of its event-time column."""

    time: str | None

    def read(self, time_ranges: TimeRanges | None = None) -> DataFrame:
        """Return all current rows, or at least those within ``time_ranges``."""

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or retracted by a batch."""

    def has_changes(self, batch_id: int) -> bool:
        """Return whether a batch may have inserted or retracted any row."""


class DerivedSource:
    """An unmaterialized source defined as a row-wise transform or union of other sources.

    Each derived row must keep the ``time`` of its input row.
    """

    def __init__(
        self,
        transform: Callable[..., DataFrame],
        *sources: Source,
        time: str | None = "ts",
    ):
        self._derive = transform
        self._sources = sources
        self.time = time

    def read(self, time_ranges: TimeRanges | None = None) -> DataFrame:
        """Return all current rows, or at least those within ``time_ranges``."""
        return self._derive(*(source.read(time_ranges) for source in self._sources))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or retracted by a batch."""
        return self._derive(*(source.changes(batch_id) for source in self._sources))

    def has_changes(self, batch_id: int) -> bool:
        """Return whether a batch may have inserted or retracted any row."""
        return any(source.has_changes(batch_id) for source in self._sources)


def _prepare_batch(source: Source, target: ChangeLog, batch_id: int) -> bool:
    """Skip the target's batch if the source has no changes; return whether it is still pending."""
    if target.exists() and not (
        target.has_batch(batch_id) or source.has_changes(batch_id)
    ):
        target.skip(batch_id)
    return not target.has_batch(batch_id)


def _composite_key(columns: Sequence[str], struct_col: Column | None = None) -> Column:
    """Pack columns into a comparable struct with positional field names; null fields compare equal."""
    fields = [
        F.col(name) if struct_col is None else struct_col[name] for name in columns
    ] or [F.lit(0)]
    return F.struct(*(field.alias(f"_{i}") for i, field in enumerate(fields)))


@dataclass(frozen=True)
class RowView:
    """A view in which each result is a deterministic function of a single changelog row."""

    compute: Callable[[DataFrame], DataFrame]

    def refresh(
        self,
        source: ChangeLog,
        target: ChangeLog,
        batch_id: int,
        new: DataFrame | None = None,
    ) -> None:
        """Transform the batch's inserts and retractions without reading any history.

        Pass ``new`` if the results for the inserted rows have already been computed.
        """
        if not target.has_batch(batch_id):
            old = self.compute(source.withdrawn(batch_id)) if target.exists() else None
            new = self.compute(source.added(batch_id)) if new is None else new
            target.revise(new, old, batch_id)


@dataclass(frozen=True)
class WindowedView:
    """A view whose results depend only on source rows with the same ``keys`` in a bounded window.

    ``before`` and ``after`` are the maximum lookback and lookahead from a result's time; either may
    be a column that is constant per key. If neither is set, a result depends only on its own
    epoch-aligned time bucket of size ``cell``, like a tumbling window whose length divides ``cell``.
    """

    compute: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    before: Duration | None = None
    after: Duration | None = None
    cell: timedelta = 10 * MINUTE

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> WindowedView:
        """Return a copy that applies a row-wise transform, such as a threshold, to the results."""
        return replace(self, compute=lambda df: transform(self.compute(df)))

    def refresh(self, source: Source, target: ChangeLog, batch_id: int) -> None:
        """Recompute the (key, time) buckets that this source batch can affect."""
        if not _prepare_batch(source, target, batch_id):
            return
        if not target.exists():
            target.revise(self.compute(source.read()), None, batch_id)
            return

        bounds = [
            micros(bound) for bound in (self.before, self.after) if bound is not None
        ]
        bucket_width = (
            F.greatest(micros(self.cell), *bounds) if bounds else micros(self.cell)
        )

        def get_bucket_columns(time: str) -> dict[str, Column]:
            bucket_start = floor_to_multiple(F.unix_micros(time), bucket_width)
            return {
                "_key": _composite_key(self.keys),
                "_cell": bucket_start,
                "_width": bucket_width,
            }

        # A changed row invalidates every bucket whose windows can include it. Recomputing those
        # buckets in turn requires all the buckets that their windows overlap.
        has_lookback = self.before is not None
        has_lookahead = self.after is not None
        offset = F.col("_step")
        buckets_df = (
            source.changes(batch_id)
            .select(
                *(
                    value.alias(name)
                    for name, value in get_bucket_columns(source.time).items()
                )
            )
            .distinct()
            .withColumn(
                "_step", F.explode(F.sequence(F.lit(-len(bounds)), F.lit(len(bounds))))
            )
            .groupBy(
                "_key",
                (F.col("_cell") + offset * F.col("_width")).alias("_cell"),
                "_width",
            )
            .agg(
                F.bool_or(offset.between(-int(has_lookahead), int(has_lookback))).alias(
                    "_stale"
                )
            )
        )
        bucket_range = (F.col("_cell"), F.col("_cell") + F.col("_width") - 1)
        buckets_df, time_ranges = materialize_with_time_ranges(
            buckets_df, *map(F.timestamp_micros, bucket_range)
        )

        def filter_to_buckets(
            df: DataFrame, time: str, selected_buckets_df: DataFrame
        ) -> DataFrame:
            bucketed_df = df.withColumns(get_bucket_columns(time))
            return bucketed_df.join(
                selected_buckets_df, ["_key", "_cell"], "left_semi"
            ).select(df.columns)

        stale_buckets_df = buckets_df.filter("_stale")
        recomputed_df = self.compute(
            filter_to_buckets(source.read(time_ranges), source.time, buckets_df)
        )
        target.revise(
            filter_to_buckets(recomputed_df, target.time, stale_buckets_df),
            filter_to_buckets(target.read(time_ranges), target.time, stale_buckets_df),
            batch_id,
        )


@dataclass(frozen=True)
class RunningView:
    """A view whose results depend on all earlier rows of a key, such as running totals and throttles.

    The computation must be restartable from any of its own results. Each changed key is then
    replayed from its last result before the first changed row, rather than from the beginning.
    A key-day index prunes the reads, so a new key scans no earlier partitions, and a late row scans
    only the days of its own key that it can affect.

    - ``order``: the source columns that sort a key's rows; the first is both tables' event time.
    - ``position``: the result columns that hold the ``order`` values of a result's starting row.
    - ``needs_from``: the result columns that identify its first required input row, if earlier.
    - ``memory``: how long a result can affect later results; unbounded if not set.
    - ``resume``: adjusts replayed results using the stored result that the replay restarted from,
      passed as the struct column ``_restart``; it is null when a key starts from scratch.
    """

    compute: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    order: Sequence[str]
    position: Sequence[str] | None = None
    needs_from: Sequence[str] | None = None
    memory: Duration | None = None
    resume: Callable[[DataFrame], DataFrame] | None = None

    def refresh(self, source: Source, target: ChangeLog, batch_id: int) -> None:
        """Replay the keys changed by this source batch."""
        if not _prepare_batch(source, target, batch_id):
            return
        day_index = KeyDayIndex(target.spark, f"{target.folder.path}/_calendar")

        def ensure_day_index() -> None:
            if not day_index.table.exists():
                key = _composite_key(self.keys).alias("_key")
                day = day_start_micros(source.time).alias("_day")
                day_index.note(source.read().select(key, day))

        if not target.exists():
            with meanwhile(target.spark, ensure_day_index):
                target.revise(self.compute(source.read()), None, batch_id)
            return

        ensure_day_index()
        position = self.position or self.order
        sessions_df = self._stretches(source, day_index, batch_id)
        restart_points_df = self._starts(sessions_df, target)
        replay_start = F.unix_micros("_replay_from._0")
        replay_end = F.col("_last")
        time_ranges = get_key_time_ranges(restart_points_df, replay_start, replay_end)

        def filter_to_replay_range(
            df: DataFrame, order_cols: Sequence[str], start_col: str
        ) -> DataFrame:
            joined_df = df.withColumn("_key", _composite_key(self.keys)).join(
                restart_points_df, "_key"
            )
            joined_df = joined_df.filter(F.unix_micros(order_cols[0]) <= replay_end)
            return joined_df.filter(
                _composite_key(order_cols) >= F.col(start_col)
            ).select(*df.columns, RESTART_COLUMN)

        replay_df = filter_to_replay_range(
            source.read(time_ranges), self.order, "_replay_from"
        ).drop(RESTART_COLUMN)
        new_df = filter_to_replay_range(
            self.compute(materialize(replay_df)), position, "_replace_from"
        )
        old_df = filter_to_replay_range(
            target.read(time_ranges), position, "_replace_from"
        )
        new_df = self.resume(new_df) if self.resume else new_df
        target.revise(
            new_df.drop(RESTART_COLUMN), old_df.drop(RESTART_COLUMN), batch_id
        )

    def _stretches(
        self, source: Source, day_index: KeyDayIndex, batch_id: int
    ) -> DataFrame:
        """Return each key's changed sessions, with the first ``_changed`` row and ``_last`` time."""
        max_gap = (
            F.lit(None).cast("long") if self.memory is None else micros(self.memory)
        )
        aggregates = F.min("_changed").alias("_changed"), F.max("_memory").alias(
            "_memory"
        )
        changes_df = source.changes(batch_id).withColumns(
            {
                "_key": _composite_key(self.keys),
                "_changed": _composite_key(self.order),
                "_memory": max_gap,
            }
        )
        day = day_start_micros(source.time).alias("_day")
        key_days = day_index.table.locate(
            changes_df.groupBy("_key", day).agg(*aggregates)
        )
        session_end = session_end_micros(F.col("_day"), F.col("_memory")).alias("_last")
        indexed_df = key_days.rows.join(
            day_index.note(key_days.rows, key_days.shards), "_key"
        )
        return materialize(
            indexed_df.groupBy("_key", "_days", session_end).agg(*aggregates)
        )

    def _starts(self, sessions_df: DataFrame, target: ChangeLog) -> DataFrame:
        """Add each session's restart result and the positions to replay and replace from."""
        position = self.position or self.order
        first_change = F.col("_changed")
        restart = F.col(RESTART_COLUMN)
        changed_at = F.unix_micros(first_change["_0"])
        first_day = F.col("_days")[0]
        is_unresolved = restart.isNull() & (first_day < F.col("_since"))

        def with_restart(lookup_df: DataFrame, since: Column) -> DataFrame:
            stored_df = target.read(get_key_time_ranges(lookup_df, since, changed_at))
            candidates_df = stored_df.withColumn(
                "_key", _composite_key(self.keys)
            ).join(lookup_df, "_key")
            candidates_df = candidates_df.filter(F.unix_micros(position[0]) >= since)
            restarts_df = (
                candidates_df.filter(_composite_key(position) < first_change)
                .groupBy("_key", "_changed")
                .agg(
                    F.max_by(
                        F.struct(*stored_df.columns), _composite_key(position)
                    ).alias(RESTART_COLUMN)
                )
            )
            return lookup_df.join(restarts_df, ["_key", "_changed"], "left")

        earlier_days = F.filter(
            "_days", lambda day: day < day_start_micros(first_change["_0"])
        )
        since = F.coalesce(
            changed_at - F.col("_memory"), F.array_max(earlier_days), first_day
        )
        restart_points_df = with_restart(
            sessions_df.withColumn("_since", since), F.col("_since")
        )
        restart_points_df, metrics = materialize_with_metrics(
            restart_points_df, open=F.count_if(is_unresolved)
        )
        # Scan older days only for keys with no restart result since their previous active day.
        if self.memory is None and metrics["open"]:
            fallback_df = materialize(
                with_restart(
                    restart_points_df.filter(is_unresolved).drop(RESTART_COLUMN),
                    first_day,
                )
            )
            restart_points_df = restart_points_df.filter(~is_unresolved).unionByName(
                fallback_df
            )

        def get_start_position(columns: Sequence[str]) -> Column:
            return F.when(restart.isNull(), first_change).otherwise(
                _composite_key(columns, restart)
            )

        return restart_points_df.withColumns(
            {
                "_replace_from": get_start_position(position),
                "_replay_from": get_start_position(self.needs_from or position),
            }
        )


View = RowView | WindowedView | RunningView


def maintain_views(
    runner: StreamRun,
    stream_df: DataFrame,
    journal: AppendTable,
    *views: tuple[View, ChangeLog],
) -> DataFrame:
    """Deduplicate a stream into ``journal``, refresh a chain of views, and return the last view."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        journal.append_new(batch, batch_id)
        source = journal
        for view, target in views:
            view.refresh(source, target, batch_id)
            source = target

    runner.each_batch(stream_df, process_batch)
    return (views[-1][1] if views else journal).read()
