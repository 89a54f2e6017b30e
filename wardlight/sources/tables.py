"""Append, changelog and snapshot tables. See :mod:`~wardlight.sources.batches` for the layout."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import DAY
from wardlight.session import materialize
from wardlight.sources.batches import (
    BATCH_COLUMN,
    BatchStore,
    MaterializedRows,
    is_in_shards,
    touches,
)
from wardlight.sources.spans import TimeRanges

RETRACTION_COLUMN = "withdrawn"


def _null_safe_join_condition(join_keys: Iterable[str]) -> Column:
    return reduce(
        and_, (F.col(f"l.{name}").eqNullSafe(F.col(f"r.{name}")) for name in join_keys)
    )


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join against ``keys_df``."""
    return df.alias("l").join(
        keys_df.select(*join_keys).alias("r"), _null_safe_join_condition(join_keys), how
    )


def _filter_changelog_paths(paths: Sequence[str], withdrawn: bool) -> list[str]:
    """Return the changelog paths that hold retractions if ``withdrawn``, otherwise inserts."""
    return [
        path
        for path in paths
        if f"/{RETRACTION_COLUMN}={str(withdrawn).lower()}/" in path
    ]


class AppendTable(BatchStore):
    """An append-only table of immutable records, such as events, messages or quarantined input."""

    def read(self, time_ranges: TimeRanges | None = None) -> DataFrame:
        """Return all rows, or at least those within ``time_ranges``."""
        return self._standing(self.folders(time_ranges), time_ranges)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted by a batch."""
        return self._scan(self.folders(batch_id=batch_id)).drop(BATCH_COLUMN)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append all rows, including duplicates."""
        if (batch_id := self._pending(batch_id)) is not None:
            self._write(df, batch_id)

    def append_new(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Deduplicate and append rows with new keys. Rows that share a key must be identical."""
        if (batch_id := self._pending(batch_id)) is None:
            return
        df = df.distinct()
        if self.exists():
            incoming = self.locate(df)
            if not incoming.size:
                self.skip(batch_id)
                return
            df = _filter_by_keys(
                incoming.rows, self.read(incoming.spans), self.key, "left_anti"
            )
        self._write(df, batch_id)


class ChangeLog(BatchStore):
    """A table of results that late data can revise, such as alerts and window aggregates.

    Each batch appends its inserts under ``withdrawn=false`` and its retractions under
    ``withdrawn=true``. Downstream consumers read the batches in order; :meth:`read` returns
    the current rows.
    """

    def _levels(self) -> list[str]:
        return [RETRACTION_COLUMN, *super()._levels()]

    def read(self, time_ranges: TimeRanges | None = None) -> DataFrame:
        """Return all rows not retracted by a later batch, or at least those in ``time_ranges``."""
        return self._standing(self.folders(time_ranges), time_ranges).drop(
            RETRACTION_COLUMN
        )

    def _standing(
        self, paths: Sequence[str], time_ranges: TimeRanges | None = None
    ) -> DataFrame:
        df = self._scan(_filter_changelog_paths(paths, withdrawn=False), time_ranges)
        if retraction_paths := _filter_changelog_paths(paths, withdrawn=True):
            is_retracted = _null_safe_join_condition(self.key) & (
                F.col(f"r.{BATCH_COLUMN}") > F.col(f"l.{BATCH_COLUMN}")
            )
            retractions_df = (
                self._scan(retraction_paths, time_ranges)
                .groupBy(self.key)
                .agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
            )
            df = df.alias("l").join(
                retractions_df.alias("r"), is_retracted, "left_anti"
            )
        return df.drop(BATCH_COLUMN)

    def last_changes(self, batch_ids: Iterable[int]) -> DataFrame:
        """Return the latest insert or retraction for each key changed by the given batches."""
        df = self._scan(
            [path for batch_id in batch_ids for path in self.folders(batch_id=batch_id)]
        )
        latest = F.max_by(
            F.struct(*df.columns), F.struct(BATCH_COLUMN, ~F.col(RETRACTION_COLUMN))
        )
        return (
            df.groupBy(self.key)
            .agg(latest.alias("_last"))
            .select("_last.*")
            .drop(BATCH_COLUMN)
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's inserts and retractions, distinguished by the ``withdrawn`` column."""
        return self._scan(self.folders(batch_id=batch_id)).drop(BATCH_COLUMN)

    def added(self, batch_id: int) -> DataFrame:
        """Return the rows inserted by a batch."""
        paths = _filter_changelog_paths(
            self.folders(batch_id=batch_id), withdrawn=False
        )
        return self._scan(paths).drop(BATCH_COLUMN, RETRACTION_COLUMN)

    def withdrawn(self, batch_id: int) -> DataFrame:
        """Return the rows retracted by a batch."""
        paths = _filter_changelog_paths(self.folders(batch_id=batch_id), withdrawn=True)
        return self._scan(paths).drop(BATCH_COLUMN, RETRACTION_COLUMN)

    def revise(
        self,
        new: DataFrame,
        old: DataFrame | None,
        batch_id: int | None = None,
        **notes: object,
    ) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the rows that differ."""
        if (batch_id := self._pending(batch_id)) is None:
            return
        changes_df = new.withColumn(RETRACTION_COLUMN, F.lit(False))
        if old is not None:
            combined_df = changes_df.unionByName(
                old.withColumn(RETRACTION_COLUMN, F.lit(True))
            )
            flags_df = combined_df.groupBy(new.columns).agg(
                F.min(RETRACTION_COLUMN).alias(RETRACTION_COLUMN),
                F.max(RETRACTION_COLUMN).alias("_was_stored"),
            )
            changes_df = flags_df.filter(
                F.col(RETRACTION_COLUMN) == F.col("_was_stored")
            ).drop("_was_stored")
        self._write(changes_df, batch_id, **notes)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's current rows with ``df``."""
        self.revise(df, self.read() if self.exists() else None)

    def append_new(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        superseded: DataFrame | None = None,
    ) -> None:
        """Retract superseded rows, then deduplicate and insert rows whose key has no current row.

        A stored row is superseded if it matches a row of ``superseded`` on all of that row's columns.
        """
        if (batch_id := self._pending(batch_id)) is None:
            return
        df, old_df = df.distinct(), None
        if self.exists():
            incoming = self.locate(df)
            current_df = self.read(incoming.spans)
            if superseded is not None and not superseded.isEmpty():
                old_df = self._stored_like(superseded, at_any_time=False)
                current_df = _filter_by_keys(
                    current_df, superseded, superseded.columns, "left_anti"
                )
            elif not incoming.size:
                self.skip(batch_id)
                return
            df = _filter_by_keys(incoming.rows, current_df, self.key, "left_anti")
        self.revise(df, old_df, batch_id)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        superseded: DataFrame | None = None,
        at_any_time: bool = False,
        **notes: object,
    ) -> None:
        """Upsert ``df``, replacing the stored rows that have the same key.

        Key lookups are pruned to the time ranges of ``df`` unless ``at_any_time`` is set. The
        ``superseded`` rows are also retracted, and ``notes`` go into the metadata in the same commit.
        """
        if (batch_id := self._pending(batch_id)) is None:
            return
        old_df = None
        if self.exists():
            incoming = self.locate(df)
            df = incoming.rows
            old_df = self._stored_under_keys(incoming, at_any_time)
            if superseded is not None:
                old_df = old_df.union(self._stored_like(superseded, at_any_time))
        self.revise(df, old_df, batch_id, **notes)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Merge ``df`` into the stored rows by key; ``combine`` must return one row per key."""
        if (batch_id := self._pending(batch_id)) is None:
            return
        new_df, old_df = combine(df), None
        if self.exists():
            incoming = self.locate(new_df)
            old_df = materialize(
                self._stored_under_keys(incoming, self.time not in self.key)
            )
            new_df = combine(incoming.rows.unionByName(old_df))
        self.revise(new_df, old_df, batch_id)

    def _stored_under_keys(self, new: MaterializedRows, at_any_time: bool) -> DataFrame:
        time_ranges = None if at_any_time else new.spans
        stored_df = self._standing(
            self.folders(time_ranges, shards=new.shards), time_ranges
        ).drop(RETRACTION_COLUMN)
        return _filter_by_keys(stored_df, new.rows, self.key, "left_semi")

    def _stored_like(self, df: DataFrame, at_any_time: bool) -> DataFrame:
        time_ranges = (
            TimeRanges.of(df, self.time) if self.time and not at_any_time else None
        )
        return _filter_by_keys(self.read(time_ranges), df, df.columns, "left_semi")


class SnapshotTable(BatchStore):
    """A table whose rows are updated and deleted in place, such as entities, gauges or models.

    Each batch rewrites only the day partitions it affects and reuses the existing files of the rest.
    """

    def days_of(self, df: DataFrame) -> TimeRanges | None:
        """Return the day-aligned time ranges that cover ``df``."""
        return TimeRanges.of(df, self.time, unit=DAY) if self.time else None

    def read(
        self, days: TimeRanges | None = None, shards: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally pruned to ``shards`` and partitions overlapping ``days``."""
        return self._standing(self.folders(days, shards=shards))

    def replace(
        self,
        df: DataFrame,
        days: TimeRanges | None = None,
        shards: Collection[int] | None = None,
        **notes: object,
    ) -> None:
        """Overwrite the given days and shards with ``df``, dropping any partition left empty.

        ``notes``, such as a feed's last applied offset, go into the metadata in the same atomic commit.
        """
        contents = self.metadata()["contents"] if self.exists() else {}
        replaced = {
            name
            for name in contents
            if touches(days, name) and is_in_shards(shards, name)
        }
        retained = {
            name: runs for name, runs in contents.items() if name not in replaced
        }
        self._write(df, self._pending(None), retained, **notes)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all stored rows that have the same key and day."""
        if not self.exists():
            self.replace(df)
            return
        df = materialize(df)
        days = self.days_of(df)
        unchanged_df = _filter_by_keys(self.read(days), df, self.key, "left_anti")
        self.replace(unchanged_df.unionByName(df), days)
