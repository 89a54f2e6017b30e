"""A table of tagged time-series entities with range scans, partial updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.times import DAY, period_start
from wardlight.operators.changes import apply_changes
from wardlight.operators.filters import in_range, lookup_by_key
from wardlight.session import materialize
from wardlight.sources.spans import TimeRanges
from wardlight.sources.tables import SnapshotTable


class EntityStore:
    """Entities partitioned by UTC day. Changes rewrite only the affected partitions."""

    def __init__(self, table: SnapshotTable):
        self.table = table

    @classmethod
    def create(
        cls, df: DataFrame, path: str, key_cols: Sequence[str], time_col: str = "ts"
    ) -> Self:
        """Create a new table from ``df``."""
        table = SnapshotTable(df.sparkSession, path, key_cols, time_col)
        if table.exists():
            raise FileExistsError(f"{path} already holds a table")
        table.replace(df)
        return cls(table)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table."""
        return cls(SnapshotTable.open(spark, path))

    def read(self) -> DataFrame:
        """Read all entities."""
        return self.table.read()

    def scan(self, start: datetime, end: datetime) -> DataFrame:
        """Read the entities in ``[start, end)``, pruning day partitions outside that range."""
        pruned_df = self.table.read(TimeRanges.between(start, end))
        return pruned_df.filter(in_range(self.table.time, start, end))

    def apply(self, changes_df: DataFrame, **notes: object) -> None:
        """Apply inserts, partial updates and deletes, and record ``notes``, in one atomic commit."""
        keys_df = changes_df.select(self.table.key).distinct()
        before_df = materialize(lookup_by_key(self.read(), keys_df))
        after_df = materialize(apply_changes(before_df, changes_df, self.table.key))
        affected_days = self.table.days_of(before_df.unionByName(after_df))
        existing_df = self.table.read(affected_days)
        unchanged_df = existing_df.join(keys_df, self.table.key, "left_anti").select(
            existing_df.columns
        )
        self.table.replace(unchanged_df.unionByName(after_df), affected_days, **notes)

    def delete_where(self, condition: Column) -> int:
        """Atomically delete the entities matching ``condition`` and return the number deleted."""
        day = period_start(self.table.time, DAY).alias(self.table.time)
        daily_counts_df = materialize(
            self.read().filter(condition).groupBy(day).count()
        )
        (deleted_count,) = daily_counts_df.agg(F.zeroifnull(F.sum("count"))).first()
        if deleted_count:
            affected_days = self.table.days_of(daily_counts_df)
            remaining_df = self.table.read(affected_days).filter(
                ~condition.eqNullSafe(True)
            )
            self.table.replace(
                remaining_df, affected_days, last_deleted_rows=deleted_count
            )
        return deleted_count
