"""Running aggregates that scale to heavily skewed keys.

A plain window function would sort a whole key in one task. Instead, each slice of a key is reduced
to a partial aggregate, the partial aggregates are accumulated, and each slice is then scanned
independently, starting from a seed row that summarises all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.times import floor_to_multiple, micros
from wardlight.operators.timeline import Timeline
from wardlight.session import materialize

_RANGE_ID_COLUMN = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative ``combine`` (``F.sum``, ``F.min`` or ``F.max``) of ``value``, ignoring nulls.

    A ``backward`` aggregate covers the following rows instead of the preceding ones. An
    ``exclusive`` aggregate omits the current row.
    """

    combine: Callable[[Column], Column]
    value: Column
    backward: bool = False
    exclusive: bool = False

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates; null represents an empty range of rows."""
        if self.combine is F.sum:
            return F.coalesce(left + right, left, right)
        return (
            F.least(left, right) if self.combine is F.min else F.greatest(left, right)
        )


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add one column per running aggregate, using a parallel prefix scan.

    ``slices`` are nested partitionings of ``order_by``, from finest to coarsest. A task processes
    the rows of one finest slice, or the partial aggregates within a coarser slice. Without slices,
    it processes a whole key.
    """
    df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if not slices:
        return _scan_groups(df, keys, [], order_by, aggregates)

    columns = df.columns
    slice_cols = [f"_slice{len(slices) - depth}" for depth in range(len(slices))]
    df = df.withColumns(dict(zip(slice_cols, slices)))
    partials_df = df.groupBy(*keys, *slice_cols).agg(
        *(agg.combine(F.col(name)).alias(name) for name, agg in aggregates.items())
    )
    exclusive_aggs = {
        name: replace(agg, value=F.col(name), exclusive=True)
        for name, agg in aggregates.items()
    }
    seeds_df = prefix_scan(
        partials_df,
        keys,
        slice_cols[:1],
        [F.col(name) for name in slice_cols[1:]],
        exclusive_aggs,
    )
    seeded_df = df.withColumn("_is_seed", F.lit(False)).unionByName(
        seeds_df.withColumn("_is_seed", F.lit(True)), allowMissingColumns=True
    )
    # Put the numeric slice column first so that most sort comparisons never need to read the keys.
    scanned_df = _scan_groups(
        seeded_df, [slice_cols[0], *keys], [F.desc("_is_seed")], order_by, aggregates
    )
    return scanned_df.filter(~F.col("_is_seed")).select(columns)


def range_partitioned_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Run :func:`prefix_scan` over slices of roughly equal row count, regardless of skew.

    The slices are Spark range partitions, so rows with the same timestamp can be split by their
    tiebreakers. This costs an extra shuffle. Partition boundaries are sampled, and the partial
    aggregates and the scan must agree on them, so the rows are materialised with their partition ID.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE_ID_COLUMN, F.spark_partition_id()
    )
    return prefix_scan(
        materialize(partitioned_df),
        keys,
        order_by,
        [F.col(_RANGE_ID_COLUMN)],
        aggregates,
    ).drop(_RANGE_ID_COLUMN)


def _scan_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    leading_order: Sequence[Column],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window_expr(name: str, agg: RunningAggregate) -> Column:
        direction = F.desc if agg.backward else F.asc
        window = Window.partitionBy(*group_cols).orderBy(
            *leading_order, *map(direction, order_by)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, -1 if agg.exclusive else 0
        )
        return agg.combine(F.col(name)).over(frame)

    return df.withColumns(
        {name: build_window_expr(name, agg) for name, agg in aggregates.items()}
    )


def with_running_aggregates(
    df: DataFrame, timeline: Timeline, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, computed per key in timeline order."""
    if timeline.is_crowded(df):
        return range_partitioned_scan(df, timeline.keys, timeline.order, aggregates)
    slices = [floor_to_multiple(timeline.clock, micros(timeline.slice_for(df)))]
    return prefix_scan(df, timeline.keys, timeline.order, slices, aggregates)


def running_count(
    condition: Column | None = None, exclusive: bool = False
) -> RunningAggregate:
    """Return a running count of all rows, or of the rows that satisfy ``condition``."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return RunningAggregate(F.sum, increment.cast("long"), exclusive=exclusive)


def previous_row(timeline: Timeline, *columns: str) -> RunningAggregate:
    """Return a lag aggregate: a struct of the previous row's ``columns``, null on a key's first row."""
    value_cols = [name for name in columns if name not in timeline.order]
    return RunningAggregate(
        F.max, F.struct(*timeline.order, *value_cols), exclusive=True
    )
