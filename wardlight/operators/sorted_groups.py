"""Vectorised Arrow processing of sorted groups, for logic that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def _assign_group_ids(table: pa.Table, group_cols: Sequence[str]) -> np.ndarray:
    is_boundary = np.zeros(len(table), bool)
    for name in group_cols:
        is_boundary[1:] |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    return np.cumsum(is_boundary)


def map_sorted_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to sorted Arrow tables of complete groups and their ascending per-row group IDs.

    Spark handles partitioning and sorting. Small groups are batched into one call, which avoids
    Python loops over groups or rows. The group columns must be non-nested and contain no nulls.
    """

    def process_groups(chunks: list[pa.Table]) -> list[pa.RecordBatch]:
        table = pa.concat_tables(chunks)
        return func(table, _assign_group_ids(table, group_cols)).to_batches()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for table in (pa.table(batch) for batch in batches if len(batch)):
            if last_group_start := int(_assign_group_ids(table, group_cols).argmax()):
                yield from process_groups([*buffer, table[:last_group_start]])
                buffer = []
            buffer.append(table[last_group_start:])
        if buffer:
            yield from process_groups(buffer)

    return (
        df.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *order_by)
        .mapInArrow(process_partition, schema)
    )
