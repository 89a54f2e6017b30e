"""Running numpy and Arrow code inside tasks, on blocks of rows of a bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20


def temp_column_name() -> str:
    """A column name that no input has."""
    return f"helper_{uuid.uuid4().int}"


def add_columns(
    rows: DataFrame,
    column: Column | str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns that ``compute`` makes of each block of a text or binary column.

    Nulls reach ``compute`` as empty values. A new column replaces any of the same name. The other
    columns never leave the JVM.
    """
    layout = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for block in _blocks([values]):
                yield _batch(compute(*block), layout).to_struct_array()

    # Behind a generator, the function is not run again for each filter on its results.
    record = temp_column_name()
    computed = rows.select("*", F.explode_outer(F.array(apply(column))).alias(record))
    return computed.drop(*layout.names).select("*", f"{record}.*").drop(record)


def map_blocks(
    rows: DataFrame, compute: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Turn each block into any number of rows. The first column is the text; null is empty."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.columns):
                yield _batch(compute(*block), layout)

    return rows.mapInArrow(apply, schema)


def map_rows(
    rows: DataFrame, convert: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator, for steps that read or write files."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            step = max(1, len(batch) * BLOCK_BYTES // max(1, batch.nbytes))
            for start in range(0, len(batch), step):
                yield from zip(
                    *(values.to_pylist() for values in batch.slice(start, step).columns)
                )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for row in convert(unpack(batches)):
            waiting.append(row)
            size += sum(
                len(value) if isinstance(value, str | bytes) else 8 for value in row
            )
            if size >= BLOCK_BYTES:
                yield _batch(list(zip(*waiting)), layout)
                waiting, size = [], 0
        if waiting:
            yield _batch(list(zip(*waiting)), layout)

    return rows.mapInArrow(apply, schema)


def _blocks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Slices that hold at most ``BLOCK_BYTES`` of the first column, plus one value."""
    texts = columns[0].fill_null(pa.scalar("", columns[0].type))
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield [values[start:end] for values in (texts, *columns[1:])]


def _batch(columns: Sequence, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)
