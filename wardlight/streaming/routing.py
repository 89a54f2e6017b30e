"""Fan out a stream to multiple outputs in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame

from wardlight.operators.unions import union_with_source_name
from wardlight.session import meanwhile
from wardlight.streaming.runner import StreamRun

# Called with a micro-batch and its ID. A batch is redelivered after a failure.
Sink = Callable[[DataFrame, int], None]


def log_batch_size(batch: DataFrame, batch_id: int) -> None:
    """Log the row count of a micro-batch. Can be used as a sink."""
    logging.getLogger(__name__).info("batch %d had %d rows", batch_id, batch.count())


def fan_out(
    runner: StreamRun,
    stream_df: DataFrame,
    branches: Mapping[str, Column | str],
    time_col: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Append the rows matching each branch's condition to its table, and pass all rows to ``sink``.

    The input is read once regardless of the number of branches. Returns the union of the tables,
    labeled with a ``branch`` column.
    """
    tables = {name: runner.facts(name, (), time_col) for name in branches}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            writes = [
                partial(tables[name].append, batch.filter(condition), batch_id)
                for name, condition in branches.items()
            ]
            with meanwhile(runner.spark, *writes):
                if sink is not None:
                    sink(batch, batch_id)
        finally:
            batch.unpersist()

    runner.each_batch(stream_df, process_batch)
    return union_with_source_name(
        {name: table.read() for name, table in tables.items()}, "branch"
    )
