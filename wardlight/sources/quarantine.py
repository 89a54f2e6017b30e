"""Quarantine tables that store rejected records and their reasons alongside a job's output."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from wardlight.session import meanwhile
from wardlight.sources.tables import AppendTable


def quarantining(
    rejects_df: DataFrame, path: str, batch_id: int | None = None
) -> AbstractContextManager[None]:
    """Append rejects to a quarantine table in the background while the ``with`` block runs.

    Rows already in the table are skipped. The table is partitioned by the day of the first
    timestamp column, if there is one.
    """
    time_col = next(
        (name for name, dtype in rejects_df.dtypes if dtype == "timestamp"), None
    )
    table = AppendTable(rejects_df.sparkSession, path, rejects_df.columns, time_col)
    return meanwhile(
        rejects_df.sparkSession, lambda: table.append_new(rejects_df, batch_id)
    )
