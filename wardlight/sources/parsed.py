"""Helpers for splitting parsed input into valid typed rows and rejected rows with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.session import materialize

REASON_COLUMN = "reason"


class ParseResult(NamedTuple):
    """Valid typed ``rows`` and raw ``rejects`` with a ``reason``. No input is silently dropped."""

    rows: DataFrame
    rejects: DataFrame


def first_failure_reason(**failures: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in failures.items())
    )


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def split_rejects(
    df: DataFrame, reason: Column, raw_columns: Sequence[str]
) -> ParseResult:
    """Split ``df`` into valid rows (null ``reason``) and rejects (raw columns plus the reason)."""
    rejects_df = df.filter(reason.isNotNull()).select(
        *raw_columns, reason.alias(REASON_COLUMN)
    )
    return ParseResult(df.filter(reason.isNull()), rejects_df)


def split_typed_rejects(
    df: DataFrame,
    reason: Column,
    raw_columns: Sequence[str],
    typed_columns: Sequence[Column | str],
    single_pass: bool = False,
) -> ParseResult:
    """Like :func:`split_rejects`, but project the valid rows to ``typed_columns``.

    By default, each output reads and parses the input independently. Callers that need both outputs
    of a batch can set ``single_pass`` to parse it once and materialize it eagerly. Raw columns are
    then stored only for rejects, and ``typed_columns`` must not raise an error on a rejected row.
    """
    if not single_pass:
        valid_df, rejects_df = split_rejects(df, reason, raw_columns)
        return ParseResult(valid_df.select(*typed_columns), rejects_df)
    raw_struct = F.when(F.isnotnull("_reason"), F.struct(*raw_columns)).alias("_raw")
    parsed_df = materialize(
        df.withColumn("_reason", reason).select(*typed_columns, "_reason", raw_struct)
    )
    valid_df, rejects_df = split_rejects(parsed_df, F.col("_reason"), ["_raw.*"])
    return ParseResult(valid_df.drop("_reason", "_raw"), rejects_df)
