"""Helpers that bind an expensive expression so Spark evaluates it only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Predicate pushdown inlines a regular column's expression into every filter that uses it, which
    would parse a document once per predicate. A generator acts as an optimization barrier.
    """
    struct_col = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as a column expression that evaluates ``value`` only once."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
