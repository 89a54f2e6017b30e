"""Filters over tagged entities. Conditions are plain columns, which allows predicate pushdown."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_range(
    time_col: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in ``[start, end)``; None leaves that side unbounded."""
    time_col = F.col(time_col) if isinstance(time_col, str) else time_col
    after_start = F.lit(True) if start is None else time_col >= F.lit(start)
    return after_start if end is None else after_start & (time_col < F.lit(end))


def matches_or_null(field: str, condition: Column) -> Column:
    """Check whether a sparse field is null or satisfies ``condition``."""
    return F.col(field).isNull() | condition


def label_matching_rows(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return one labelled row per input row and matching condition, in a single pass."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    matched_df = df.filter(reduce(or_, conditions.values(), F.lit(False)))
    return matched_df.select(F.explode(labels).alias(label_col), "*").filter(
        F.col(label_col).isNotNull()
    )


def lookup_by_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to ``keys_df``, returning each matching row once. ``keys_df`` may be as large as ``df``."""
    return df.join(keys_df.distinct(), keys_df.columns, "left_semi")
