"""Unions of batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_source_name(
    sources: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames by name, recording each row's source in ``source_col``; missing columns are null."""
    labelled_dfs = (
        df.select(F.lit(source_name).alias(source_col), "*")
        for source_name, df in sources.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
