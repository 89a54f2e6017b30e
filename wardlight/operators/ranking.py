"""Sorting, top-k and pagination. Ties are broken by a key, so results are deterministic."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.session import materialize


def top_n(
    df: DataFrame, order_by: Sequence[Column], keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` and then ``keys``, ranked from 1 in ``place``.

    Each task keeps only its local top rows, so the unpartitioned window sees at most ``n`` rows.
    """
    top_df = df.orderBy(*order_by, *keys).limit(n)
    return top_df.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by, *keys))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1 in ``place``.

    Spark also applies the limit before the shuffle, so a large group shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order_by``, using partial aggregation."""
    first_row = F.min_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select("_row.*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by``, using partial aggregation."""
    last_row = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_row")).select("_row.*")


class PageCursor(NamedTuple):
    """Keyset pagination cursor: the epoch microseconds and unique key of a page's last row."""

    micros: int
    key: object


def get_next_page(
    df: DataFrame,
    cursor: PageCursor | None,
    page_size: int,
    key: str,
    time_col: str = "ts",
) -> DataFrame:
    """Return the next ``page_size`` rows strictly after the cursor, newest first."""
    if cursor is not None:
        cursor_time = F.timestamp_micros(F.lit(cursor.micros))
        after_cursor = (F.col(time_col) < cursor_time) | (F.col(key) > cursor.key)
        df = df.filter((F.col(time_col) <= cursor_time) & after_cursor)
    return top_n(df, [F.desc(time_col)], [key], page_size)


def pages(
    df: DataFrame, page_size: int, key: str, time_col: str = "ts"
) -> Iterator[DataFrame]:
    """Yield pages numbered from 1 in ``page_no``, each fetched using only the previous cursor."""
    cursor, page_no = None, 1
    while True:
        page_df = materialize(get_next_page(df, cursor, page_size, key, time_col))
        yield page_df.withColumn("page_no", F.lit(page_no))
        last_row = (
            page_df.filter(F.col("place") == page_size)
            .select(F.unix_micros(time_col), key)
            .first()
        )
        if last_row is None:
            return
        cursor = PageCursor(*last_row)
        page_no = page_no + 1
