"""Parallel JDBC reads and writes for entities stored in a relational database."""

from __future__ import annotations

import re
import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from wardlight.functions.numbers import finite, is_finite
from wardlight.functions.times import EPOCH, MICROSECOND

URL_SETTING = "spark.wardlight.jdbc.url"
CONNECTIONS_SETTING = "spark.wardlight.jdbc.connections"

_ROWS_PER_INSERT = 10_000


def _encode_column(column: StructField) -> list[Column]:
    value = F.col(column.name)
    if isinstance(column.dataType, TimestampType):
        return [F.unix_micros(value).alias(column.name)]
    if isinstance(column.dataType, DoubleType):
        non_finite_code = (
            F.when(F.isnan(value), 0)
            .when(~is_finite(value), F.signum(value))
            .cast("short")
        )
        return [
            finite(value).alias(column.name),
            non_finite_code.alias(f"{column.name}_special"),
        ]
    return [value]


def _decode_column(column: StructField) -> Column:
    value = F.col(column.name)
    if isinstance(column.dataType, TimestampType):
        value = F.timestamp_micros(value)
    elif isinstance(column.dataType, DoubleType):
        value = F.coalesce(value, F.col(f"{column.name}_special") * float("inf"))
    return value.cast(column.dataType).alias(column.name)


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table that round-trips values losslessly on any database.

    Timestamps are stored as epoch microseconds to avoid time zone conversion. Many databases reject
    NaN, +inf and -inf, so these are encoded as 0, 1 and -1 in a ``<name>_special`` column. The
    ``copy_id`` column distinguishes identical input rows from duplicates caused by task retries.
    """

    url: str
    name: str
    schema: StructType
    time: str = "ts"
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, append: bool = False) -> None:
        """Write ``df`` to a new table or append to an existing one, in one transaction per task."""
        encoded_df = df.select(
            *(encoded for column in self.schema for encoded in _encode_column(column))
        )
        duplicate_index = F.row_number().over(
            Window.partitionBy(encoded_df.columns).orderBy(self.time)
        )
        repartitioned_df = encoded_df.repartition(self.connections, *encoded_df.columns)
        output_df = repartitioned_df.withColumn(
            "copy_id", duplicate_index.cast("long") + secrets.randbits(62)
        )
        writer = output_df.write.options(
            batchsize=_ROWS_PER_INSERT, numPartitions=self.connections
        )
        writer.jdbc(
            self.url, self.name, "append" if append else "error", dict(self.properties)
        )

    def read(self, spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in ``[start, end)``, partitioned into one time range per connection.

        The time range and any further filters on integer columns are pushed down to the database.
        Rows written twice by a task that was retried after committing are deduplicated.
        """
        lower, upper = ((time - EPOCH) // MICROSECOND for time in (start, end))
        partition_args = (self.time, lower, upper, self.connections)
        encoded_df = spark.read.jdbc(
            self.url, self.name, *partition_args, properties=dict(self.properties)
        )
        filtered_df = encoded_df.filter(
            (F.col(self.time) >= lower) & (F.col(self.time) < upper)
        )
        return filtered_df.distinct().select(*map(_decode_column, self.schema))


def get_database_url(spark: SparkSession) -> str:
    """Return the session's configured JDBC URL, falling back to an embedded Derby database.

    The embedded database runs in a single process, so it only works for local sessions.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url is None and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return url or "jdbc:derby:memory:wardlight;create=true"
