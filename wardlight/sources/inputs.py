"""Batch and streaming readers that load input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.sources import messages
from wardlight.sources.folders import Folder, escape_glob
from wardlight.sources.schemas import SCHEMAS


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the declared schema of ``table``."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return spark.read.schema(schema).parquet(path).select(schema.names)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir``."""
    return read_table(spark, get_table_path(data_dir, table), table)


def decode_records(records_df: DataFrame, table: str) -> DataFrame:
    """Decode keyed Kafka records into rows of ``table``.

    The two log tables arrive as raw lines, with the topic name used as ``log_type``. Other tables
    arrive as JSON, and a malformed message fails the stream instead of being silently dropped.
    """
    if table in ("hdfs_audit_log", "service_log"):
        extra_cols = {
            "log_type": F.col("topic"),
            "msg_key": F.col("key").cast("string"),
        }
        records_df = messages.to_log_lines(records_df).withColumns(extra_cols)
    elif table != "topic_records":
        return messages.decode_messages(records_df, SCHEMAS[table], strict=True)
    return records_df.select(StructType.fromDDL(SCHEMAS[table]).names)


def read_stream(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of ``table`` from Parquet files or from ``kafka://servers/topic``."""
    if location.startswith(messages.KAFKA_SCHEME):
        return decode_records(messages.read_topic(spark, location), table)
    schema = StructType.fromDDL(SCHEMAS[table])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, location).is_file():
        # The file source only accepts directories and globs, so express the file path as a glob.
        location = f"{escape_glob(location[:-1])}{{{escape_glob(location[-1])}}}"
    return reader.parquet(location).select(schema.names)


def stream_records(
    spark: SparkSession,
    records: Sequence[tuple],
    schema: str,
    rows_per_batch: int,
    loop: bool = False,
) -> DataFrame:
    """Stream a small in-memory list of records, once or in a loop, for testing a rule."""
    indexed_df = spark.createDataFrame(
        list(enumerate(records)), f"value long, row struct<{schema}>"
    )
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
    )
    record_index = F.col("value") % len(records) if loop else F.col("value")
    return (
        rate_df.select(record_index.alias("value"))
        .join(indexed_df, "value")
        .select("row.*")
    )
