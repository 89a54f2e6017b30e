"""Summaries of data ingested from log files and exports, used for completeness checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.patterns import regexp_extract_or_null
from wardlight.logs.hdfs_audit import parse_audit_lines

EXPORT_SCHEMA = "cmd string, src string, allowed boolean"


def count_commands_per_folder(lines: DataFrame) -> DataFrame:
    """Count audit events per ``folder_time`` and command."""
    events = parse_audit_lines(lines, keep=["folder_time"]).rows
    return events.groupBy("folder_time", "cmd").agg(F.count("*").alias("event_count"))


def summarize_volume_per_log_day(lines: DataFrame) -> DataFrame:
    """Count lines and characters per ``log_type=../log_day=..`` partition in the file path."""

    def extract_partition_value(name: str) -> Column:
        return regexp_extract_or_null("path", rf"\A.*/{name}=([^/]*)/")

    file_counts = lines.groupBy("path").agg(
        F.count("*").alias("line_count"), F.sum(F.length("line")).alias("char_count")
    )
    return file_counts.groupBy(
        extract_partition_value("log_type").alias("log_type"),
        extract_partition_value("log_day").try_cast("date").alias("log_day"),
    ).agg(
        F.sum("line_count").alias("line_count"), F.sum("char_count").alias("char_count")
    )


def summarize_records_per_user_day(records: DataFrame) -> DataFrame:
    """Count an export's records, denied requests and ``src`` characters per user and day."""
    return records.groupBy("user_name", "log_day").agg(
        F.count("*").alias("record_count"),
        F.count_if(~F.col("allowed")).alias("refused"),
        F.sum(F.zeroifnull(F.length("src"))).alias("src_chars"),
    )
