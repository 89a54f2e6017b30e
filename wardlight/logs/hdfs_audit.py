"""Parser for HDFS audit logs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once
from wardlight.functions.markers import IN_ORDER, split_at_markers
from wardlight.functions.patterns import full_match
from wardlight.functions.text import short_user_name, strip
from wardlight.functions.times import leading_log_time
from wardlight.sources.parsed import (
    ParseResult,
    first_failure_reason,
    is_blank,
    split_typed_rejects,
)

# Fields of an audit line, in order, each mapped to its trailing delimiter.
FIELD_DELIMITERS = {
    "_header": "allowed=",
    "_allowed": "ugi=",
    "_principal": "ip=/",
    "_address": "cmd=",
    "_cmd": "src=",
    "_src": "dst=",
    "_dst": "perm=",
}

EVENT_COLUMNS = [
    "line_id",
    "site",
    "ts",
    "user_name",
    "host",
    "cmd",
    "src",
    "dst",
    "allowed",
]


def parse_audit_lines(
    lines: DataFrame,
    keep: Sequence[Column | str] = ("line_id", "site", "received_at"),
    once: bool = False,
) -> ParseResult:
    """Parse lines that start with a valid timestamp and contain all delimiters in order.

    Each value is the text between two consecutive delimiters, so paths may contain spaces.
    If ``once`` is set, events and rejects are derived from a single materialised pass.
    """
    line = F.col("line")
    split_df = split_at_markers(
        with_columns_evaluated_once(lines, ts=leading_log_time(line)),
        line,
        FIELD_DELIMITERS,
    )
    reject_reason = first_failure_reason(
        empty_line=F.isnull("ts") & is_blank(line),
        unreadable_time=F.isnull("ts"),
        missing_or_misplaced_field=~F.col(IN_ORDER),
    )
    output_cols = [
        *keep,
        "ts",
        short_user_name(F.col("_principal")).alias("user_name"),
        strip("_address").alias("host"),
        strip("_cmd").alias("cmd"),
        F.nullif(strip("_src"), F.lit("null")).alias("src"),
        F.nullif(strip("_dst"), F.lit("null")).alias("dst"),
        full_match(F.col("_allowed"), r"\s*true\s*", ignore_case=True).alias("allowed"),
    ]
    return split_typed_rejects(
        split_df, reject_reason, lines.columns, output_cols, once
    )


def audit_events(lines: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated audit events with ``line_id`` and ``columns`` (all by default)."""
    events_df = parse_audit_lines(lines).rows
    return (events_df.select("line_id", *columns) if columns else events_df).distinct()


def line_contains_any(*substrings: str) -> Column:
    """Check whether ``line`` contains any substring. With none given, any non-null line matches."""
    return reduce(
        or_, (F.col("line").contains(substring) for substring in substrings or [""])
    )


def parse_events_containing(lines: DataFrame, *substrings: str) -> DataFrame:
    """Parse the lines that contain any of the substrings, or all lines if none are given.

    A substring search is much cheaper than parsing, so lines are filtered first. Parsing is skipped
    if the input already has the event columns.
    """
    matched_df = lines.filter(line_contains_any(*substrings))
    return (
        matched_df
        if set(EVENT_COLUMNS) <= set(lines.columns)
        else parse_audit_lines(matched_df).rows
    )


def parse_command_events(lines: DataFrame, *commands: str) -> DataFrame:
    """Parse events for the given commands from batch or streaming input, without deduplicating."""
    return parse_events_containing(lines, *commands).filter(
        F.col("cmd").isin(*commands)
    )
