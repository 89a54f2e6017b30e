"""Parser for HBase access-control audit logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once
from wardlight.functions.markers import IN_ORDER, split_at_markers
from wardlight.functions.patterns import regexp_extract_or_null
from wardlight.functions.text import short_user_name, strip
from wardlight.functions.times import leading_log_time
from wardlight.sources.parsed import (
    ParseResult,
    first_failure_reason,
    is_blank,
    split_typed_rejects,
)

DEFAULT_NAMESPACE = "default"
STATUSES = ("allowed", "denied")

# Fields of an audit line, in order, each mapped to its trailing delimiter.
FIELD_DELIMITERS = {
    "_header": " for user ",
    "_explanation": "; remote address: ",
    "_address": "; request: ",
    "request": "; context: (",
}


def filter_hbase_lines(service_log: DataFrame) -> DataFrame:
    """Filter the service log to HBase lines."""
    return service_log.filter(F.col("log_type") == "hbase")


def _extract_context_value(key: str) -> Column:
    """Extract the last value for ``key`` from the context's comma-separated ``key=value`` pairs."""
    return strip(
        regexp_extract_or_null("_context", rf"(?s)\A(?:.*,)?\s*{key}\s*=([^,]*)")
    )


def _qualified_scope(scope: Column, family: Column) -> Column:
    """Return ``namespace:table:family`` if a column family is set, else the scope unchanged."""
    namespace = F.when(scope.contains(":"), "").otherwise(f"{DEFAULT_NAMESPACE}:")
    return F.when(
        family != "", F.concat(namespace, scope, F.lit(":"), family)
    ).otherwise(scope)


def parse_hbase_lines(
    lines: DataFrame, keep: Sequence[str] = ("line_id", "site"), once: bool = False
) -> ParseResult:
    """Parse HBase audit lines into access events with user, request, scope and status.

    If ``once`` is set, events and rejects are derived from a single materialised pass.
    """
    line = F.col("line")
    split_df = split_at_markers(lines, line, FIELD_DELIMITERS)
    header = F.col("_header")
    extracted_df = with_columns_evaluated_once(
        split_df,
        ts=leading_log_time(line),
        status=F.coalesce(
            *(F.when(header.endswith(f"Access {s}"), s) for s in STATUSES)
        ),
        _context=regexp_extract_or_null("_rest", r"(?s)\A(.*)\)"),
    )
    reject_reason = first_failure_reason(
        empty_line=F.isnull("ts") & is_blank(line),
        unreadable_time=F.isnull("ts"),
        unknown_layout=~F.col(IN_ORDER) | F.isnull("status") | F.isnull("_context"),
    )
    parsed_df = with_columns_evaluated_once(
        extracted_df,
        **{
            key: _extract_context_value(key)
            for key in ("user", "action", "scope", "family")
        },
    )
    output_cols = [
        *keep,
        "ts",
        short_user_name(F.col("user")).alias("user_name"),
        F.regexp_replace("_address", r"\A/", "").alias("host"),
        "request",
        "action",
        _qualified_scope(F.col("scope"), F.col("family")).alias("scope"),
        "status",
    ]
    return split_typed_rejects(
        parsed_df, reject_reason, lines.columns, output_cols, once
    )
