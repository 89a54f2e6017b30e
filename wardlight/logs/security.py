"""Parsing and routing for authorisation and login logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once
from wardlight.functions.patterns import regexp_extract_or_null, full_match
from wardlight.functions.text import short_user_name, words
from wardlight.functions.times import leading_log_time
from wardlight.sources.parsed import (
    ParseResult,
    first_failure_reason,
    is_blank,
    split_typed_rejects,
)

FAILED_LOGIN_TOPIC = "failed_auth"
SECURITY_TOPIC = "security"


def filter_security_lines(service_log: DataFrame) -> DataFrame:
    """Filter the service log to authorisation lines."""
    return service_log.filter(F.col("log_type") == "security")


def parse_security_lines(
    lines: DataFrame,
    keep: Sequence[str] = ("line_id", "site", "received_at"),
    once: bool = False,
) -> ParseResult:
    """Parse successful and failed authorisation lines into events.

    Lines have the form ``TIME LEVEL LOGGER: Authorization successful for PRINCIPAL ...``.
    If ``once`` is set, events and rejects are derived from a single materialised pass.
    """
    line, tokens = F.col("line"), F.col("_message")
    message = F.regexp_extract(line, r"(?s)\A.*:\s(.*)", 1)
    tokenized_df = with_columns_evaluated_once(
        lines, ts=leading_log_time(line), _message=words(message)
    )
    reject_reason = first_failure_reason(
        empty_line=is_blank(line),
        unreadable_time=F.col("ts").isNull(),
        short_message=F.size(tokens) < 4,
    )
    output_cols = [
        *keep,
        "ts",
        short_user_name(F.get(tokens, 3)).alias("user_name"),
        full_match(F.get(tokens, 1), "successful", ignore_case=True).alias("allowed"),
    ]
    return split_typed_rejects(
        tokenized_df, reject_reason, lines.columns, output_cols, once
    )


def route_security_lines(lines: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``msg_key`` that a log shipper assigns, without parsing the line.

    Failed logins go to a dedicated topic, keyed by address. Successful ones are keyed by user name.
    """
    outcome, subject = (F.get(words("line"), index) for index in (5, 7))
    is_failed = outcome == "failed"
    key = F.when(is_failed, F.substring_index(subject, ":", 1)).when(
        outcome == "successful", F.substring_index(subject, "@", 1)
    )
    topic = F.when(is_failed, FAILED_LOGIN_TOPIC).otherwise(SECURITY_TOPIC)
    return lines.filter(F.col("line").isNotNull()).withColumns(
        {"topic": topic, "msg_key": key}
    )


def extract_routing_key(line: Column, *patterns: str) -> Column:
    """Extract a routing key from any log line: group 1 of the first matching pattern, else null."""
    return F.coalesce(*(regexp_extract_or_null(line, pattern) for pattern in patterns))
