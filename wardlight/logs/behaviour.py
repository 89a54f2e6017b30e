"""Built-in sequence rules for user behaviour. Input events must already be deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import MINUTE
from wardlight.logs.hdfs_audit import parse_command_events
from wardlight.operators.sequences import match_sequence
from wardlight.operators.timeline import Timeline
from wardlight.operators.unions import union_with_source_name

USER_KEYS = ["site", "user_name"]
USER_TIMELINE = Timeline(USER_KEYS, "ts", ["line_id"])
SEQUENCE_TIME_LIMIT = 10 * MINUTE

_APPEND_SEQUENCE_COMMANDS = ("getfileinfo", "append", "getfileinfo")


def get_append_sequence_events(audit_lines: DataFrame) -> DataFrame:
    """Return the audit events that can be part of a getfileinfo, append, getfileinfo sequence."""
    candidates = parse_command_events(
        audit_lines, *_APPEND_SEQUENCE_COMMANDS[:2]
    ).filter(F.col("src").isNotNull())
    return candidates.select("line_id", *USER_KEYS, "src", "ts", "cmd")


def append_sequences(steps: DataFrame) -> DataFrame:
    """Find getfileinfo, append, getfileinfo sequences within the time limit; they may overlap."""
    file_timeline = Timeline([*USER_KEYS, "src"], "ts", ["line_id"])
    conditions = [F.col("cmd") == cmd for cmd in _APPEND_SEQUENCE_COMMANDS]
    append = F.col("later")[0]
    last_getfileinfo = F.col("later")[1]
    matches = match_sequence(steps, file_timeline, conditions, SEQUENCE_TIME_LIMIT)
    return matches.filter(F.col("later").isNotNull()).select(
        F.col("line_id").alias("first_id"),
        append["line_id"].alias("second_id"),
        last_getfileinfo["line_id"].alias("third_id"),
        *file_timeline.keys,
        F.col("ts").alias("start_ts"),
        last_getfileinfo["ts"].alias("end_ts"),
    )


def get_intrusion_sequence_events(
    logins: DataFrame, audit_lines: DataFrame
) -> DataFrame:
    """Union logins and successful deletions into one batch or streaming DataFrame."""
    columns = ["line_id", *USER_KEYS, "ts", "allowed"]
    deletions = parse_command_events(audit_lines, "delete").filter("allowed")
    return union_with_source_name(
        {"audit": deletions.select(*columns, "src"), "login": logins.select(columns)},
        "stream",
    )


def break_ins(steps: DataFrame) -> DataFrame:
    """Find each failed login followed by a successful one and a deletion within the time limit."""
    # "audit" sorts before "login", so a deletion with the same timestamp as a login precedes it.
    timeline = Timeline(USER_KEYS, "ts", ["stream", "line_id"])
    is_login = F.col("stream") == "login"
    allowed = F.col("allowed")
    conditions = [is_login & ~allowed, is_login & allowed, ~is_login]
    login = F.col("later")[0]
    deletion = F.col("later")[1]
    matches = match_sequence(
        steps, timeline, conditions, SEQUENCE_TIME_LIMIT, carry=["src"]
    )
    return matches.filter(F.col("later").isNotNull()).select(
        F.col("line_id").alias("refused_id"),
        login["line_id"].alias("login_id"),
        deletion["line_id"].alias("delete_id"),
        *USER_KEYS,
        F.col("ts").alias("start_ts"),
        deletion["ts"].alias("end_ts"),
        deletion["src"].alias("src"),
    )
