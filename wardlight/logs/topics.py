"""Supported log formats for topic messages and their mappings to common event fields."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from wardlight.logs.hbase_audit import parse_hbase_lines
from wardlight.logs.hdfs_audit import parse_audit_lines
from wardlight.logs.json_events import QUERY_LOG_SCHEMA, parse_json_lines
from wardlight.logs.security import parse_security_lines
from wardlight.sources.parsed import ParseResult


class LogFormat(NamedTuple):
    """A parser accepting lines, ``keep`` and ``once``, plus SQL expressions for common fields."""

    parse: Callable[..., ParseResult]
    action: str = "string(NULL)"
    resource: str = "string(NULL)"
    ts_ms: str = "unix_millis(ts)"


LOG_FORMATS = {
    "hdfs": LogFormat(parse_audit_lines, "cmd", "src"),
    "security": LogFormat(parse_security_lines),
    "hbase": LogFormat(parse_hbase_lines, "request", "scope"),
    "cql": LogFormat(
        partial(parse_json_lines, schema=QUERY_LOG_SCHEMA), "query_type", "cf", "ts_ms"
    ),
}
