"""Input row builders. All users, addresses and paths in the tests are synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.support import at


def format_log_time(timestamp: datetime) -> str:
    """Format a timestamp as it appears in log lines, with millisecond precision."""
    return timestamp.strftime("%Y-%m-%d %H:%M:%S,%f")[:-3]


def message(line_id: int, line: str | None, log_type: str = "", **columns) -> dict:
    """Build an audit log or service log row."""
    defaults = {
        "site": "north",
        "source_host": "nn1",
        "received_at": at(),
        "log_type": log_type,
    }
    return {**defaults, "line_id": line_id, "line": line, **columns}


def audit(
    line_id: int,
    timestamp: datetime,
    cmd: str,
    src: str,
    dst="null",
    user="ana",
    allowed=True,
) -> dict:
    """Build a row containing an HDFS audit log line."""
    auth_fields = f"allowed={allowed}\tugi={user} (auth:SIMPLE)\tip=/10.0.0.7"
    command_fields = f"cmd={cmd}\tsrc={src}\tdst={dst}\tperm=null"
    line = f"{format_log_time(timestamp)} INFO FSNamesystem.audit: {auth_fields}\t{command_fields}"
    return message(line_id, line, received_at=timestamp)


def login(
    line_id: int, timestamp: datetime, outcome: str = "failed", user: str = "ana"
) -> dict:
    """Build a row containing an authorization log line."""
    line = f"{format_log_time(timestamp)} INFO Logger: Auth {outcome} for {user}@EXAMPLE.COM (auth:KERBEROS)"
    return message(line_id, line, "security", received_at=timestamp)


def policy(
    revision_id: int, policy_id: str, application: str, *conditions, **columns
) -> dict:
    """Build a policy revision row. Each condition is a ``(field, op, value)`` tuple."""
    return {
        "revision_id": revision_id,
        "policy_id": policy_id,
        "site": "north",
        "application": application,
        "modified_at": at(days=-1),
        "enabled": True,
        "conditions": list(conditions),
        **columns,
    }


def page(
    fetch_id: int, kind: str, body: str | None, job_id: str | None = "job_1"
) -> dict:
    """Build a row containing a fetched job manager page."""
    defaults = {"site": "north", "fetched_at": at(minutes=fetch_id)}
    return {
        **defaults,
        "fetch_id": fetch_id,
        "kind": kind,
        "job_id": job_id,
        "body": body,
    }


def make_probe(probe_id: int, kind: str, payload: str | None, **columns) -> dict:
    """Build a host probe row containing a polled payload."""
    defaults = {
        "site": "north",
        "cluster": "c1",
        "host": "nn1",
        "polled_at": at(probe_id),
    }
    return {
        **defaults,
        "probe_id": probe_id,
        "kind": kind,
        "payload": payload,
        **columns,
    }
