"""Jobs that monitor user activity volumes and event sequences."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.paths import ancestors, normalize_path
from wardlight.functions.times import DAY, MINUTE, SECOND
from wardlight.logs import behaviour
from wardlight.logs.behaviour import USER_TIMELINE, SEQUENCE_TIME_LIMIT, USER_KEYS
from wardlight.logs.hdfs_audit import (
    audit_events,
    parse_command_events,
    parse_audit_lines,
)
from wardlight.logs.security import parse_security_lines, filter_security_lines
from wardlight.operators.balance import plan_routing
from wardlight.operators.filters import in_range
from wardlight.operators.lateness import GracePeriodWindows
from wardlight.operators.running import running_count
from wardlight.operators.timeline import Timeline
from wardlight.operators.windows import row_count
from wardlight.session import materialize, meanwhile
from wardlight.sources.inputs import read_table
from wardlight.sources.tables import RETRACTION_COLUMN, SnapshotTable
from wardlight.streaming import windows
from wardlight.streaming.runner import StreamRun
from wardlight.streaming.views import WindowedView, maintain_views


def _read_audit_stream(run: StreamRun) -> DataFrame:
    return parse_audit_lines(run.read("hdfs_audit_log")).rows


def _read_login_stream(run: StreamRun, path: str | None = None) -> DataFrame:
    return parse_security_lines(
        filter_security_lines(run.read("service_log", path))
    ).rows


def count_user_messages(run: StreamRun) -> DataFrame:
    """Maintain a metrics table of audit event counts per user and minute."""
    view = windows.build_tumbling_view(
        USER_TIMELINE, MINUTE, messages=F.count("*")
    ).then(
        lambda counts_df: counts_df.withColumnRenamed("period_start", "minute_start")
    )
    events = _read_audit_stream(run).select("line_id", *USER_KEYS, "ts")
    counts_table = run.result(
        "message_counts", [*USER_KEYS, "minute_start"], "minute_start"
    )
    return maintain_views(
        run, events, run.journal("events", ["line_id"]), (view, counts_table)
    )


def flag_flooding_senders(
    run: StreamRun, limit: int = 20, window: timedelta = MINUTE
) -> DataFrame:
    """Flag audit topic messages whose sender reaches ``limit`` in a sliding arrival-time window."""
    sender_timeline = Timeline(["site", "msg_key"], "received_at", ["line_id"])
    view = windows.sliding_time(sender_timeline, window, messages=row_count()).then(
        lambda counts_df: counts_df.filter(F.col("messages") >= limit)
    )
    messages = (
        run.read("hdfs_audit_log").filter(F.col("msg_key").isNotNull()).drop("line")
    )
    journal = run.journal("messages", ["line_id"], "received_at")
    floods_table = run.result("floods", ["line_id"], "received_at")
    return maintain_views(run, messages, journal, (view, floods_table))


def flag_repeated_deletes(
    run: StreamRun, limit: int = 3, window: timedelta = DAY
) -> DataFrame:
    """Flag each delete event whose user has at least ``limit`` deletes in the sliding window."""
    view = windows.sliding_time(USER_TIMELINE, window, deletes=row_count()).then(
        lambda counts_df: counts_df.filter(F.col("deletes") >= limit)
    )
    deletes = parse_command_events(run.read("hdfs_audit_log"), "delete").select(
        "line_id", *USER_KEYS, "ts"
    )
    alerts_table = run.result("alerts", ["line_id"])
    return maintain_views(
        run, deletes, run.journal("deletes", ["line_id"]), (view, alerts_table)
    )


def count_denied_logins(
    run: StreamRun, limit: int = 3, period: timedelta = 10 * MINUTE
) -> DataFrame:
    """Report the tumbling windows in which a client host was denied at least ``limit`` times."""
    view = windows.build_tumbling_view(
        Timeline(["site", "host"]),
        period,
        event_count=F.count("*"),
        refused=F.count_if(~F.col("allowed")),
        first_ts=F.min("ts"),
        last_ts=F.max("ts"),
    ).then(lambda counts_df: counts_df.filter(F.col("refused") >= limit))
    events = _read_audit_stream(run).select("line_id", "site", "host", "ts", "allowed")
    denials_table = run.result(
        "refusals", ["site", "host", "period_start"], "period_start"
    )
    return maintain_views(
        run, events, run.journal("events", ["line_id"]), (view, denials_table)
    )


def count_cumulative_logins(run: StreamRun) -> DataFrame:
    """Maintain each user's running totals of login attempts and denials as of every event."""
    denied_count = running_count(~F.col("allowed"))
    view = windows.cumulative(
        USER_TIMELINE, attempts=running_count(), refused=denied_count
    )
    logins = _read_login_stream(run).drop("received_at")
    totals_table = run.result("login_totals", ["line_id"])
    return maintain_views(
        run, logins, run.journal("logins", ["line_id"]), (view, totals_table)
    )


def find_append_sequences(run: StreamRun) -> DataFrame:
    """Detect sequences in which one user inspects a file, appends to it and inspects it again."""
    view = WindowedView(
        behaviour.append_sequences, [*USER_KEYS, "src"], after=SEQUENCE_TIME_LIMIT
    )
    matches_table = run.result("append_sequences", ["first_id"], "start_ts")
    events = behaviour.get_append_sequence_events(run.read("hdfs_audit_log"))
    return maintain_views(
        run, events, run.journal("steps", ["line_id"]), (view, matches_table)
    )


def find_break_ins(run: StreamRun, service_log: str) -> DataFrame:
    """Detect a denied login, a successful login and a delete by one user, across two streams."""
    events = behaviour.get_intrusion_sequence_events(
        _read_login_stream(run, service_log), run.read("hdfs_audit_log")
    )
    view = WindowedView(behaviour.break_ins, USER_KEYS, after=SEQUENCE_TIME_LIMIT)
    matches_table = run.result("break_ins", ["refused_id"], "start_ts")
    return maintain_views(
        run, events, run.journal("steps", ["stream", "line_id"]), (view, matches_table)
    )


def count_with_late_events(run: StreamRun, grace: timedelta = 5 * SECOND) -> DataFrame:
    """Close each user's one-minute windows after a grace period and count the late events."""
    grace_windows = GracePeriodWindows(
        Timeline(USER_KEYS, "received_at", ["line_id"]), MINUTE, grace
    )
    journal = run.journal("events", ["line_id"], "received_at")
    arrivals_table = run.stage("arrivals", ["line_id"], "received_at")
    counts_table = run.result("minutes", [*USER_KEYS, "period_start"], "period_start")
    view = windows.cumulative(
        grace_windows.arrival, latest_ts=grace_windows.latest_time()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.append_new(batch_df, batch_id)
        view.refresh(journal, arrivals_table, batch_id)
        sign = F.when(F.col(RETRACTION_COLUMN), -1).otherwise(1)
        counts_table.merge(
            grace_windows.tallies(arrivals_table.changes(batch_id), sign),
            grace_windows.add_up,
            batch_id,
        )

    run.each_batch(
        _read_audit_stream(run).select("line_id", *USER_KEYS, "received_at", "ts"),
        process_batch,
    )
    counts_df = grace_windows.with_closed_flag(counts_table.read())
    return counts_df.withColumnRenamed("period_start", "minute_start")


def count_expanded_paths(
    run: StreamRun,
    one_to_one: Callable[[Column], Column] = normalize_path,
    one_to_many: Callable[[Column], Column] = ancestors,
) -> DataFrame:
    """Roll up audit event counts to every ancestor directory of their path.

    Both steps are pluggable: ``one_to_one`` transforms an absolute path, and ``one_to_many`` expands
    the result into an array of grouping keys. Each runs once per distinct path in a batch.
    """
    journal = run.journal("events", ["line_id"])
    totals_table = run.keyed_result("folder_activity", ["site", "folder"])

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("event_count", "refused"))
        return counts_df.groupBy("site", "folder").agg(*sums)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.append_new(batch_df, batch_id)
        exploded_df = (
            journal.changes(batch_id)
            .groupBy("site", "src")
            .agg(
                F.count("*").alias("event_count"),
                F.count_if(~F.col("allowed")).alias("refused"),
            )
            .withColumn("src", one_to_one(F.col("src")))
            .withColumn("folder", F.explode(one_to_many(F.col("src"))))
        )
        totals_table.merge(exploded_df, sum_counts, batch_id)

    absolute_path_events = _read_audit_stream(run).filter(F.col("src").startswith("/"))
    run.each_batch(
        absolute_path_events.select("line_id", "site", "ts", "src", "allowed"),
        process_batch,
    )
    return totals_table.read()


def balance_users(
    spark: SparkSession,
    source: str,
    output: str,
    start: datetime,
    end: datetime,
    buckets: int = 8,
) -> DataFrame:
    """Assign users to buckets by event volume in a period and write all events partitioned by bucket."""
    lines = read_table(spark, source, "hdfs_audit_log")
    period_event_count = F.count_if(in_range("ts", start, end)).alias("weight")
    weights = materialize(
        audit_events(lines, "user_name", "ts")
        .groupBy("user_name")
        .agg(period_event_count)
    )
    routing_plan = plan_routing(weights, "user_name", buckets)

    routing_table = SnapshotTable(spark, f"{output}/routing", ["user_name"])
    events_table = SnapshotTable(
        spark, f"{output}/events", ["line_id"], split_by=["bucket"]
    )
    with meanwhile(spark, lambda: routing_table.replace(routing_plan.assign(weights))):
        events_table.replace(routing_plan.assign(audit_events(lines)))
    return routing_table.read()
