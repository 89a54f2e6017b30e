"""Jobs that train user profiles and detect anomalous activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.times import MINUTE
from wardlight.logs.hdfs_audit import parse_audit_lines
from wardlight.operators.filters import in_range
from wardlight.profiles import activity
from wardlight.profiles.activity import COMMANDS, USER_KEY, VECTOR_SCHEMA
from wardlight.profiles.models import (
    ALGORITHMS,
    ModelTable,
    anomaly_alerts,
    score_vectors,
    train_models,
)
from wardlight.session import materialize, meanwhile
from wardlight.sources import messages
from wardlight.sources.inputs import read_table
from wardlight.sources.parsed import REASON_COLUMN
from wardlight.sources.tables import ChangeLog, SnapshotTable
from wardlight.streaming.runner import StreamRun
from wardlight.streaming.views import RowView, WindowedView, maintain_views

_VERDICT_KEY = [*USER_KEY, "period_start", "algorithm"]


def _publish(vectors: DataFrame, output: str) -> ChangeLog:
    passthrough_columns = ["site", "period_start"]
    table = ChangeLog(
        vectors.sparkSession,
        f"{output}/activity",
        ["key", *passthrough_columns],
        "period_start",
    )
    table.upsert(
        messages.encode_messages(vectors, F.col("user_name"), *passthrough_columns)
    )
    return table


def publish_activity(
    spark: SparkSession,
    source: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
    commands: Sequence[str] = COMMANDS,
    period: timedelta = MINUTE,
) -> DataFrame:
    """Publish the activity vectors for a time range as JSON messages keyed by user."""
    lines = read_table(spark, source, "hdfs_audit_log")
    return _publish(
        activity.build_vectors_from_lines(lines, start, end, commands, period), output
    ).read()


def train_user_profiles(
    spark: SparkSession,
    source: str,
    models: str,
    end: datetime,
    start: datetime | None = None,
    output: str | None = None,
    commands: Sequence[str] = COMMANDS,
    period: timedelta = MINUTE,
    algorithms: Sequence[str] = ALGORITHMS,
) -> DataFrame:
    """Train per-user models on the audit lines in a time range and store them as a version.

    If ``output`` is set, also write the training vectors and counts of unparsable lines there.
    """
    lines = read_table(spark, source, "hdfs_audit_log")
    vectors = materialize(
        activity.build_vectors_from_lines(lines, start, end, commands, period)
    )

    def write_reject_counts() -> None:
        rejects_by_reason = parse_audit_lines(lines).rejects.groupBy(REASON_COLUMN)
        report = SnapshotTable(spark, f"{output}/skipped_lines", [REASON_COLUMN])
        report.replace(
            rejects_by_reason.agg(F.count_distinct("line_id").alias("lines"))
        )

    side_outputs = (
        [write_reject_counts, lambda: _publish(vectors, output)] if output else []
    )
    model_table = ModelTable(spark, models)
    with meanwhile(spark, *side_outputs):
        model_table.store(train_models(vectors, commands, algorithms), end)
    return model_table.newest()


def detect_anomalies_in_batch(
    spark: SparkSession, source: str, models: str, output: str
) -> DataFrame:
    """Score published activity vectors with the latest models and write an alert per anomaly.

    Returns the predictions for every vector; ``algorithm`` is null if the user has no model.
    """
    published = ChangeLog.open(spark, source).read()
    vectors = materialize(messages.decode_messages(published, VECTOR_SCHEMA))
    predictions = materialize(
        score_vectors(vectors, ModelTable(spark, models).newest())
    )
    alerts = ChangeLog(spark, f"{output}/alerts", _VERDICT_KEY, "period_start")
    alerts.upsert(
        anomaly_alerts(predictions), superseded=predictions.select(_VERDICT_KEY)
    )
    return vectors.drop("features").join(
        predictions, [*USER_KEY, "period_start"], "left"
    )


def detect_anomalies_in_stream(
    run: StreamRun,
    models: str,
    start: datetime | None = None,
    commands: Sequence[str] = COMMANDS,
    period: timedelta = MINUTE,
) -> DataFrame:
    """Score streaming activity with the latest models and raise an alert per anomaly.

    ``commands`` and ``period`` must match the values used in training. Models are reloaded for
    each micro-batch.
    """

    def score_events(events: DataFrame) -> DataFrame:
        vectors = activity.build_activity_vectors(events, commands, period)
        return score_vectors(vectors, ModelTable(run.spark, models).newest())

    events = parse_audit_lines(run.read("hdfs_audit_log")).rows.filter(
        in_range("ts", start, None)
    )
    predictions = run.result("verdicts", _VERDICT_KEY, "period_start")
    alerts = run.result("alerts", _VERDICT_KEY, "period_start")
    maintain_views(
        run,
        events.select("line_id", *USER_KEY, "ts", "cmd"),
        run.journal("events", ["line_id"]),
        (WindowedView(score_events, USER_KEY, cell=period), predictions),
        (RowView(anomaly_alerts), alerts),
    )
    return predictions.read()
