"""A shared outbox for alerts from any number of independently running monitors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.timeline import Timeline
from wardlight.operators.unions import union_with_source_name
from wardlight.policies.definitions import Application
from wardlight.policies.delivery import delivery_throttle_interval
from wardlight.session import materialize, temporaries
from wardlight.sources.tables import RETRACTION_COLUMN, ChangeLog
from wardlight.streaming.views import DerivedSource
from wardlight.streaming.windows import build_throttled_view

_ALERT_KEY = ["application", "policy_id", "alert_ref"]
_EMAIL_TIMELINE = Timeline(
    ["channel", *_ALERT_KEY[:2], "subject"], "ts", ["place"], millis="ts_ms"
)


@dataclass(frozen=True)
class AlertFeed:
    """A monitor's ``alerts``, their rule and subject column names, and its rules' ``channels``."""

    application: Application
    alerts: ChangeLog
    channels: DataFrame
    policy: str = "policy_id"
    revision: str = "revision_id"
    subject: str = "alert_user"

    def changes(self, last_consumed_batch: int | None) -> DataFrame:
        """Return the changes after ``last_consumed_batch`` in the schema shared by all monitors."""
        start_batch = (
            self.alerts.metadata()["first_batch"]
            if last_consumed_batch is None
            else last_consumed_batch + 1
        )
        changes = self.alerts.last_changes(
            range(start_batch, self.alerts.last_batch() + 1)
        )
        identity = self.application.identity
        millis_column = self.application.millis
        route = F.struct("channel", "targets", "email_dedup_min")
        routes = F.sort_array(F.collect_list(route)).alias("routes")
        return changes.select(
            F.col(self.revision).alias("revision_id"),
            F.col(self.policy).cast("string").alias("policy_id"),
            F.concat_ws(":", *identity).alias("alert_ref"),
            "site",
            "ts",
            (F.col(millis_column) if millis_column else F.unix_millis("ts")).alias(
                "ts_ms"
            ),
            F.col(self.subject).alias("subject"),
            _identity_sort_key(identity, dict(changes.dtypes)).alias("place"),
            RETRACTION_COLUMN,
        ).join(self.channels.groupBy("revision_id").agg(routes), "revision_id", "left")


def _identity_sort_key(identity: Sequence[str], dtypes: dict[str, str]) -> Column:
    """Pack the identity columns into a sort key that has the same type for every monitor.

    The key preserves the monitor's ordering, provided numeric columns precede string columns.
    """
    string_columns = [name for name in identity if dtypes[name] == "string"]
    numeric_values = F.array(
        *(name for name in identity if name not in string_columns)
    ).cast("array<bigint>")
    return F.struct(
        numeric_values.alias("numbers"),
        F.array(*string_columns).cast("array<string>").alias("texts"),
    )


def update_outbox(
    spark: SparkSession, feeds: Sequence[AlertFeed], output_path: str, state_path: str
) -> ChangeLog:
    """Update the ``outbox`` table with one row per alert and channel, further throttling email.

    Each feed's offset is committed together with the alerts consumed from it.
    """
    staged_alerts = ChangeLog(spark, f"{state_path}/addressed", _ALERT_KEY, "ts")
    outbox = ChangeLog(
        spark, f"{output_path}/outbox", ["channel", *_ALERT_KEY], "ts", ["channel"]
    )
    committed_offsets = (
        staged_alerts.metadata()["notes"] if staged_alerts.exists() else {}
    )
    feeds_by_name = {feed.application.name: feed for feed in feeds}
    latest_offsets = {
        name: feed.alerts.last_batch() for name, feed in feeds_by_name.items()
    }
    routed_alerts = DerivedSource(
        lambda df: df.select("*", F.inline("routes")).drop("routes"), staged_alerts
    )
    with temporaries(spark):
        if not latest_offsets.items() <= committed_offsets.items():
            pending_changes = {
                name: feed.changes(committed_offsets.get(name))
                for name, feed in feeds_by_name.items()
            }
            changes = materialize(
                union_with_source_name(pending_changes, "application")
            )
            upserts = changes.filter(~F.col(RETRACTION_COLUMN)).drop(RETRACTION_COLUMN)
            staged_alerts.upsert(
                upserts, superseded=changes.select(*_ALERT_KEY, "ts"), **latest_offsets
            )
        for batch_id in outbox.batches_behind(staged_alerts):
            build_throttled_view(_EMAIL_TIMELINE, delivery_throttle_interval()).refresh(
                routed_alerts, outbox, batch_id
            )
    return outbox
