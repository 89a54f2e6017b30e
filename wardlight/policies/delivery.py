"""Alert formatting and routing to notification channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.documents import decode_json
from wardlight.functions.times import MINUTE, micros
from wardlight.operators.timeline import Timeline
from wardlight.policies.conditions import field_as_string
from wardlight.sources.parsed import ParseResult, first_failure_reason, split_rejects

CHANNELS = ("email", "kafka", "store")
DEFAULT_CHANNELS = ("email", "store")
# The notification field that holds the delivery targets for each channel.
TARGET_FIELD_BY_CHANNEL = {"email": "recipients", "kafka": "topic"}

# Alert message prefix; the attributes are appended as name="value".
MESSAGE_PREFIX = 'The Policy "%s" has been detected with the below information: '

DELIVERY_TIMELINE = Timeline(
    ["channel", "revision_id", "alert_user"], "ts", ["line_id"]
)


def render_alerts(
    alerts: DataFrame, application: str, fields: Sequence[str]
) -> DataFrame:
    """Add the ``application``, a readable ``message`` and a JSON ``context`` to each alert.

    The message and context list ``fields`` and ``timestamp`` (epoch milliseconds), sorted by name.
    """
    field_values = {field: field_as_string(field) for field in fields}
    attributes = sorted(
        {**field_values, "timestamp": F.unix_millis("ts").cast("string")}.items()
    )
    message = F.concat(
        F.format_string(MESSAGE_PREFIX, "policy_id"),
        *(
            F.concat(F.lit(f'{name}="'), value, F.lit('" '))
            for name, value in attributes
        ),
    )
    context = F.to_json(F.struct(*(value.alias(name) for name, value in attributes)))
    return alerts.withColumns(
        {"application": F.lit(application), "message": message, "context": context}
    )


def parse_notification_channels(revisions: DataFrame) -> ParseResult:
    """Parse notifications into one row per policy revision and ``channel``, with its ``targets``.

    An entry without a type defaults to the email and store channels. Unknown types and malformed
    definitions are rejected without affecting the revision's other channels.
    """
    malformed_marker = F.array(F.lit(None).cast("string"))

    def parse_channels(entry: Column) -> Column:
        parsed = decode_json(entry, "struct<notificationType string>")
        notification_type = parsed["notificationType"]
        channel_names = F.when(
            notification_type.isNull(), F.lit(list(DEFAULT_CHANNELS))
        ).otherwise(F.array(notification_type))
        return F.when(parsed.isNull(), malformed_marker).otherwise(channel_names)

    notifications = decode_json(F.col("notifications"), "array<string>")
    channels = F.coalesce(
        F.flatten(F.transform(notifications, parse_channels)), malformed_marker
    )
    exploded_df = revisions.filter(F.col("notifications").isNotNull()).withColumn(
        "channel", F.explode(F.array_distinct(channels))
    )
    channel = F.col("channel")
    reason = first_failure_reason(
        malformed_definition=channel.isNull(), unknown_channel=~channel.isin(*CHANNELS)
    )
    valid_df, rejects = split_rejects(
        exploded_df, reason, ["policy_id", "revision_id", "notifications", "channel"]
    )

    def parse_targets(entry: Column) -> Column:
        parsed = decode_json(entry, "struct<recipients variant, topic variant>")
        raw_targets = F.coalesce(
            *(
                F.when(channel == name, parsed[field])
                for name, field in TARGET_FIELD_BY_CHANNEL.items()
            )
        )
        values = F.coalesce(
            raw_targets.try_cast("array<variant>"), F.array(raw_targets)
        )
        matches_channel = F.array_contains(parse_channels(entry), channel)
        string_values = F.filter(
            values,
            lambda value: matches_channel & (F.schema_of_variant(value) == "STRING"),
        )
        return F.transform(string_values, lambda value: value.cast("string"))

    targets = F.sort_array(
        F.array_distinct(F.flatten(F.transform(notifications, parse_targets)))
    )
    routes = valid_df.select(
        "revision_id", "channel", "email_dedup_min", targets.alias("targets")
    )
    return ParseResult(routes, rejects)


def delivery_throttle_interval() -> Column:
    """Return the minimum interval between deliveries in microseconds; null except for email."""
    return F.when(
        F.col("channel") == "email", F.col("email_dedup_min") * micros(MINUTE)
    )


def route_alerts(alerts: DataFrame, channels: DataFrame) -> DataFrame:
    """Join alerts to their policy revision's channels, returning one row per alert and channel."""
    return alerts.join(channels, "revision_id")
