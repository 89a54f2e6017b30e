"""Consumer group lag computed from polled message queue offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once
from wardlight.functions.documents import decode_json, last_of_each_key
from wardlight.functions.times import MINUTE, period_start

# Sentinel reported by a poller that could not determine the latest offset.
UNKNOWN_OFFSET = -1

_TOPIC_MINUTE_KEYS = ["site", "cluster", "topic", "minute_start"]


def _extract_latest_offsets(
    probes: DataFrame, kind: str, key_prefix: str, by_group: bool
) -> DataFrame:
    """Extract ``partition_no`` and ``offset`` rows from the latest valid probe in each minute."""

    def is_integer(entry: Column) -> Column:
        return F.schema_of_variant(entry["value"]).eqNullSafe("BIGINT")

    payload_schema = "struct<topic string, group string, offsets map<string,variant>>"
    decoded_df = with_columns_evaluated_once(
        probes.filter(F.col("kind") == kind),
        doc=decode_json(F.col("payload"), payload_schema),
    )
    keys = [*_TOPIC_MINUTE_KEYS, "consumer_group"] if by_group else _TOPIC_MINUTE_KEYS
    valid_df = (
        decoded_df.withColumns(
            {
                "topic": F.col("doc.topic"),
                "consumer_group": F.col("doc.group"),
                "minute_start": period_start("polled_at", MINUTE),
                "entries": last_of_each_key(F.map_entries("doc.offsets")),
            }
        )
        .dropna(subset=keys)
        .filter(F.forall("entries", is_integer))
    )
    entries = F.col("entries").try_cast("array<struct<key string, value long>>")
    latest_df = valid_df.groupBy(*keys).agg(
        F.max_by(entries, "probe_id").alias("entries")
    )
    partition_no = F.regexp_extract(
        "key", rf"\A{key_prefix}(0|[1-9]\d*)\z", 1
    ).try_cast("int")
    return (
        latest_df.select(*keys, F.inline("entries"))
        .select(
            *keys, partition_no.alias("partition_no"), F.col("value").alias("offset")
        )
        .filter(F.col("partition_no").isNotNull())
    )


def consumer_lag(probes: DataFrame) -> DataFrame:
    """Compute lag (latest minus consumed offset) per consumer group, partition and minute.

    The lag is null if the latest offset was not polled, and -1 if it was reported as unknown.
    """
    consumed_df = _extract_latest_offsets(
        probes, "consumed_offsets", "partition_", by_group=True
    )
    latest_df = _extract_latest_offsets(probes, "latest_offsets", "", by_group=False)
    joined_df = consumed_df.withColumnRenamed("offset", "consumed_offset").join(
        latest_df.withColumnRenamed("offset", "latest_offset"),
        [
            *_TOPIC_MINUTE_KEYS,
            "partition_no",
        ],
        "left",
    )
    latest_offset = F.col("latest_offset")
    offset_diff = F.try_subtract(latest_offset, "consumed_offset")
    lag = F.when(latest_offset == UNKNOWN_OFFSET, latest_offset).otherwise(offset_diff)
    return joined_df.select(
        "site",
        "cluster",
        "topic",
        "consumer_group",
        "partition_no",
        "minute_start",
        "consumed_offset",
        "latest_offset",
        lag.alias("lag_messages"),
    )
