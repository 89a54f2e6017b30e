"""Serialization of keyed JSON messages for tables and topics, plus Kafka readers and writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardlight.functions.text import fill_not_available

KAFKA_SCHEME = "kafka://"
MAX_PARTITIONS = 4096
POSITION_COLUMNS = ["topic", "partition_no", "msg_offset"]

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


def encode_message_value(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, keeping microsecond precision in timestamps."""
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)


def encode_messages(df: DataFrame, key: Column, *passthrough_cols: str) -> DataFrame:
    """Encode each row as a ``(key, value)`` message, followed by ``passthrough_cols``."""
    value = encode_message_value(*df.columns)
    return df.select(
        key.cast("string").alias("key"), value.alias("value"), *passthrough_cols
    )


def decode_messages(
    messages_df: DataFrame, schema: str, strict: bool = False
) -> DataFrame:
    """Parse the JSON ``value`` column using ``schema``. Empty messages produce no rows.

    Malformed messages are dropped, or raise an error if ``strict`` is set.
    """
    options = {**_JSON_OPTIONS, "mode": "FAILFAST" if strict else "PERMISSIVE"}
    decoded = F.from_json(
        F.col("value").cast("string"), f"array<struct<{schema}>>", options
    )
    return messages_df.select(F.inline(decoded))


def to_log_lines(
    records_df: DataFrame, max_partitions: int = MAX_PARTITIONS
) -> DataFrame:
    """Add the columns that log parsers need to Kafka records whose ``value`` is a raw log line.

    ``line_id`` is derived from the partition and offset, so it is stable across redeliveries. This
    requires a fixed upper bound on the topic's partition count. ``site`` and ``source_host`` come
    from the message headers.
    """

    def get_header(name: str) -> Column:
        header = F.try_element_at(
            F.filter("headers", lambda item: item["key"] == name), F.lit(-1)
        )
        return fill_not_available(F.make_valid_utf8(header["value"].cast("string")))

    partition_no = F.col("partition_no")
    limit_error = F.raise_error(f"a topic has more than {max_partitions} partitions")
    line_id = F.col("msg_offset") * max_partitions + partition_no
    return records_df.withColumns(
        {
            "line_id": F.when(partition_no >= max_partitions, limit_error).otherwise(
                line_id
            ),
            "site": get_header("site"),
            "source_host": get_header("host"),
            "line": F.make_valid_utf8(F.col("value").cast("string")),
        }
    ).drop("headers")


def parse_kafka_url(location: str) -> tuple[str, str]:
    """Split ``kafka://servers/topic`` into its servers and its topic."""
    servers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not (location.startswith(KAFKA_SCHEME) and servers and topic):
        raise ValueError(f"expected kafka://servers/topic, got {location!r}")
    return servers, topic


def read_topic(
    spark: SparkSession, location: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Stream a topic as keyed ``topic_records``. Spark's Kafka connector must be installed."""
    servers, topic = parse_kafka_url(location)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    raw_df = (
        spark.readStream.format("kafka").options(**options, includeHeaders=True).load()
    )
    records_df = raw_df.select(
        "topic", "partition", "offset", "timestamp", "headers", "value", "key"
    )
    return records_df.toDF(*POSITION_COLUMNS, "received_at", "headers", "value", "key")


def topic_writer(messages_df: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that sends messages to a Kafka topic with at-least-once delivery."""
    servers, topic = parse_kafka_url(location)
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    return (
        messages_df.select("key", "value")
        .writeStream.format("kafka")
        .options(**options)
    )
