"""Jobs that parse raw log lines into typed tables and quarantine malformed records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.logs import gc
from wardlight.logs.commands import parse_command_patterns
from wardlight.logs.hbase_audit import filter_hbase_lines, parse_hbase_lines
from wardlight.logs.hdfs_audit import parse_audit_lines
from wardlight.logs.json_events import QUERY_LOG_SCHEMA, EventSchema, parse_json_lines
from wardlight.logs.security import (
    parse_security_lines,
    route_security_lines,
    filter_security_lines,
)
from wardlight.logs.topics import LOG_FORMATS
from wardlight.operators.unions import union_all
from wardlight.policies.tagging import tag_zone_as_of_poll
from wardlight.session import run_concurrently, materialize_partitions
from wardlight.sources.batches import BatchStore
from wardlight.sources.files import stream_log_files
from wardlight.sources.folders import Folder
from wardlight.sources.inputs import read_table
from wardlight.sources.messages import (
    MAX_PARTITIONS,
    POSITION_COLUMNS,
    to_log_lines,
    encode_messages,
    topic_writer,
)
from wardlight.sources.parsed import ParseResult
from wardlight.sources.quarantine import quarantining
from wardlight.sources.tables import RETRACTION_COLUMN, AppendTable, ChangeLog
from wardlight.streaming.commands import CommandReassembler
from wardlight.streaming.runner import StreamRun


def _write_events(parsed: ParseResult, output: str) -> DataFrame:
    events = AppendTable(
        parsed.rows.sparkSession, f"{output}/events", ["line_id"], "ts"
    )
    with quarantining(parsed.rejects, f"{output}/quarantine"):
        events.append_new(parsed.rows)
    return events.read()


def ingest_hdfs_audit(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse HDFS audit lines into an event table, partitioned by event date."""
    return _write_events(
        parse_audit_lines(read_table(spark, source, "hdfs_audit_log")), output
    )


def ingest_security_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse authorisation lines into a table of allowed and denied logins."""
    lines = filter_security_lines(read_table(spark, source, "service_log"))
    return _write_events(parse_security_lines(lines), output)


def ingest_hbase_audit(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse HBase access lines into an event table with fully qualified scopes."""
    lines = filter_hbase_lines(read_table(spark, source, "service_log"))
    return _write_events(parse_hbase_lines(lines), output)


def ingest_gc_pauses(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse GC log lines into a pause table that retains the raw line."""
    parsed = gc.parse_gc_lines(
        gc.filter_gc_lines(read_table(spark, source, "service_log"))
    )
    pauses = ChangeLog(spark, f"{output}/pauses", ["line_id"], "ts")
    with quarantining(parsed.rejects, f"{output}/quarantine"):
        pauses.upsert(
            gc.forward_fill_timestamps(parsed.rows.distinct()), at_any_time=True
        )
    return pauses.read()


def derive_gc_metrics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Derive pause-time counters and heap gauges from GC logs and upsert them into a metric table."""
    parsed = gc.parse_gc_lines(
        gc.filter_gc_lines(read_table(spark, source, "service_log"))
    )
    pauses = gc.forward_fill_timestamps(parsed.rows.drop("line").distinct())
    metrics = ChangeLog(
        spark, f"{output}/metrics", [*gc.WRITER_KEYS, "metric", "ts"], "ts"
    )
    metrics.upsert(gc.pause_metrics(pauses))
    return metrics.read()


def ingest_json_events(
    run: StreamRun, schema: EventSchema = QUERY_LOG_SCHEMA
) -> DataFrame:
    """Conform a stream of JSON messages to a declared schema and append them to an event table."""
    events = run.facts("events", ["line_id"], "received_at")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_json_lines(lines, schema)
        with quarantining(parsed.rejects, f"{run.output}/quarantine", batch_id):
            events.append_new(parsed.rows, batch_id)

    run.each_batch(schema.lines(run.read("service_log")), process_batch)
    return events.read()


def _split_by_topic(lines: DataFrame, topics: Sequence[str]) -> list[DataFrame]:
    """Split messages in one pass: a DataFrame for all unlisted topics, then one per listed topic."""
    topic_index = F.array_position(
        F.lit(list(topics)).cast("array<string>"), F.col("topic")
    )
    # The raw value equals the encoded line unless it is invalid UTF-8, so avoid storing it twice.
    line_bytes = F.col("line").cast("binary")
    lines = lines.withColumn("value", F.nullif("value", line_bytes))
    partitions = materialize_partitions(
        lines, F.zeroifnull(topic_index), len(topics) + 1
    )
    return [
        df.withColumn("value", F.coalesce("value", line_bytes)) for df in partitions
    ]


def ingest_topics(
    run: StreamRun, formats: Sequence[str], max_partitions: int = MAX_PARTITIONS
) -> DataFrame:
    """Parse topics of raw log lines into event tables and return the outcome of every message.

    ``formats`` holds ``topic=format`` pairs, where the format is hdfs, security, hbase or cql.
    Events retain their raw line, so a topic's table can be used as a monitor's input. Unparsable
    messages and those from unlisted topics are quarantined with their position and raw bytes.
    """
    topics = dict(pair.split("=", 1) for pair in formats)
    if not set(topics.values()) <= set(LOG_FORMATS):
        raise ValueError(f"the known formats are {', '.join(LOG_FORMATS)}")
    tables = {
        topic: run.facts(f"{topic}_events", POSITION_COLUMNS, "received_at")
        for topic in topics
    }
    quarantine = run.facts("quarantine", POSITION_COLUMNS, "received_at")
    metadata_columns = [*POSITION_COLUMNS, "site", "received_at"]

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        unlisted_df, *topic_dfs = _split_by_topic(lines, list(topics))
        rejects = [unlisted_df.withColumn("reason", F.lit("unknown_topic"))]

        def ingest_topic(topic: str, topic_df: DataFrame) -> None:
            format_name = topics[topic]
            topic_df = topic_df.withColumn("log_type", F.lit(format_name))
            parsed = LOG_FORMATS[format_name].parse(
                topic_df, keep=topic_df.drop("value").columns, once=True
            )
            rejects.append(parsed.rejects)
            tables[topic].append_new(parsed.rows, batch_id)

        run_concurrently(
            run.spark, (partial(ingest_topic, *args) for args in zip(topics, topic_dfs))
        )
        all_rejects = union_all(
            df.select(*metadata_columns, "value", "reason") for df in rejects
        )
        quarantine.append_new(all_rejects, batch_id)

    run.each_batch(
        to_log_lines(run.read("topic_records"), max_partitions), process_batch
    )
    reject_outcome = (
        F.when(F.length("value") > 0, "unparsable").otherwise("empty").alias("outcome")
    )
    outcomes = quarantine.read().select(*metadata_columns, reject_outcome)
    for topic, format_name in topics.items():
        _, action, resource, ts_ms = LOG_FORMATS[format_name]
        events = (
            tables[topic]
            .read()
            .selectExpr(
                *metadata_columns,
                "'event' AS outcome",
                f"{ts_ms} AS ts_ms",
                "user_name",
                f"{action} AS action",
                f"{resource} AS resource",
            )
        )
        outcomes = outcomes.unionByName(events, allowMissingColumns=True)
    return outcomes


def reassemble_commands(run: StreamRun, patterns: str) -> DataFrame:
    """Reassemble user-level commands from the audit stream using the patterns in a JSON file."""
    command_patterns = parse_command_patterns(Folder(run.spark, patterns).read_text())
    reassemblers = [CommandReassembler(run, pattern) for pattern in command_patterns]
    commands = run.result("commands", ["cmd", "line_id"])

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        run_concurrently(
            run.spark, (partial(r.advance, lines, batch_id) for r in reassemblers)
        )
        retractions = union_all(r.withdrawn(batch_id) for r in reassemblers)
        commands.revise(
            union_all(r.added(batch_id) for r in reassemblers), retractions, batch_id
        )

    run.each_batch(run.read("hdfs_audit_log"), process_batch)
    return commands.read()


def route_security_log(run: StreamRun) -> DataFrame:
    """Key authorisation lines by user or address, routing failed logins to a separate topic."""
    routed = route_security_lines(filter_security_lines(run.read("service_log")))
    messages = run.facts("messages", ["line_id"], "received_at", split_by=["topic"])
    run.each_batch(
        routed.select("line_id", "received_at", "topic", "msg_key", "line"),
        messages.append_new,
    )
    return messages.read()


def tag_audit_zones(run: StreamRun, zones: str) -> DataFrame:
    """Tag the audit stream with network zones, reloading the lookup table for each micro-batch."""
    tagged_events = run.facts("events", ["line_id"])

    def process_batch(events: DataFrame, batch_id: int) -> None:
        zone_lookup = read_table(run.spark, zones, "ip_zones")
        tagged_events.append_new(tag_zone_as_of_poll(events, zone_lookup), batch_id)

    run.each_batch(parse_audit_lines(run.read("hdfs_audit_log")).rows, process_batch)
    return tagged_events.read()


def collect_log_files(run: StreamRun) -> DataFrame:
    """Recursively ingest lines from plain-text and gzip files into a table, once per file."""
    lines = stream_log_files(run.spark, run.input, run.files_per_batch)
    lines_table = run.facts("lines", (), "collected_at")
    run.each_batch(
        lines.withColumn("collected_at", F.current_timestamp()), lines_table.append
    )
    return lines_table.read()


def forward_to_topic(run: StreamRun) -> DataFrame:
    """Send all that another job writes to the input table to the output ``kafka://servers/topic``.

    Rows that are not messages yet become JSON, keyed by the table's key.
    """
    table = BatchStore.open(run.spark, run.input)
    rows = table.follow()
    if rows.columns[:2] != ["key", "value"]:
        rows = encode_messages(rows, F.concat_ws("/", *table.key))
    elif RETRACTION_COLUMN in rows.columns:
        rows = rows.filter(~F.col(RETRACTION_COLUMN))
    run.start(topic_writer(rows, run.output))
    return run.spark.createDataFrame([(table.last_batch(),)], "last_batch long")
