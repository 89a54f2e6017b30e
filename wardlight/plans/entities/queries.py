"""Search, aggregation, time series and maintenance queries for the job-run entities."""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions import text
from wardlight.functions.numbers import finite, indicator, nan_to_null
from wardlight.functions.patterns import regexp_extract_or_null, full_match
from wardlight.functions.times import HOUR, MINUTE, format_utc, period_start, utc
from wardlight.jobs import entities
from wardlight.operators import aggregates, ranking
from wardlight.operators.aggregates import TimeBuckets, aggregate_by_tags
from wardlight.operators.changes import DELETE, apply_changes, diff_snapshots
from wardlight.operators.filters import (
    in_range,
    lookup_by_key,
    matches_or_null,
    label_matching_rows,
)
from wardlight.operators.suggestions import SearchFragment, suggest_values
from wardlight.plans.workspace import create_batch_job_args
from wardlight.session import new_scratch_path
from wardlight.sources.database import (
    CONNECTIONS_SETTING,
    DatabaseTable,
    get_database_url,
)
from wardlight.sources.entities import EntityStore
from wardlight.sources.inputs import load, get_table_path


def _write_runs_table(spark: SparkSession, data_dir: str) -> str:
    table_path = new_scratch_path(spark, "job_runs")
    entities.load_job_runs(spark, get_table_path(data_dir, "job_runs"), table_path)
    return table_path


def entity_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read selected columns of the runs in a time range from a table partitioned by day."""
    store = EntityStore.open(spark, _write_runs_table(spark, data_dir))
    runs_df = store.scan(utc("2024-03-05 06:00"), utc("2024-03-08 18:00"))
    return runs_df.select("run_id", "ts", "site", "queue", "status", "duration_ms")


def entity_filter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that match each of five saved searches, in a single scan."""
    status = F.col("status")
    queue = F.col("queue")
    job_name = F.col("job_name")
    missed_deadline = F.col("cpu_sec").isNotNull() & (F.col("slack_sec") <= 0)
    searches = {
        "large_failures": status.isin("FAILED", "KILLED") & (F.col("num_maps") >= 100),
        "short_elsewhere": ~queue.isin("etl", "adhoc")
        & (F.col("duration_ms") < 30_000),
        "routine_not_load": full_match(queue, "etl|ops")
        & ~full_match(job_name, "load_.*"),
        "exports": text.contains_ignore_case(job_name, F.lit("export"))
        & ~text.contains_ignore_case(job_name, F.lit("ACCOUNTS")),
        "incomplete": F.col("cluster").isNull()
        | ((status != "SUCCEEDED") & missed_deadline),
    }
    matched_df = label_matching_rows(
        load(spark, data_dir, "job_runs"), searches, "search_name"
    )
    return matched_df.select("search_name", "run_id", "queue", "job_name", "status")


def entity_filter_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resource-intensive runs, treating a null in a filtered column as a match."""
    has_many_reduces = matches_or_null("num_reduces", F.col("num_reduces") > 10)
    has_high_cpu = matches_or_null("cpu_sec", nan_to_null(F.col("cpu_sec")) >= 500)
    is_complete = F.col("num_reduces").isNotNull() & F.col("cpu_sec").isNotNull()
    heavy_runs_df = load(spark, data_dir, "job_runs").filter(
        has_many_reduces & has_high_cpu
    )
    return heavy_runs_df.select(
        "run_id", "num_reduces", "cpu_sec", is_complete.alias("passes_strict")
    )


def entity_expression_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs with high CPU utilization per task, along with other derived metrics."""
    fields = ("num_maps", "num_reduces", "duration_ms", "cpu_sec", "slack_sec")
    maps, reduces, duration, cpu, slack = (finite(F.col(field)) for field in fields)
    urgency = F.try_divide(F.least(cpu, F.lit(10_000)), F.abs(slack))
    # greatest and least ignore nulls, but the result must be null if any input is null.
    has_fields = (maps + reduces + cpu).isNotNull()
    metrics_df = load(spark, data_dir, "job_runs").select(
        "run_id",
        F.try_divide(cpu * 1000, duration * (maps + reduces)).alias("cpu_share"),
        F.when(has_fields, F.greatest(maps, 3 * reduces) + urgency).alias("pressure"),
        indicator(F.col("slack_sec") < 0).alias("overdue"),
    )
    return metrics_df.filter(F.col("cpu_share") > F.pi() / 4)


def entity_lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored runs that have a delete record in the change feed."""
    deletes_df = load(spark, data_dir, "job_run_changes").filter(F.col("op") == DELETE)
    return lookup_by_key(load(spark, data_dir, "job_runs"), deletes_df.select("run_id"))


def entity_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate map task counts, slack and task time by cluster and queue."""
    task_count = F.col("num_maps").cast("double") + F.col("num_reduces")
    return aggregate_by_tags(
        load(spark, data_dir, "job_runs"),
        ["cluster", "queue"],
        runs=F.count("*"),
        sum_maps=F.sum("num_maps"),
        avg_maps=F.avg("num_maps"),
        min_maps=F.min("num_maps"),
        max_maps=F.max("num_maps"),
        max_slack=F.max(nan_to_null(F.col("slack_sec"))),
        task_sec=F.sum(task_count * F.col("duration_ms") / 1000),
    )


def entity_global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, time range, bytes read and duration of failed runs in one row."""
    return aggregate_by_tags(
        load(spark, data_dir, "job_runs").filter(F.col("status") == "FAILED"),
        [],
        runs=F.count("*"),
        first_ts=F.min("ts"),
        last_ts=F.max("ts"),
        sum_bytes=F.sum("bytes_read"),
        avg_duration_ms=F.avg("duration_ms"),
        max_duration_ms=F.max("duration_ms"),
    )


def entity_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (site, user) pairs by bytes read."""
    tags = ["site", "user_name"]
    runs_df = load(spark, data_dir, "job_runs")
    totals_df = aggregate_by_tags(
        runs_df, tags, runs=F.count("*"), sum_bytes=F.sum("bytes_read")
    )
    top_df = ranking.top_n(totals_df, [F.desc("sum_bytes")], tags, 10)
    return top_df.select(*tags, "place", "runs", "sum_bytes")


def entity_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, maps and mean duration by site and queue in gap-filled 45-minute buckets."""
    return aggregates.aggregate_time_series(
        load(spark, data_dir, "job_runs"),
        ["site", "queue"],
        TimeBuckets(utc("2024-03-04 00:20"), utc("2024-03-10 23:00"), 45 * MINUTE),
        runs=F.count("*"),
        sum_maps=F.sum("num_maps"),
        avg_duration_ms=F.avg("duration_ms"),
    )


def entity_top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean duration in six-hour buckets for the top five queues by weekly mean duration."""
    tags = ["cluster", "queue"]
    runs_df = load(spark, data_dir, "job_runs").filter(F.col("duration_ms").isNotNull())
    buckets = TimeBuckets(utc("2024-03-04"), utc("2024-03-11"), 6 * HOUR)
    avg_duration = F.avg("duration_ms")
    top_df = aggregates.get_top_series(
        runs_df, tags, buckets, 5, rank_by=avg_duration, series=avg_duration
    )
    return top_df.select(
        *tags, "place", F.col("overall").alias("avg_duration_ms"), "series"
    )


def entity_tree_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up runs and map tasks by site, cluster and queue, ranking siblings by map task count."""
    return aggregates.rollup_hierarchy(
        load(spark, data_dir, "job_runs"),
        ["site", "cluster", "queue"],
        [F.desc("sum_maps")],
        runs=F.count("*"),
        sum_maps=F.zeroifnull(F.sum("num_maps")),
    )


def entity_keyset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three pages of 100 runs, newest first, up to noon on 10 March 2024."""
    runs_df = load(spark, data_dir, "job_runs").select(
        "run_id", "ts", "user_name", "status"
    )
    pages = ranking.pages(
        runs_df.filter(F.col("ts") <= F.lit(utc("2024-03-10 12:00"))), 100, "run_id"
    )
    first_pages_df = reduce(DataFrame.unionByName, islice(pages, 3))
    return first_pages_df.select(
        "run_id", "page_no", "place", "ts", "user_name", "status"
    )


def entity_bucket_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest runs per site, user and queue."""
    tags = ["site", "user_name", "queue"]
    runs_df = load(spark, data_dir, "job_runs").select("run_id", *tags, "ts")
    filled_df = aggregates.fill_missing_tags(runs_df, tags, empty_too=True)
    return ranking.top_n_per_group(filled_df, tags, [F.desc("ts"), "run_id"], 3)


def attribute_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return autocomplete suggestions for a partial job name, queue and status."""
    fragments = [
        SearchFragment("job_name", "payroll"),
        SearchFragment("queue", "et", at_start=True),
        SearchFragment("status", "zz", at_start=True),
    ]
    return suggest_values(load(spark, data_dir, "job_runs"), fragments)


def entity_field_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rule attributes for each run using the string, conversion and time functions."""
    label = F.trim(text.fill_not_available("job_name"))
    return load(spark, data_dir, "job_runs").select(
        "run_id",
        label.alias("label"),
        F.length(label).alias("label_length"),
        F.substring(label, 1, 3).alias("head"),
        F.reverse(label).alias("reversed"),
        F.upper(label).alias("upper_label"),
        F.regexp_replace(label, r"\d+", "#").alias("masked"),
        text.replace_first(label, "_", "-").alias("dashed"),
        text.to_hex(label).alias("label_hex"),
        regexp_extract_or_null(label, r"_(\d{1,18})\z").cast("long").alias("suffix_no"),
        full_match(label, "export_.*", ignore_case=True).alias("is_export"),
        text.equals_ignore_case("status", F.lit("failed")).alias("is_failed"),
        text.compare(label, F.col("queue")).alias("queue_order"),
        format_utc("ts").alias("ts_text"),
        period_start("ts", HOUR).alias("hour_start"),
    )


def entity_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored runs in two batches and return the result."""
    table_path = _write_runs_table(spark, data_dir)
    changes_path = get_table_path(data_dir, "job_run_changes")
    return entities.merge_entity_changes(
        spark, table_path, changes_path, new_scratch_path(spark, "quarantine")
    )


def entity_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge expired runs and return the rest. Short killed runs have a shorter retention period."""
    is_short_killed_run = (F.col("status") == "KILLED") & (
        F.col("duration_ms") < 60_000
    )
    is_expired = in_range("ts", None, utc("2024-03-06")) | (
        in_range("ts", None, utc("2024-03-08")) & is_short_killed_run
    )
    return entities.purge_entities(
        spark, _write_runs_table(spark, data_dir), is_expired
    )


def entity_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the change feed's audit trail by user, by operation and by table."""
    searches = {
        "by_user": F.col("user_name") == "svc_loader",
        "by_operation": F.col("operation") == DELETE,
        "by_table": F.col("table_name") == "job_runs",
    }
    audit_df = entities.record_change_audit(
        *create_batch_job_args(spark, data_dir, "job_run_changes")
    )
    return label_matching_rows(audit_df, searches, "search_name")


def entity_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs inserted, updated or deleted by the change feed."""
    runs_df = load(spark, data_dir, "job_runs")
    updated_df = apply_changes(
        runs_df, load(spark, data_dir, "job_run_changes"), ["run_id"]
    )
    return diff_snapshots(runs_df, updated_df, ["run_id"])


def entity_database_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs to a relational database and read back three days of runs with 10+ maps."""
    runs_df = load(spark, data_dir, "job_runs")
    table_name = f"job_runs_{uuid.uuid4().hex[:12]}"
    num_connections = int(spark.conf.get(CONNECTIONS_SETTING, "8"))
    table = DatabaseTable(
        get_database_url(spark), table_name, runs_df.schema, connections=num_connections
    )
    table.write(runs_df)
    return table.read(spark, utc("2024-03-06"), utc("2024-03-09")).filter(
        F.col("num_maps") >= 10
    )
