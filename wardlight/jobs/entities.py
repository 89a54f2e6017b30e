"""Jobs that load, search and maintain stored entity tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.times import SECOND, period_start
from wardlight.operators import aggregates, ranking
from wardlight.operators.changes import OPERATIONS
from wardlight.sources.entities import EntityStore
from wardlight.sources.inputs import read_table
from wardlight.sources.parsed import REASON_COLUMN, first_failure_reason, split_rejects
from wardlight.sources.quarantine import quarantining
from wardlight.sources.tables import AppendTable

# Default user name in the audit trail for changes with a null changed_by.
UNKNOWN_USER = "data not available"

_log = logging.getLogger(__name__)


def load_job_runs(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Load job runs into a new entity table, partitioned by day."""
    return EntityStore.create(
        read_table(spark, source, "job_runs"), table, ["run_id"]
    ).read()


def list_entities(
    spark: SparkSession,
    table: str,
    start: datetime,
    end: datetime,
    where: str = "true",
    fields: Sequence[str] = ("*",),
) -> DataFrame:
    """Select fields or expressions from the entities in a time range that match a filter."""
    return (
        EntityStore.open(spark, table)
        .scan(start, end)
        .filter(where)
        .selectExpr(*fields)
    )


def aggregate_entities(
    spark: SparkSession,
    table: str,
    start: datetime,
    end: datetime,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: str = "true",
    top: int = 0,
    interval: timedelta | None = None,
) -> DataFrame:
    """Aggregate entities by tags, over the whole time range or as one time series per group.

    Each measure has the form ``name=aggregate``, where the aggregate is a Spark SQL expression. A
    positive ``top`` keeps the top N groups, ranked by the first measure over the whole range.
    """
    entities = list_entities(spark, table, start, end, where)
    agg_exprs = {
        name: F.expr(sql) for name, sql in (spec.split("=", 1) for spec in measures)
    }
    rank_by = next(iter(agg_exprs))
    if interval is None:
        totals = aggregates.aggregate_by_tags(entities, by, **agg_exprs)
        return ranking.top_n(totals, [F.desc(rank_by)], by, top) if top > 0 else totals
    buckets = aggregates.TimeBuckets(start, end, interval)
    if top > 0 and by:
        return aggregates.get_top_series(
            entities, by, buckets, top, agg_exprs[rank_by], **agg_exprs
        )
    return aggregates.aggregate_series_arrays(entities, by, buckets, **agg_exprs)


def merge_entity_changes(
    spark: SparkSession, table: str, changes: str, quarantine: str, batches: int = 2
) -> DataFrame:
    """Apply a change feed of creates, partial updates and deletes to an entity table in batches.

    Each batch is committed with its last ``change_id`` as a high-water mark, from which later runs
    resume. A change that arrives below that mark is quarantined as out of order, not applied.
    """
    store = EntityStore.open(spark, table)
    feed = read_table(spark, changes, "job_run_changes")
    change_id = F.col("change_id")
    valid, rejects = split_rejects(
        feed,
        first_failure_reason(unknown_op=~F.col("op").isin(*OPERATIONS)),
        feed.columns,
    )

    def get_pending() -> DataFrame:
        high_water_mark = store.table.metadata()["notes"].get("applied_through")
        return (
            valid
            if high_water_mark is None
            else valid.filter(change_id > high_water_mark)
        )

    accepted = AppendTable(
        spark, f"{table}/_taken_changes", ["change_id"], "changed_at"
    )
    if accepted.exists():
        below_mark = valid.filter(
            change_id <= store.table.metadata()["notes"].get("applied_through")
        )
        late = below_mark.join(accepted.read(), "change_id", "left_anti")
        rejects = rejects.unionByName(
            late.withColumn(REASON_COLUMN, F.lit("out_of_order"))
        )

    with quarantining(rejects, quarantine):
        accepted.append_new(get_pending().select("change_id", "changed_at"))
        quantiles = [i / batches for i in range(1, batches + 1)]
        bounds, max_id = (
            get_pending()
            .agg(F.percentile_approx(change_id, quantiles), F.max(change_id))
            .first()
        )
        for bound in sorted({*bounds[:-1], max_id}) if bounds else ():
            store.apply(
                get_pending().filter(change_id <= bound),
                applied_through=min(bound, max_id),
            )
    return store.read()


def purge_entities(spark: SparkSession, table: str, where: str | Column) -> DataFrame:
    """Delete the entities that match a Spark SQL condition, e.g. to enforce retention."""
    store = EntityStore.open(spark, table)
    deleted_count = store.delete_where(
        F.expr(where) if isinstance(where, str) else where
    )
    _log.info("deleted %d rows from %s", deleted_count, table)
    return store.read()


def record_change_audit(
    spark: SparkSession, changes: str, output: str, table_name: str = "job_runs"
) -> DataFrame:
    """Append one audit trail record per change, identifying the user and the entity."""
    records = read_table(spark, changes, "job_run_changes").select(
        "change_id",
        F.lit(table_name).alias("table_name"),
        "run_id",
        F.col("op").alias("operation"),
        F.coalesce("changed_by", F.lit(UNKNOWN_USER)).alias("user_name"),
        period_start("changed_at", SECOND).alias("audited_at"),
    )
    audit_trail = AppendTable(
        spark, f"{output}/audit_trail", ["table_name", "change_id"], "audited_at"
    )
    audit_trail.append_new(records)
    return audit_trail.read()
