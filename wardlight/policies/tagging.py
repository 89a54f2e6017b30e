"""Event enrichment with the accessed resource's sensitivity type and the source network zone.

These joins use no broadcast hints. Spark broadcasts a lookup table when its measured size allows,
and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.paths import normalize_path
from wardlight.functions.patterns import (
    anchor_pattern,
    case_insensitive_pattern,
    valid_pattern_or_null,
)
from wardlight.functions.text import NOT_AVAILABLE, fill_not_available
from wardlight.functions.times import MINUTE, period_start
from wardlight.policies.conditions import passed_tests
from wardlight.session import materialize, measured
from wardlight.sources.parsed import REASON_COLUMN

SENSITIVITY_COLUMN = "sensitivity_type"
ZONE_COLUMN = "security_zone"


def filter_rules_by_kind(rules: DataFrame, *kinds: str) -> DataFrame:
    """Filter sensitivity rules or catalog entries by kind: "hdfs", "hive" or "hbase"."""
    return rules.filter(F.col("kind").isin(*kinds))


def invalid_patterns(rules: DataFrame, kind: str) -> DataFrame:
    """Return the rules of the given kind whose regex does not compile and so never matches."""
    invalid_df = filter_rules_by_kind(rules, kind).filter(
        valid_pattern_or_null(F.col("resource")).isNull()
    )
    return invalid_df.withColumn(REASON_COLUMN, F.lit("pattern"))


def tag_by_path(
    events: DataFrame, rules: DataFrame, path_column: str = "src"
) -> DataFrame:
    """Add the sensitivity type of the site's first rule for the normalized path, ignoring case."""
    lookup_df = (
        filter_rules_by_kind(rules, "hdfs")
        .groupBy("site", F.lower("resource").alias("_path"))
        .agg(F.min_by(SENSITIVITY_COLUMN, "rule_id").alias(SENSITIVITY_COLUMN))
    )
    join_key = F.when(
        F.col(path_column) != "", F.lower(normalize_path(F.col(path_column)))
    )
    tagged_df = events.withColumn("_path", join_key).join(
        lookup_df, ["site", "_path"], "left"
    )
    return tagged_df.select(
        *events.columns,
        fill_not_available(SENSITIVITY_COLUMN).alias(SENSITIVITY_COLUMN),
    )


def tag_by_pattern(
    df: DataFrame, resource_column: str, rules: DataFrame, pattern: Column
) -> DataFrame:
    """Add the sensitivity type of the site's matching rule with the lowest ``rule_id``, or null.

    A rule matches if its ``pattern`` is found in ``resource_column``.
    """
    df = materialize(df)
    outcome = F.struct("rule_id", SENSITIVITY_COLUMN).alias("outcome")
    predicates_df = rules.select(
        "site", F.lit("regex").alias("op"), pattern.alias("operand"), outcome
    )
    matched_df = passed_tests(
        df.select("site", F.col(resource_column).alias("text")), predicates_df, ["site"]
    )
    first_match_type = F.min("outcome")[SENSITIVITY_COLUMN].alias(SENSITIVITY_COLUMN)
    lookup_df = measured(
        matched_df.groupBy("site", F.col("text").alias(resource_column)).agg(
            first_match_type
        )
    )
    return df.join(lookup_df, ["site", resource_column], "left").select(
        *df.columns, SENSITIVITY_COLUMN
    )


def tag_hive_accesses(accesses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the sensitivity type of the first rule that fully matches the resource, ignoring case."""
    pattern = case_insensitive_pattern(anchor_pattern(F.col("resource")))
    tagged_df = tag_by_pattern(
        accesses, "resource", filter_rules_by_kind(rules, "hive"), pattern
    )
    return tagged_df.withColumn(
        SENSITIVITY_COLUMN, fill_not_available(SENSITIVITY_COLUMN)
    )


def tag_hbase_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the sensitivity type of the first rule matching anywhere in the scope, ignoring case."""
    pattern = case_insensitive_pattern(valid_pattern_or_null(F.col("resource")))
    tagged_df = tag_by_pattern(
        events, "scope", filter_rules_by_kind(rules, "hbase"), pattern
    )
    has_scope = F.col("scope") != ""
    return tagged_df.withColumn(
        SENSITIVITY_COLUMN,
        fill_not_available(F.when(has_scope, F.col(SENSITIVITY_COLUMN))),
    )


def is_sensitive() -> Column:
    """Return whether a tagged event accesses sensitive data."""
    return F.col(SENSITIVITY_COLUMN) != NOT_AVAILABLE


def tag_zone(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the security zone from the latest entry for the event's ``host``."""
    latest_zones = zones.groupBy(F.col("iphost").alias("host")).agg(
        F.max_by(ZONE_COLUMN, "entry_id").alias(ZONE_COLUMN)
    )
    tagged_df = events.join(latest_zones, "host", "left")
    return tagged_df.select(
        *events.columns, fill_not_available(ZONE_COLUMN).alias(ZONE_COLUMN)
    )


def tag_zone_as_of_poll(
    events: DataFrame, zones: DataFrame, poll_interval: timedelta = MINUTE
) -> DataFrame:
    """Add the latest ``entry_id`` and zone as of the last poll before the event arrived.

    This point-in-time join gives replayed events their original tags. Zone entries are first pruned
    to those in effect at some point between the polls for the earliest and latest arrivals.
    """
    events = materialize(events)
    polled_at = period_start("received_at", poll_interval)
    poll_bounds = events.agg(
        F.unix_micros(F.min(polled_at)), F.unix_micros(F.max(polled_at))
    ).first()
    first_poll, last_poll = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in poll_bounds
    )
    host_window = Window.partitionBy("iphost").orderBy("updated_at", "entry_id")
    zone_intervals = zones.select(
        "iphost",
        "updated_at",
        F.lead("updated_at").over(host_window).alias("_next_edit"),
        F.max(F.struct("entry_id", ZONE_COLUMN)).over(host_window).alias("_newest"),
    )
    valid_to = F.col("_next_edit")
    zone_intervals = zone_intervals.filter(
        (F.col("updated_at") <= last_poll)
        & (valid_to.isNull() | (first_poll < valid_to))
    )
    is_effective = (F.col("updated_at") <= polled_at) & (
        valid_to.isNull() | (polled_at < valid_to)
    )
    tagged_df = events.join(
        zone_intervals, (F.col("host") == F.col("iphost")) & is_effective, "left"
    )
    zone = fill_not_available(f"_newest.{ZONE_COLUMN}").alias(ZONE_COLUMN)
    return tagged_df.select(*events.columns, "_newest.entry_id", zone)


def tag_audit_events(
    events: DataFrame, rules: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add the sensitivity type and security zone used by file-system policies."""
    return tag_zone(tag_by_path(events, rules), zones)
