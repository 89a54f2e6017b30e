"""Sensitivity labeling for file, table and column catalogs, and sensitive access reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.patterns import anchor_pattern
from wardlight.functions.text import fill_not_available
from wardlight.functions.times import utc_day
from wardlight.operators.unions import union_with_source_name
from wardlight.policies import tagging
from wardlight.policies.tagging import (
    SENSITIVITY_COLUMN,
    tag_by_pattern,
    filter_rules_by_kind,
)

# Hierarchy separator in resource names, by resource kind.
SEPARATORS = {"hdfs": "/", "hive": "/", "hbase": ":"}


def _parent_prefixes(separator: str) -> Column:
    """Return every prefix of a rule's resource that is followed by ``separator``."""
    parts = F.split("resource", separator)
    parent_parts = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(
        parent_parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), separator)
    )


def _with_child_types(labeled: DataFrame, descendant_rules: DataFrame) -> DataFrame:
    """Add ``child_types`` by joining on exploded parent paths, avoiding a prefix test per rule."""
    types_by_parent = descendant_rules.groupBy(
        "site", F.col("parent").alias("resource")
    ).agg(F.sort_array(F.collect_set(SENSITIVITY_COLUMN)).alias("child_types"))
    child_types = F.coalesce("child_types", F.array().cast("array<string>")).alias(
        "child_types"
    )
    joined = labeled.join(types_by_parent, ["site", "resource"], "left")
    return joined.select(*labeled.columns, child_types)


def label_files(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each path with its ``sensitivity_type`` and its descendants' ``child_types``."""
    files = filter_rules_by_kind(catalog, "hdfs")
    rules = filter_rules_by_kind(rules, "hdfs")
    direct_labels = rules.groupBy("site", "resource").agg(
        F.min_by(SENSITIVITY_COLUMN, "rule_id").alias(SENSITIVITY_COLUMN)
    )
    labeled = files.join(direct_labels, ["site", "resource"], "left").select(
        *files.columns, SENSITIVITY_COLUMN
    )

    # A directory may be listed with or without a trailing slash.
    without_slash = F.filter(
        _parent_prefixes("/"), lambda parent: ~parent.endswith("/")
    )
    with_slash = F.transform(
        _parent_prefixes("/"), lambda parent: F.concat(parent, F.lit("/"))
    )
    descendant_rules = rules.withColumn(
        "parent", F.explode(F.concat(without_slash, with_slash))
    )
    return _with_child_types(
        labeled, descendant_rules.filter(F.col("parent") != F.col("resource"))
    )


def label_tables(catalog: DataFrame, rules: DataFrame, kind: str) -> DataFrame:
    """Label "hive" or "hbase" entries like ``label_files``, using rules as full-match regexes."""
    rules = filter_rules_by_kind(rules, kind)
    pattern = anchor_pattern(F.col("resource"))
    labeled = tag_by_pattern(
        filter_rules_by_kind(catalog, kind), "resource", rules, pattern
    )
    descendant_rules = rules.withColumn(
        "parent", F.explode(_parent_prefixes(SEPARATORS[kind]))
    )
    matches_parent = F.regexp_like("parent", pattern).eqNullSafe(True)
    return _with_child_types(labeled, descendant_rules.filter(~matches_parent))


def sensitive_access_report(
    audit_events: DataFrame,
    hive_accesses: DataFrame,
    hbase_events: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Aggregate access counts and times by application, site, day, user and sensitivity type.

    Events may contain duplicates. Deduplication runs after tagging, which is far more selective.
    """

    def select_sensitive(
        tagged: DataFrame, id_column: str, resource_column: str, is_refused: Column
    ) -> DataFrame:
        return tagged.filter(tagging.is_sensitive()).select(
            F.col(id_column).cast("string").alias("identity"),
            "site",
            "ts",
            fill_not_available("user_name").alias("user_name"),
            SENSITIVITY_COLUMN,
            F.col(resource_column).alias("resource"),
            is_refused.alias("is_refused"),
        )

    tagged_hdfs = tagging.tag_by_path(audit_events, rules)
    tagged_hive = tagging.tag_hive_accesses(hive_accesses, rules)
    tagged_hbase = tagging.tag_hbase_events(hbase_events, rules)
    accesses_by_application = {
        "hdfs": select_sensitive(tagged_hdfs, "line_id", "src", ~F.col("allowed")),
        "hive": select_sensitive(tagged_hive, "job_id", "resource", F.lit(False)),
        "hbase": select_sensitive(
            tagged_hbase, "line_id", "scope", F.col("status") == "denied"
        ),
    }
    return (
        union_with_source_name(accesses_by_application, "application")
        .distinct()
        .groupBy(
            "application",
            "site",
            utc_day("ts").alias("access_day"),
            "user_name",
            SENSITIVITY_COLUMN,
        )
        .agg(
            F.count("*").alias("accesses"),
            F.count_if("is_refused").alias("refused"),
            F.count_distinct("resource").alias("resources"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
