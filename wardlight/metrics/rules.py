"""Standard health rules for cluster metrics. All expect deduplicated, finite readings."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import drop_fraction
from wardlight.functions.times import HOUR, MINUTE, floor_to_multiple, micros
from wardlight.metrics.series import SERIES_TIMELINE
from wardlight.operators.filters import label_matching_rows
from wardlight.operators.ranking import earliest_per_key
from wardlight.operators.sequences import match_first_increase
from wardlight.operators.timeline import (
    BLOCK_COLUMN,
    Timeline,
    assign_overlapping_blocks,
)
from wardlight.operators.windows import tumbling_window, join_window_measures

# Metric names published by NameNodes and ResourceManagers.
MISSING_BLOCKS = "hadoop.namenode.dfs.missingblocks"
LAST_CHECKPOINT = "hadoop.namenode.dfs.lastcheckpointtime"
SAFE_MODE = "hadoop.namenode.fsnamesystemstate.fsstate"
CAPACITY_USED = "hadoop.namenode.fsnamesystemstate.capacityused"
LIVE_DATA_NODES = "hadoop.namenode.fsnamesystemstate.numlivedatanodes"
FAILOVER_STATE = "hadoop.namenode.fsnamesystem.hastate"
JOURNAL_POSITION = "hadoop.namenode.journaltransaction.lastappliedorwrittentxid"
CALL_QUEUE = "hadoop.namenode.rpc.callqueuelength"
ACTIVE_NAME_NODES = "hadoop.namenode.hastate.active.count"
ACTIVE_MANAGERS = "hadoop.resourcemanager.hastate.active.count"

THRESHOLD_METRICS = (
    MISSING_BLOCKS,
    SAFE_MODE,
    CAPACITY_USED,
    LAST_CHECKPOINT,
    ACTIVE_NAME_NODES,
    ACTIVE_MANAGERS,
)

ALERT_THROTTLE_INTERVAL = 10 * MINUTE
CHECKPOINT_MAX_AGE = 5 * HOUR
FAILOVER_WINDOW = 10 * MINUTE
NODE_DROP, NODE_DROP_WITHIN = 5, 5 * MINUTE
JOURNAL_LEAD, JOURNAL_WITHIN = 100, 5 * MINUTE

CLUSTER_TIMELINE = Timeline(["site", "cluster"], "ts", ["event_id"])


def threshold_rules() -> dict[str, Column]:
    """Return the per-reading alert conditions, keyed by rule name."""
    metric, value = F.col("metric"), F.col("value")
    checkpoint_age = F.unix_micros("ts") - drop_fraction(value) * 1000
    return {
        "missing_blocks": (metric == MISSING_BLOCKS) & (value >= 1),
        "safe_mode": (metric == SAFE_MODE)
        & (value >= 1)
        & (F.col("component") == "namenode"),
        "capacity_used": (metric == CAPACITY_USED) & (value >= 1),
        "stale_checkpoint": (metric == LAST_CHECKPOINT)
        & (checkpoint_age > micros(CHECKPOINT_MAX_AGE)),
        "no_active_namenode": (metric == ACTIVE_NAME_NODES) & (value == 0),
        "many_active_namenodes": (metric == ACTIVE_NAME_NODES) & (value > 1),
        "no_active_manager": (metric == ACTIVE_MANAGERS) & (value == 0),
        "many_active_managers": (metric == ACTIVE_MANAGERS) & (value > 1),
    }


def find_threshold_violations(readings: DataFrame) -> DataFrame:
    """Return one row per reading and violated threshold rule."""
    monitored_df = readings.filter(F.col("metric").isin(*THRESHOLD_METRICS))
    violations_df = label_matching_rows(monitored_df, threshold_rules(), "rule_name")
    return violations_df.select(
        "rule_name", "event_id", "site", "host", "metric", "ts", "value"
    )


def sudden_changes(readings: DataFrame) -> DataFrame:
    """Pair each reading with the first later one that shows a failover or a drop in DataNodes."""

    def build_rule(
        rule_name: str, sign: int, min_change: int, window: timedelta
    ) -> Column:
        return F.struct(
            F.lit(rule_name).alias("rule_name"),
            F.lit(sign).alias("sign"),
            F.lit(min_change).alias("by"),
            micros(window).alias("within"),
        )

    # Detect a state change by matching both an increase and a decrease, then keeping the earlier.
    failover_rules = F.array(
        *(build_rule("ha_flip", sign, 1, FAILOVER_WINDOW) for sign in (1, -1))
    )
    node_drop_rules = F.array(build_rule("node_drop", -1, NODE_DROP, NODE_DROP_WITHIN))
    metric = F.col("metric")
    monitored_df = readings.select(
        "*",
        F.inline(
            F.when(metric == FAILOVER_STATE, failover_rules).when(
                metric == LIVE_DATA_NODES, node_drop_rules
            )
        ),
    )
    pairs_df = match_first_increase(
        monitored_df,
        replace(SERIES_TIMELINE, keys=[*SERIES_TIMELINE.keys, "sign"]),
        F.col("sign") * drop_fraction(F.col("value")),
        F.col("by"),
        max(FAILOVER_WINDOW, NODE_DROP_WITHIN),
    )
    is_within_window = F.unix_micros("second.ts") - F.unix_micros("first.ts") <= F.col(
        "first.within"
    )
    changes_df = pairs_df.filter(is_within_window).select(
        "first.rule_name",
        F.col("first.event_id").alias("first_id"),
        F.col("second.event_id").alias("second_id"),
        "first.site",
        "first.host",
        "second.ts",
        F.col("first.value").alias("old_value"),
        F.col("second.value").alias("new_value"),
    )
    return earliest_per_key(changes_df, ["rule_name", "first_id"], ["ts", "second_id"])


def journal_lags(positions: DataFrame) -> DataFrame:
    """Pair each journal position with the first later one from another NameNode that is ahead.

    The later position must lead by at least ``JOURNAL_LEAD`` and occur within ``JOURNAL_WITHIN``.
    """
    txid = drop_fraction(F.col("value"))
    pairs_df = match_first_increase(
        positions, CLUSTER_TIMELINE, txid, F.lit(JOURNAL_LEAD), JOURNAL_WITHIN, "host"
    )
    return pairs_df.select(
        F.col("first.event_id").alias("first_id"),
        F.col("second.event_id").alias("second_id"),
        "first.site",
        "first.cluster",
        F.col("first.host").alias("behind_host"),
        F.col("second.host").alias("ahead_host"),
        F.col("first.value").alias("behind_txid"),
        F.col("second.value").alias("ahead_txid"),
        "second.ts",
    )


def journal_gaps(positions: DataFrame) -> DataFrame:
    """For each reading, find the other NameNodes that lag its host by more than ``JOURNAL_LEAD``.

    Hosts are compared on their maximum journal position over the trailing ``JOURNAL_WITHIN``.
    """
    max_measure = ("max", F.col("value"))
    own_max_df = join_window_measures(
        positions.select("event_id", *CLUSTER_TIMELINE.keys, "host", "ts"),
        positions,
        replace(CLUSTER_TIMELINE, keys=[*CLUSTER_TIMELINE.keys, "host"]),
        JOURNAL_WITHIN,
        own_max=max_measure,
    )

    # Prune candidates to hosts whose minimum in the reading's time block is low enough for a gap.
    peers_df = positions.withColumnRenamed("host", "other_host")
    block_width = micros(JOURNAL_WITHIN)
    block_min_df = (
        assign_overlapping_blocks(
            peers_df, CLUSTER_TIMELINE.clock, block_width, block_width
        )
        .groupBy(*CLUSTER_TIMELINE.keys, BLOCK_COLUMN, "other_host")
        .agg(F.min("value").alias("lowest"))
    )
    candidates_df = (
        own_max_df.withColumn(
            BLOCK_COLUMN, floor_to_multiple(CLUSTER_TIMELINE.clock, block_width)
        )
        .join(block_min_df, [*CLUSTER_TIMELINE.keys, BLOCK_COLUMN])
        .filter(F.col("other_host") != F.col("host"))
        .filter(F.col("own_max") - F.col("lowest") > JOURNAL_LEAD)
        .select(
            "event_id", "other_host", *CLUSTER_TIMELINE.keys, "host", "ts", "own_max"
        )
    )
    peer_timeline = replace(
        CLUSTER_TIMELINE, keys=[*CLUSTER_TIMELINE.keys, "other_host"]
    )
    joined_df = join_window_measures(
        candidates_df, peers_df, peer_timeline, JOURNAL_WITHIN, other_max=max_measure
    )
    gaps_df = joined_df.withColumn("gap", F.col("own_max") - F.col("other_max"))
    return gaps_df.filter(F.col("gap") > JOURNAL_LEAD)


def minute_peaks(readings: DataFrame) -> DataFrame:
    """Return the maximum reading per cluster and minute."""
    return tumbling_window(readings, CLUSTER_TIMELINE, MINUTE, peak=F.max("value"))


def sustained_peaks(peaks: DataFrame, limit: float = 100) -> DataFrame:
    """Return the ten-minute windows where a cluster's average per-minute peak exceeds ``limit``."""
    windows_df = tumbling_window(
        peaks,
        replace(CLUSTER_TIMELINE, time="period_start"),
        10 * MINUTE,
        peak_count=F.count("*"),
        avg_peak=F.avg("peak"),
        min_peak=F.min("peak"),
    )
    return windows_df.filter(F.col("avg_peak") > limit)
