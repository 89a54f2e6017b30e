"""Evaluation of stored metric rules: conditions, a formula, and one of five window types.

Rule settings are carried as columns on each match, so one query plan per window family handles
all rules.
"""

from __future__ import annotations

import operator
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.formulas import compile_comparison
from wardlight.functions.numbers import is_finite
from wardlight.functions.times import MINUTE, SECOND, micros, period_start
from wardlight.operators.running import running_count, with_running_aggregates
from wardlight.operators.timeline import Timeline
from wardlight.operators.windows import MEASURE_FUNCTIONS, sliding_time_window
from wardlight.policies.conditions import (
    condition_error_checks,
    build_condition_matcher,
    named_field_as_string,
)
from wardlight.policies.definitions import ACTIVE, add_validation_status
from wardlight.session import materialize, measured
from wardlight.sources.parsed import first_failure_reason
from wardlight.streaming.views import RunningView, WindowedView
from wardlight.streaming.windows import build_throttled_view

FIELDS = ("metric", "host", "cluster", "component")
TIME_WINDOW_KINDS = ("event_slide", "arrival_slide", "arrival_batch")
COUNT_WINDOW_KINDS = ("length_slide", "length_batch")
# Group key for rules without a group-by field.
GLOBAL_GROUP_KEY = "all"

_COMPARISONS = {
    ">": operator.gt,
    "<": operator.lt,
    ">=": operator.ge,
    "<=": operator.le,
    "==": operator.eq,
}
_RULE_SETTING_COLUMNS = [
    "window_kind",
    "window_size",
    "measure",
    "compare_op",
    "threshold",
    "alert_dedup_min",
]
_GROUP_TIMELINE = Timeline(["rule_id", "version", "group_key"], "ts", ["event_id"])


class MetricRules:
    """Validated metric rules. ``checked`` holds each rule's ``status`` and failure ``reason``."""

    def __init__(self, rules: DataFrame):
        rules = measured(rules)
        formulas = (
            formula
            for (formula,) in rules.select("formula").dropna().distinct().collect()
        )
        compiled = {
            formula: compile_comparison(formula, F.col("value")) for formula in formulas
        }
        self._formulas = {
            formula: predicate
            for formula, predicate in compiled.items()
            if predicate is not None
        }
        has_valid_window = (
            F.col("window_kind").isin(*TIME_WINDOW_KINDS, *COUNT_WINDOW_KINDS)
            & (F.col("window_size") > 0)
            & is_finite("threshold")
            & F.col("measure").isin(*MEASURE_FUNCTIONS)
            & F.col("compare_op").isin(*_COMPARISONS)
        )
        reason = first_failure_reason(
            **condition_error_checks(lambda field: field.isin(*FIELDS)),
            formula=F.col("formula").isNotNull()
            & ~F.col("formula").isin(list(self._formulas)),
            group=~F.col("group_field").isin(*FIELDS),
            window=F.col("window_kind").isNotNull()
            & ~has_valid_window.eqNullSafe(True),
        )
        self.checked = add_validation_status(rules, reason)

    def evaluate(self, readings: DataFrame) -> DataFrame:
        """Return one row per reading and active rule whose conditions it matches.

        ``holds`` is the formula result, or null on division by zero. ``ts`` is the event time or
        arrival time, depending on the rule. Editing a rule changes its ``version``, which resets
        its state.
        """
        definition = F.to_json(
            F.struct("conditions", "formula", "group_field", *_RULE_SETTING_COLUMNS)
        )
        active_rules = self.checked.filter(F.col("status") == ACTIVE)
        active_rules = active_rules.withColumn("version", F.xxhash64(definition))
        group_key = F.coalesce(
            named_field_as_string("group_field", FIELDS), F.lit(GLOBAL_GROUP_KEY)
        )
        formula_result = F.when(F.col("formula").isNull(), True)
        for formula, predicate in self._formulas.items():
            formula_result = formula_result.when(F.col("formula") == formula, predicate)
        uses_arrival_time = F.col("window_kind").startswith("arrival")
        return build_condition_matcher(active_rules, "rule_id")(readings).select(
            "rule_id",
            "version",
            group_key.alias("group_key"),
            "event_id",
            "site",
            F.when(uses_arrival_time, F.col("received_at"))
            .otherwise(F.col("ts"))
            .alias("ts"),
            "value",
            *_RULE_SETTING_COLUMNS,
            formula_result.alias("holds"),
        )


def is_count_window() -> Column:
    """Return whether a match uses a count-based window; false if time-based or unwindowed."""
    return F.col("window_kind").isin(*COUNT_WINDOW_KINDS).eqNullSafe(True)


def build_time_window_view() -> WindowedView:
    """Build the view of hits for time-based and unwindowed rules.

    A batch (tumbling) window reports its hit on its last reading.
    """
    return WindowedView(
        _compute_time_window_hits,
        _GROUP_TIMELINE.keys,
        before=_window_length_micros(),
        after=_window_length_micros(),
    )


def build_count_window_view() -> RunningView:
    """Build the view of all count-window matches; ``measured`` is null mid-batch."""
    return RunningView(
        _compute_count_windows,
        _GROUP_TIMELINE.keys,
        _GROUP_TIMELINE.order,
        needs_from=["first_ts", "first_id"],
    )


def build_alert_view() -> RunningView:
    """Build the view that throttles hits per rule and group."""
    return build_throttled_view(
        _GROUP_TIMELINE, F.col("alert_dedup_min") * micros(MINUTE)
    )


def all_hits(time_hits: DataFrame, length_windows: DataFrame) -> DataFrame:
    """Union the hits from the time-window and count-window views."""
    return time_hits.unionByName(
        length_windows.filter(_is_hit()).select(time_hits.columns)
    )


def _window_length_micros() -> Column:
    return F.when(
        F.col("window_kind").isNotNull(), F.col("window_size") * micros(SECOND)
    )


def _is_hit() -> Column:
    op = F.col("compare_op")
    operands = (F.col("measured"), F.col("threshold"))
    return F.coalesce(
        *(
            F.when(op == symbol, compare(*operands))
            for symbol, compare in _COMPARISONS.items()
        )
    )


def _selected_measure() -> Column:
    branches = (
        F.when(F.col("measure") == name, F.col(name)) for name in MEASURE_FUNCTIONS
    )
    return F.coalesce(*branches)


def _aggregate_sliding_window(
    matches: DataFrame, timeline: Timeline, length: Column, **extra_aggregates: tuple
) -> DataFrame:
    measures = {name: (name, F.col("value")) for name in MEASURE_FUNCTIONS}
    return sliding_time_window(
        matches, timeline, length, **measures, **extra_aggregates
    )


def _compute_time_window_hits(matches: DataFrame) -> DataFrame:
    window_kind = F.col("window_kind")
    measure = _selected_measure().alias("measured")
    sliding_df = _aggregate_sliding_window(
        matches.filter(window_kind != "arrival_batch"),
        _GROUP_TIMELINE,
        _window_length_micros(),
    )
    tumbling_df = (
        matches.filter(window_kind == "arrival_batch")
        .groupBy(
            *_GROUP_TIMELINE.keys,
            "measure",
            period_start("ts", _window_length_micros()),
        )
        .agg(
            F.max_by(
                F.struct(*matches.columns), F.struct(*_GROUP_TIMELINE.order)
            ).alias("_last"),
            *(
                agg_func("value").alias(name)
                for name, agg_func in MEASURE_FUNCTIONS.items()
            ),
        )
    )
    windowed_df = sliding_df.select(*matches.columns, measure).union(
        tumbling_df.select("_last.*", measure)
    )
    unwindowed_df = matches.filter(window_kind.isNull()).withColumn(
        "measured", F.col("value")
    )
    return windowed_df.filter(_is_hit()).union(unwindowed_df)


def _compute_count_windows(matches: DataFrame) -> DataFrame:
    """Compute count-based windows as sliding time windows over a logical clock.

    The clock advances one tick per reading and skips a full window after each batch.
    """
    window_size = F.col("window_size").cast("long")
    is_batch = F.col("window_kind") == "length_batch"
    row_index = F.col("_number") - 1
    tick = F.when(is_batch, 2 * row_index - row_index % window_size).otherwise(
        row_index
    )
    # The sliding window reads its input twice; materialize to avoid recomputing the row numbers.
    numbered_df = materialize(
        with_running_aggregates(matches, _GROUP_TIMELINE, _number=running_count())
    )
    windowed_df = _aggregate_sliding_window(
        numbered_df.withColumn("_tick", F.timestamp_micros(tick)),
        replace(_GROUP_TIMELINE, time="_tick", slice_width=SECOND),
        window_size,
        _first=("min", F.struct(*_GROUP_TIMELINE.order)),
    )
    return windowed_df.select(
        *matches.columns,
        F.when(~is_batch | (F.col("count") == window_size), _selected_measure()).alias(
            "measured"
        ),
        F.col("_first.ts").alias("first_ts"),
        F.col("_first.event_id").alias("first_id"),
    )
