"""Custom Spark SQL rules for windows, measures and sequences that policies cannot express."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import MINUTE, SECOND
from wardlight.operators.timeline import Timeline
from wardlight.operators.windows import (
    MEASURE_FUNCTIONS,
    to_running_aggregates,
    finalize_measures,
)
from wardlight.sources.messages import encode_message_value
from wardlight.streaming import windows
from wardlight.streaming.views import RunningView, View, WindowedView

ALERT_KEY = ["group_key", "ts", "event_id"]


class Stage(NamedTuple):
    """A rule's view, with the timestamp column and completeness condition for its results."""

    view: View
    time: str
    is_complete: Column
    millis: str | None = None


@dataclass(frozen=True)
class Rule:
    """Filter events by ``where``, window or match them per ``group_by``, and alert on ``having``.

    - ``window``: "sliding_time", "time_batch" or "anchored_batch" over ``size`` seconds,
      "sliding_count" or "count_batch" over ``size`` events, or "cumulative".
    - ``measures``: window aggregates, mapping each name to ``[function, expression]``, such as
      ``{"mean": ["avg", "value"]}``.
    - ``steps``: instead of a window, conditions that events must match in order within ``size``
      seconds. Unless ``overlapping`` is set, each group has one partial match open at a time.
    - ``rising``: instead of a window or steps, an expression that must increase by the amount
      ``by`` in a later event within ``size`` seconds. If ``from_other`` names a column, the later
      event must have a different value in it.
    - ``time``: "ts" for event time, or "received_at" for arrival time.
    - ``dedup_min``: the minimum interval between a group's alerts, in minutes.
    """

    name: str
    where: str = "true"
    group_by: Sequence[str] = ()
    window: str | None = None
    size: int = 1
    measures: Mapping[str, Sequence[str]] = field(default_factory=dict)
    steps: Sequence[str] = ()
    overlapping: bool = True
    rising: str | None = None
    by: float = 1
    from_other: str | None = None
    having: str = "true"
    time: str = "ts"
    dedup_min: int = 0

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z][\w-]*", self.name):
            raise ValueError(f"{self.name!r} is no usable rule name")
        if self.size < 1:
            raise ValueError("size must be positive")
        if sum(map(bool, (self.window, self.steps, self.rising))) > 1:
            raise ValueError("a rule has only one of window, steps and rising")

    @property
    def version(self) -> str:
        """The rule name plus a definition hash, so that an edited rule starts with empty state."""
        definition = json.dumps(asdict(self), sort_keys=True)
        return f"{self.name}-{hashlib.sha256(definition.encode()).hexdigest()[:8]}"

    def stage(self, identity: str, millis: str | None = None) -> Stage:
        """Build the window or pattern stage for events keyed by the integer column ``identity``.

        ``millis`` optionally names the producer's epoch milliseconds column that ``ts`` was derived
        from. Patterns and time-based batches use ``ts``; everything else uses the raw milliseconds,
        regardless of magnitude.
        """
        millis = millis if self.time == "ts" else None
        timeline = Timeline(self.group_by, self.time, [identity])
        exact_timeline = Timeline(
            self.group_by, self.time, [identity], millis=millis, crowded=bool(millis)
        )
        duration = self.size * SECOND
        always_complete = F.lit(True)
        measures = {
            name: (func, F.expr(value)) for name, (func, value) in self.measures.items()
        }
        running_aggs = to_running_aggregates(measures)
        row_aggs = {
            name: MEASURE_FUNCTIONS[func](value)
            for name, (func, value) in measures.items()
        }
        batch_aggs = {
            identity: F.max_by(identity, F.struct(*exact_timeline.order)),
            **row_aggs,
        }

        match self.window:
            case None if self.steps:
                build_pattern_view = (
                    windows.sequence if self.overlapping else windows.attempts
                )
                view = build_pattern_view(
                    timeline, [F.expr(step) for step in self.steps], duration
                )
                return Stage(view, self.time, F.isnotnull("later"))
            case None if self.rising:
                value = F.expr(self.rising)
                threshold = F.lit(self.by)
                view = windows.build_value_increase_view(
                    timeline, value, threshold, duration, self.from_other
                )
                return Stage(view, self.time, always_complete)
            case None:
                view = WindowedView(lambda df: df, self.group_by)
                return Stage(view, self.time, always_complete, millis)
            case "sliding_time":
                view = windows.sliding_time(exact_timeline, duration, **measures)
                return Stage(view, self.time, always_complete, millis)
            case "sliding_count":
                view = windows.sliding_count(exact_timeline, self.size, **row_aggs)
                return Stage(view, self.time, always_complete, millis)
            case "cumulative":
                return Stage(
                    windows.cumulative(exact_timeline, **running_aggs),
                    self.time,
                    always_complete,
                    millis,
                )
            case "time_batch":
                view = windows.build_tumbling_view(timeline, duration, **batch_aggs)
                return Stage(view, "period_start", always_complete)
            case "count_batch":
                view = windows.build_count_batch_view(
                    exact_timeline, self.size, **batch_aggs
                )
                first_millis = millis and f"first_{millis}"
                return Stage(
                    view, f"first_{self.time}", F.col("is_closed"), first_millis
                )
            case "anchored_batch":
                view = windows.build_anchored_batch_view(
                    timeline, duration, **batch_aggs
                )
                return Stage(view, "anchor_ts", F.isnotnull("closed_ts"))
        raise ValueError(f"unknown window {self.window!r}")

    def hits(
        self, results: DataFrame, identity: str, millis: str | None = None
    ) -> DataFrame:
        """Return the stage results that trigger the rule as ``(group_key, ts, event_id, context)``.

        A batch uses its start time and the ID of its last event; a sequence takes both from its
        first step. If ``millis`` is set, the time is also returned in milliseconds as ``ts_ms``.
        """
        stage = self.stage(identity, millis)
        epoch_millis = (
            F.col(stage.millis) if stage.millis else F.unix_millis(stage.time)
        )
        if self.window == "cumulative":
            results = results.withColumns(finalize_measures(self.measures))
        context_columns = [
            name for name in results.columns if not name.startswith(("_", "before__"))
        ]
        return results.filter(stage.is_complete & F.expr(self.having)).select(
            (
                encode_message_value(*self.group_by) if self.group_by else F.lit("{}")
            ).alias("group_key"),
            F.col(stage.time).alias("ts"),
            F.col(identity).alias("event_id"),
            encode_message_value(*context_columns).alias("context"),
            *([epoch_millis.alias("ts_ms")] if millis else []),
        )

    def throttle(self, millis: str | None = None) -> RunningView:
        """Build the view that throttles this rule's hits per group to produce alerts."""
        group_timeline = Timeline(
            ["group_key"], "ts", ["event_id"], millis=millis and "ts_ms"
        )
        return windows.build_throttled_view(group_timeline, self.dedup_min * MINUTE)

    def alerts(
        self, events: DataFrame, identity: str, millis: str | None = None
    ) -> DataFrame:
        """Compute all alerts for a table of already deduplicated events."""
        results = self.stage(identity, millis).view.compute(events.filter(self.where))
        return self.throttle(millis).compute(self.hits(results, identity, millis))


def validate_rules(
    definitions: Sequence[Mapping], events: DataFrame, identity: str
) -> tuple[list[Rule], list[tuple[str, str]]]:
    """Validate each definition against the events with Spark's analyzer, without executing it.

    Returns the valid rules and a ``(definition JSON, error message)`` pair for each invalid one.
    """
    valid_rules, invalid_rules = {}, []
    for definition in definitions:
        try:
            rule = Rule(**definition)
            if rule.name in valid_rules:
                raise ValueError("another rule has this name")
            rule.hits(
                rule.stage(identity).view.compute(events.filter(rule.where)), identity
            )
            rule.throttle()
            valid_rules[rule.name] = rule
        except (PySparkException, AttributeError, TypeError, ValueError) as error:
            invalid_rules.append(
                (json.dumps(definition), str(error).strip().splitlines()[0])
            )
    return list(valid_rules.values()), invalid_rules


def get_expression_error(error: Exception) -> str | None:
    """Return the message if an expression failed on a value; None for storage or other errors."""
    error_match = re.search(
        r"\[[A-Z_.]+\][^\n]*SQLSTATE: (?:22\w{3}|P0001)", str(error)
    )
    return error_match and error_match[0]
