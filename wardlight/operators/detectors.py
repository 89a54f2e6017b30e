"""Pluggable detectors: user-defined logic that evaluates each key's events in order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.ranking import earliest_per_key
from wardlight.operators.running import (
    running_count,
    previous_row,
    with_running_aggregates,
)
from wardlight.operators.timeline import Timeline

Detector = Callable[[DataFrame, Timeline], DataFrame]


class DetectorRegistry:
    """Registry of detectors, keyed by policy type."""

    def __init__(self):
        self._by_type: dict[str, Detector] = {}

    def register(self, policy_type: str, detector: Detector) -> None:
        """Register a function that takes events and their timeline and returns findings."""
        if policy_type in self._by_type:
            raise ValueError(f"policy type {policy_type!r} already has a detector")
        self._by_type[policy_type] = detector

    def run(
        self, policy_type: str, events_df: DataFrame, timeline: Timeline
    ) -> DataFrame:
        """Run the detector registered for a policy type and return its findings."""
        if policy_type not in self._by_type:
            raise ValueError(
                f"no detector for {policy_type!r}; known: {sorted(self._by_type)}"
            )
        return self._by_type[policy_type](events_df, timeline)


def new_value_detector(field: str) -> Detector:
    """Build a detector that flags the first occurrence of each ``field`` value within a key.

    A key's first event is not flagged. Findings include ``previous_value``, from the preceding
    event, and ``known_values``, the number of distinct values seen earlier. Known values are held
    in a DataFrame rather than in per-key memory, so their number can be unbounded.
    """

    def detect(events_df: DataFrame, timeline: Timeline) -> DataFrame:
        previous = F.col("_before")
        transitions_df = with_running_aggregates(
            events_df, timeline, _before=previous_row(timeline, field)
        ).filter(previous.isNull() | ~previous[field].eqNullSafe(F.col(field)))
        first_seen_df = earliest_per_key(
            transitions_df, [*timeline.keys, field], timeline.order
        )
        counted_df = with_running_aggregates(
            first_seen_df, timeline, known_values=running_count(exclusive=True)
        )
        return counted_df.filter(previous.isNotNull()).select(
            *events_df.columns, previous[field].alias("previous_value"), "known_values"
        )

    return detect
