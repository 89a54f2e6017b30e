"""Policy evaluation: match events to stored policies, compute hits, then throttle alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import MINUTE, SECOND, micros, period_start
from wardlight.operators.timeline import Timeline
from wardlight.operators.unions import union_with_source_name
from wardlight.operators.windows import detect_bursts
from wardlight.policies.conditions import (
    Matcher,
    build_condition_matcher,
    field_as_string,
    named_field_as_string,
)
from wardlight.policies.definitions import Application
from wardlight.session import materialize

# Denormalized onto each match, so later steps need no lookup and policy edits are not retroactive.
POLICY_SETTING_COLUMNS = [
    "policy_id",
    "revision_id",
    "window_sec",
    "min_count",
    "alert_dedup_min",
]

_STAGES = ("evaluated", "hits", "alerts")


def build_policy_matcher(
    policies: DataFrame, application: Application, extra_filter: Column | None = None
) -> Matcher:
    """Build a matcher that returns one row per event and matching valid policy of the same site.

    Conditions are ORed within a field and ANDed across fields. ``extra_filter`` is an additional
    predicate on the event and policy columns. Each match contains the event columns, the policy
    settings and the ``group_value`` used as the window's grouping key.
    """
    required_columns = [
        "site",
        "conditions",
        "group_field",
        "modified_at",
        "replaced_at",
        *POLICY_SETTING_COLUMNS,
    ]
    condition_matcher = build_condition_matcher(
        policies.select(required_columns), "revision_id", application.enumerated
    )
    group_value = named_field_as_string("group_field", application.fields).alias(
        "group_value"
    )

    def match(events: DataFrame) -> DataFrame:
        matches = condition_matcher(events)
        if extra_filter is not None:
            matches = matches.filter(extra_filter)
        return matches.select(*POLICY_SETTING_COLUMNS, *events.columns, group_value)

    return match


def match_policies(
    events: DataFrame, policies: DataFrame, application: Application
) -> DataFrame:
    """Match events against policies using :func:`build_policy_matcher`."""
    return build_policy_matcher(policies, application)(events)


def window_length() -> Column:
    """Return a match's window length in microseconds, or null if every match is a hit."""
    return F.col("window_sec") * micros(SECOND)


def alert_throttle_interval() -> Column:
    """Return the minimum interval between a policy's alerts for one user, in microseconds."""
    return F.col("alert_dedup_min") * micros(MINUTE)


def build_window_timeline(application: Application) -> Timeline:
    """Build the window timeline, keyed by revision and group so a policy edit resets counts."""
    return application.timeline("revision_id", "group_value")


def build_alert_timeline(application: Application) -> Timeline:
    """Build the timeline for throttling alerts per revision and user; a missing user is "NA"."""
    return application.timeline("revision_id", "alert_user")


def compute_hits_from_matches(
    matches: DataFrame, application: Application
) -> DataFrame:
    """Return the matches that qualify as hits, each with its window's match count ``n``."""
    has_window = F.col("window_sec").isNotNull()
    timeline = build_window_timeline(application)
    windowed_hits = detect_bursts(
        matches.filter(has_window), timeline, window_length(), F.col("min_count"), "n"
    )
    unwindowed_hits = matches.filter(~has_window).withColumn("n", F.lit(1).cast("long"))
    return windowed_hits.unionByName(unwindowed_hits).withColumn(
        "alert_user", field_as_string("user_name")
    )


def compute_policy_hits(
    events: DataFrame, policies: DataFrame, application: Application
) -> DataFrame:
    """Compute all policy hits in ``events``. Redelivered events are deduplicated after matching."""
    matches = match_policies(materialize(events), policies, application).distinct()
    return compute_hits_from_matches(materialize(matches), application)


def by_stage(events: DataFrame, hits: DataFrame, alerts: DataFrame) -> DataFrame:
    """Union a monitor's events, hits and alerts, labeling each row with its ``stage``."""
    stages = dict(zip(_STAGES, (events, hits, alerts)))
    return union_with_source_name(stages, "stage").select(
        "stage", "policy_id", "site", "ts"
    )


def compute_minute_counters(stages: DataFrame, policies: DataFrame) -> DataFrame:
    """Count ``evaluated``, ``hits`` and ``alerts`` per policy and minute with events at its site."""
    minute = period_start("ts", MINUTE).alias("minute_start")
    counts = stages.groupBy("policy_id", "site", minute).agg(
        *(F.count_if(F.col("stage") == name).alias(name) for name in _STAGES)
    )
    return (
        counts.filter(F.col("evaluated") > 0)
        .select("site", "minute_start", "evaluated")
        .join(policies.select("policy_id", "site"), "site")
        .join(counts.drop("evaluated"), ["policy_id", "minute_start", "site"], "left")
        .fillna(0, ["hits", "alerts"])
    )
