"""Micro-batch processing shared by all policy monitors."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.policies import definitions, evaluation
from wardlight.policies.conditions import Matcher
from wardlight.policies.definitions import ACTIVE, INVALID, Application
from wardlight.sources.inputs import read_table
from wardlight.sources.quarantine import quarantining
from wardlight.streaming.runner import StreamRun
from wardlight.streaming.views import WindowedView
from wardlight.streaming.windows import build_throttled_view


class PolicyMonitor:
    """Processes micro-batches of one application's events into ``hits`` and throttled ``alerts``.

    The policy table is reloaded for every batch, and invalid policies are reported. Callers should
    pass materialized events. Only matches are persisted, so deduplication happens on the matches.
    """

    def __init__(self, runner: StreamRun, application: Application, policies: str):
        self._run = runner
        self._application = application
        self._policies = policies
        self._prefix = f"{runner.output}/{application.name}"
        key_columns = ["policy_id", *application.identity]
        self.matches = runner.stage(f"{application.name}_matches", key_columns)
        self.hits = runner.result(f"{application.name}_hits", key_columns)
        self.alerts = runner.result(f"{application.name}_alerts", key_columns)

    def revisions(self, status: str, only_newest: bool = True) -> DataFrame:
        """Load the application's currently stored policy revisions with the given status."""
        stored_df = read_table(self._run.spark, self._policies, "alert_policies")
        validate = (
            definitions.newest_revisions if only_newest else definitions.check_revisions
        )
        validated_df = validate(stored_df, [self._application])
        return definitions.filter_by_status(validated_df, self._application, status)

    def quarantining(
        self, rejects: DataFrame, batch_id: int
    ) -> AbstractContextManager[None]:
        """Write rejected input to quarantine while the ``with`` block runs."""
        return quarantining(rejects, f"{self._prefix}_quarantine", batch_id)

    def matcher(self) -> Matcher:
        """Load the latest active policies and build a matcher for one batch."""
        return evaluation.build_policy_matcher(
            self.revisions(ACTIVE), self._application
        )

    def raise_alerts(
        self,
        events: DataFrame,
        batch_id: int,
        retractions: DataFrame | None = None,
        matcher: Matcher | None = None,
    ) -> None:
        """Evaluate events against the latest policies, apply ``retractions`` and update alerts.

        A job can build the ``matcher`` in advance while it waits for its events.
        """
        matches = (matcher or self.matcher())(events)
        if retractions is not None:
            retractions = retractions.select("ts", *self._application.identity)
        self._count(matches, batch_id, retractions)
        view = build_throttled_view(
            evaluation.build_alert_timeline(self._application),
            evaluation.alert_throttle_interval(),
        )
        view.refresh(self.hits, self.alerts, batch_id)

    def count_hits_as_received(self, events: DataFrame, batch_id: int) -> None:
        """Evaluate each event against the policy revisions in effect as of its ``received_at``."""
        received_at = F.col("received_at")
        replaced_at = F.col("replaced_at")
        is_effective = (received_at >= F.col("modified_at")) & (
            replaced_at.isNull() | (received_at < replaced_at)
        )
        revisions = self.revisions(ACTIVE, only_newest=False)
        matches = evaluation.build_policy_matcher(
            revisions, self._application, is_effective
        )(events)
        self._count(matches, batch_id)

    def _count(
        self, matches: DataFrame, batch_id: int, retractions: DataFrame | None = None
    ) -> None:
        with quarantining(
            self.revisions(INVALID), f"{self._prefix}_invalid_policies", batch_id
        ):
            self.matches.append_new(matches, batch_id, retractions)
        view = WindowedView(
            lambda df: evaluation.compute_hits_from_matches(df, self._application),
            evaluation.build_window_timeline(self._application).keys,
            before=evaluation.window_length(),
        )
        view.refresh(self.matches, self.hits, batch_id)
