"""Match command patterns against a stream of audit log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.functions.times import SECOND
from wardlight.logs.commands import (
    SESSION_KEYS,
    SESSION_TIMELINE,
    CommandPattern,
    get_completed_commands,
)
from wardlight.streaming.runner import StreamRun
from wardlight.streaming.views import RunningView, WindowedView


class CommandReassembler:
    """Maintains the state of one pattern. A late step can complete, update or retract a command."""

    def __init__(self, runner: StreamRun, pattern: CommandPattern):
        self._pattern = pattern
        self._steps = runner.journal(f"steps_{pattern.version}", ["line_id", "key"])
        self._attempts = runner.stage(f"attempts_{pattern.version}", ["line_id"])
        max_duration = pattern.within_sec * SECOND
        if pattern.takes_turns:
            self._view = RunningView(
                pattern.attempts,
                SESSION_TIMELINE.keys,
                SESSION_TIMELINE.order,
                memory=max_duration,
            )
        else:
            self._view = WindowedView(
                pattern.attempts, SESSION_KEYS, after=max_duration
            )

    def advance(self, lines_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of raw or already parsed log lines."""
        self._steps.append_new(self._pattern.candidates(lines_df), batch_id)
        self._view.refresh(self._steps, self._attempts, batch_id)

    def has_changes(self, batch_id: int) -> bool:
        """Return whether a batch may have inserted or retracted any command."""
        return self._attempts.has_changes(batch_id)

    def added(self, batch_id: int) -> DataFrame:
        """Return the commands inserted by a batch."""
        return get_completed_commands(self._attempts.added(batch_id))

    def withdrawn(self, batch_id: int) -> DataFrame:
        """Return the commands retracted by a batch."""
        return get_completed_commands(self._attempts.withdrawn(batch_id))
