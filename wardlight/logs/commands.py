"""Reconstruct user-level commands from audit events using declarative patterns."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from pathlib import Path
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import SECOND, micros
from wardlight.logs.hdfs_audit import EVENT_COLUMNS, parse_events_containing
from wardlight.operators.sequences import match_non_overlapping_sequence, match_sequence
from wardlight.operators.timeline import Timeline

SESSION_KEYS = ["site", "user_name", "host"]
SESSION_TIMELINE = Timeline([*SESSION_KEYS, "key"], "ts", ["line_id"])

# The command columns that a pattern may override, and their types.
_FIELD_TYPES = dict.fromkeys(["user_name", "host", "src", "dst"], "string") | {
    "allowed": "boolean"
}


@dataclass(frozen=True)
class PatternStep:
    """Matches an event that satisfies ``where`` and whose ``key`` has the value of ``equals``.

    All three are Spark SQL expressions, and ``equals`` refers to earlier steps. By default the step
    uses the pattern's key, which must equal the first step's key.
    """

    where: str
    key: str | None = None
    equals: str = "a.key"


@dataclass(frozen=True)
class CommandPattern:
    """An ordered sequence of steps by one user on one host, within ``within_sec`` of the first.

    Steps are aliased ``a``, ``b`` and so on. Each is the first matching event after the previous
    step; a null key never matches. The resulting command has the pattern's name as ``cmd`` and
    takes its other columns from the first step, unless ``fields`` overrides them with expressions
    such as ``"b.dst"`` or with constants.

    - ``overlapping``: if false, each key has at most one partial match in progress at a time.
    - ``origin``: distinguishes commands that start at the same line; defaults to the name.
    - ``mentions``: substring prefilter applied before parsing; each step's line must contain one.
    """

    name: str
    steps: Sequence[PatternStep]
    key: str = "''"
    fields: Mapping[str, str] = field(default_factory=dict)
    within_sec: int = 3600
    overlapping: bool = True
    origin: str | None = None
    mentions: Sequence[str] = ()

    def __post_init__(self):
        if not 0 < len(self.steps) <= len(ascii_lowercase) or self.within_sec < 1:
            raise ValueError(
                f"{self.name} needs 1 to 26 steps and a positive time limit"
            )
        if unknown_fields := self.fields.keys() - _FIELD_TYPES.keys():
            raise ValueError(f"{self.name} cannot set {sorted(unknown_fields)}")
        if self.takes_turns and any(
            step.equals != PatternStep.equals for step in self.steps
        ):
            raise ValueError(
                f"{self.name} is not overlapping, so all its steps must share a key"
            )

    @property
    def takes_turns(self) -> bool:
        """Whether a partial match in progress blocks another from starting."""
        return len(self.steps) > 1 and not self.overlapping

    @property
    def version(self) -> str:
        """A hash of the pattern definition, used to version its state."""
        return hashlib.sha256(
            json.dumps(asdict(self), sort_keys=True).encode()
        ).hexdigest()[:12]

    def candidates(self, lines: DataFrame) -> DataFrame:
        """Return one row per event and ``key``, with the matching step indices in ``fits``."""
        keys = [
            F.when(F.expr(step.where), F.expr(step.key or self.key))
            for step in self.steps
        ]
        keys = [key.cast("string") for key in keys]
        step_indices = F.array(
            *(F.when(key == F.col("key"), i) for i, key in enumerate(keys))
        )
        events = parse_events_containing(lines, *self.mentions).select(EVENT_COLUMNS)
        keyed = events.withColumn("key", F.explode(F.array_distinct(F.array(*keys))))
        return keyed.filter("key IS NOT NULL").withColumn(
            "fits", F.array_compact(step_indices)
        )

    def attempts(self, candidates: DataFrame) -> DataFrame:
        """Return the start of each match attempt with its ``command``, or null if incomplete."""
        events = candidates.withColumn("event", F.struct(*EVENT_COLUMNS, "key"))
        conditions = [F.array_contains("fits", i) for i in range(len(self.steps))]
        aliases = ascii_lowercase[: len(self.steps)]
        if self.takes_turns:
            sequences = match_non_overlapping_sequence(
                events,
                SESSION_TIMELINE,
                conditions,
                self.within_sec * SECOND,
                ["event"],
            )
            later_steps = (
                F.get("later", i)["event"].alias(name)
                for i, name in enumerate(aliases[1:])
            )
            matches = sequences.select(F.col("event").alias("a"), *later_steps)
        else:
            matches = events.filter(conditions[0]).select(F.col("event").alias("a"))
            for step, condition in zip(self.steps[1:], conditions[1:]):
                matches = self._extend(matches, events.filter(condition), step)
        command = F.when(F.col(aliases[-1]).isNotNull(), self.command())
        start_columns = (
            f"a.{name}" for name in (*SESSION_TIMELINE.keys, *SESSION_TIMELINE.order)
        )
        return matches.select(*start_columns, command.alias("command"))

    def command(self) -> Column:
        """Build the command struct from the step columns ``a``, ``b`` and so on."""
        columns = {name: F.col("a")[name] for name in EVENT_COLUMNS}
        columns |= {
            name: F.expr(sql).cast(_FIELD_TYPES[name])
            for name, sql in self.fields.items()
        }
        columns["cmd"] = F.lit(self.name)
        columns["origin"] = F.lit(self.origin or self.name)
        columns["last_id"] = F.col(ascii_lowercase[len(self.steps) - 1])["line_id"]
        return F.struct(*(value.alias(name) for name, value in columns.items()))

    def find(self, lines: DataFrame) -> DataFrame:
        """Find the commands that match this pattern in a table of audit lines."""
        return get_completed_commands(self.attempts(self.candidates(lines).distinct()))

    def _extend(
        self, matches: DataFrame, events: DataFrame, step: PatternStep
    ) -> DataFrame:
        """Extend each partial match with the next event that has the key ``step`` requires."""
        aliases = matches.columns
        time_limit = self.within_sec * SECOND
        pending = matches.select(
            *(
                f"{aliases[-1]}.{name}"
                for name in (*SESSION_KEYS, *SESSION_TIMELINE.order)
            ),
            F.expr(step.equals).cast("string").alias("key"),
            *aliases,
        )
        combined = pending.filter("key IS NOT NULL").unionByName(
            events.select(*SESSION_TIMELINE.keys, *SESSION_TIMELINE.order, "event"),
            allowMissingColumns=True,
        )
        timeline = Timeline(SESSION_TIMELINE.keys, "ts", ["line_id", "waits"])
        is_pending = F.col("waits")
        combined = combined.withColumn("waits", F.col("event").isNull())
        sequences = match_sequence(
            combined, timeline, [is_pending, ~is_pending], time_limit, ["event"]
        )
        next_event = F.get("later", 0)["event"]
        within_limit = F.unix_micros(next_event["ts"]) - F.unix_micros(
            "a.ts"
        ) <= micros(time_limit)
        return sequences.filter(within_limit).select(
            *aliases, next_event.alias(ascii_lowercase[len(aliases)])
        )


def parse_command_patterns(json_text: str) -> list[CommandPattern]:
    """Parse a JSON array of objects with the attributes of :class:`CommandPattern`."""
    return [
        CommandPattern(
            **{**pattern, "steps": [PatternStep(**step) for step in pattern["steps"]]}
        )
        for pattern in json.loads(json_text)
    ]


STANDARD_PATTERNS = parse_command_patterns(
    Path(__file__).with_name("standard_commands.json").read_text()
)


def get_completed_commands(attempts: DataFrame) -> DataFrame:
    """Return the commands from completed match attempts."""
    return attempts.filter("command IS NOT NULL").select("command.*")


def filter_multi_step_patterns(
    patterns: Sequence[CommandPattern],
) -> list[CommandPattern]:
    """Return the patterns that span multiple events and therefore need streaming state."""
    return [pattern for pattern in patterns if len(pattern.steps) > 1]


def detect_forced_uploads(lines: DataFrame) -> DataFrame:
    """Find the completed forced uploads in a table of audit lines."""
    (pattern,) = filter_multi_step_patterns(STANDARD_PATTERNS)
    return pattern.find(lines)


def with_user_commands(
    events: DataFrame,
    *sequences: DataFrame,
    patterns: Sequence[CommandPattern] = STANDARD_PATTERNS,
) -> DataFrame:
    """Union the events (``origin`` "log"), their single-step commands and ``sequences``."""
    logged_event = (
        F.col("a")
        .withField("origin", F.lit("log"))
        .withField("last_id", F.col("line_id"))
    )
    single_step_commands = (
        F.when(F.expr(pattern.steps[0].where), pattern.command())
        for pattern in patterns
        if len(pattern.steps) == 1
    )
    event_structs = events.withColumn("a", F.struct(*EVENT_COLUMNS))
    combined = event_structs.select(
        F.inline(F.array(logged_event, *single_step_commands))
    ).filter("origin IS NOT NULL")
    for commands in sequences:
        combined = combined.unionByName(commands)
    return combined.select("line_id", "origin", *EVENT_COLUMNS[1:])
