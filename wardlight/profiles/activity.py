"""Activity feature vectors and per-user baseline statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import array_sum
from wardlight.functions.times import MINUTE
from wardlight.logs.hdfs_audit import audit_events
from wardlight.operators.filters import in_range
from wardlight.operators.timeline import Timeline
from wardlight.operators.windows import tumbling_window

USER_KEY = ["site", "user_name"]
VECTOR_SCHEMA = (
    "site string, user_name string, period_start timestamp, features array<double>"
)

# The audit commands counted by default, in feature order.
COMMANDS = (
    "getfileinfo",
    "open",
    "listStatus",
    "setTimes",
    "setPermission",
    "rename",
    "mkdirs",
    "create",
    "setReplication",
    "contentSummary",
    "delete",
    "setOwner",
    "fsck",
)

# A command with a standard deviation at or below this value is treated as constant for the user.
LOW_VARIANCE_THRESHOLD = 0.001


def build_activity_vectors(
    events: DataFrame, commands: Sequence[str] = COMMANDS, period: timedelta = MINUTE
) -> DataFrame:
    """Count each command per user and non-empty period. Events must already be deduplicated."""
    counts = F.array(*(F.count_if(F.col("cmd") == command) for command in commands))
    return tumbling_window(
        events, Timeline(USER_KEY), period, features=counts.cast("array<double>")
    )


def build_vectors_from_lines(
    lines: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    commands: Sequence[str] = COMMANDS,
    period: timedelta = MINUTE,
) -> DataFrame:
    """Build activity vectors from raw audit log lines in the time range ``[start, end)``."""
    events = audit_events(lines, *USER_KEY, "ts", "cmd").filter(
        in_range("ts", start, end)
    )
    return build_activity_vectors(events, commands, period)


def compute_user_baselines(
    vectors: DataFrame, commands: Sequence[str] = COMMANDS
) -> DataFrame:
    """Compute each user's number of ``periods`` and per-command ``means`` and ``stddevs``."""
    counts = [F.col("features")[index] for index in range(len(commands))]
    return vectors.groupBy(*USER_KEY).agg(
        F.count("*").alias("periods"),
        F.lit(list(commands)).alias("commands"),
        F.array(*map(F.avg, counts)).alias("means"),
        F.array(*(F.zeroifnull(F.stddev_samp(count)) for count in counts)).alias(
            "stddevs"
        ),
    )


def compute_command_statistics(baselines: DataFrame) -> DataFrame:
    """Return one row per user and command, with its activity ``share`` and rank (``place``)."""
    mean, index = F.col("mean_count"), F.col("index")
    stddev = F.get("stddevs", index)
    higher_ranked = F.filter(
        "means", lambda other, i: (other > mean) | ((other == mean) & (i < index))
    )
    return baselines.select(
        "*", F.posexplode("means").alias("index", "mean_count")
    ).select(
        *USER_KEY,
        F.get("commands", index).alias("cmd"),
        "periods",
        mean,
        stddev.alias("stddev_count"),
        (stddev <= LOW_VARIANCE_THRESHOLD).alias("low_variance"),
        F.try_divide(mean, array_sum("means")).alias("share"),
        (F.size(higher_ranked) + 1).alias("place"),
    )


def z_scores(min_stddev: float = 0.0) -> Column:
    """Standardize a vector against its user's baseline, using 0 where stddev <= ``min_stddev``."""

    def z_score(count: Column, index: Column) -> Column:
        stddev = F.get("stddevs", index)
        standardized = (count - F.get("means", index)) / stddev
        return F.when(stddev > min_stddev, standardized).otherwise(0.0)

    return F.transform("features", z_score)


def is_low_variance_outlier(index: Column) -> Column:
    """Return whether the command at ``index`` has low variance and exceeds the user's mean."""
    is_constant = F.get("stddevs", index) <= LOW_VARIANCE_THRESHOLD
    return is_constant & (F.get("features", index) > F.get("means", index))


def low_variance_outlier_commands() -> Column:
    """Return the commands flagged by :func:`is_low_variance_outlier`, in feature order."""
    return F.filter("commands", lambda _, index: is_low_variance_outlier(index))
