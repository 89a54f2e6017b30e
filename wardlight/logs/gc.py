"""Parse CMS garbage collection logs into pause events, metrics and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once
from wardlight.functions.patterns import regexp_extract_or_null
from wardlight.functions.times import MINUTE, period_start
from wardlight.operators.running import RunningAggregate, prefix_scan
from wardlight.operators.timeline import Timeline
from wardlight.operators.windows import sliding_time_window
from wardlight.sources.parsed import (
    ParseResult,
    first_failure_reason,
    is_blank,
    split_rejects,
)

WRITER_KEYS = ["site", "source_host"]
PAUSE_WINDOW = 10 * MINUTE
PAUSE_LIMIT_SEC = 30

# Substrings that identify a pause line and its event type. The first match in PAUSE_MARKERS wins.
YOUNG_GC_MARKER = "[ParNew: "
INITIAL_MARK_MARKER = "CMS-initial-mark"
PROMOTION_FAILURE_MARKER = "(promotion failed)"
PAUSE_MARKERS = {
    YOUNG_GC_MARKER: "YoungGC",
    INITIAL_MARK_MARKER: "TenuredGC",
    "CMS-remark": "TenuredGC",
    "[CMS Perm": "FullGC",
    PROMOTION_FAILURE_MARKER: "YoungGC",
}

# Sizes have the format usedK[->afterK](totalK). These patterns extract one for each heap area.
_SIZE_PATTERN = r"\d++K(?:->\d++K)?\(\d++K\)"
_HEAP_AREA_SIZE_PATTERNS = {
    "young": [rf"ParNew[^:\[\]]*+:\s*({_SIZE_PATTERN})"],
    "tenured": [
        rf"{label}:\s*({_SIZE_PATTERN})"
        for label in (
            r"\[CMS",
            INITIAL_MARK_MARKER,
            "CMS-remark",
            r"\(concurrent mode failure\)",
        )
    ],
    "perm": [rf"CMS Perm\s*:\s*({_SIZE_PATTERN})"],
    "heap": [rf"(?s)\[ParNew: (?>.*?{_SIZE_PATTERN}).*?(?<!\d)({_SIZE_PATTERN})"],
}
_TIMES_SUFFIX_PATTERN = r"\[Times: [^\[\]]* secs\]\s*\z"
_REAL_TIME_PATTERN = r"real=(\d++(?:\.\d++)?) secs\]\s*\z"
_REPORTED_PAUSE_PATTERN = r"(?s)\A.*[^\d.](\d++(?:\.\d++)?) secs\]\s*\[Times: [^\[]*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}"


def filter_gc_lines(service_log: DataFrame) -> DataFrame:
    """Return the garbage collection lines from the service log."""
    return service_log.filter(F.col("log_type") == "gc")


def _extract_heap_area_size(area: str) -> Column:
    return F.coalesce(
        *(
            regexp_extract_or_null("line", pattern)
            for pattern in _HEAP_AREA_SIZE_PATTERNS[area]
        )
    )


def _heap_area_columns(
    area: str, flag_suffix: str, is_collected: Column | bool = True
) -> list[Column]:
    def parse_kilobytes(text: Column) -> Column:
        return F.zeroifnull(F.substring_index(text, "K", 1).try_cast("long"))

    size = F.col(area)
    return [
        (size.isNotNull() & is_collected).alias(f"{area}_{flag_suffix}"),
        parse_kilobytes(size).alias(f"{area}_used_k"),
        parse_kilobytes(F.substring_index(size, "(", -1)).alias(f"{area}_total_k"),
    ]


def parse_gc_lines(lines: DataFrame) -> ParseResult:
    """Parse stop-the-world pauses, keeping the raw ``line`` and skipping concurrent phases.

    A concurrent mode failure is logged on its own line with no timestamp, so its ``ts`` is null
    until :func:`forward_fill_timestamps` is applied. "Used" sizes are from before the collection.
    """
    line, marker = F.col("line"), F.col("_marker")
    annotated = with_columns_evaluated_once(
        lines,
        ts=F.regexp_extract(line, _TIMESTAMP_PATTERN, 0).try_cast("timestamp"),
        _marker=F.coalesce(
            *(F.when(line.contains(text), text) for text in PAUSE_MARKERS)
        ),
    )
    is_concurrent_phase = marker.isNull() & line.contains(
        "[CMS-concurrent-"
    ).eqNullSafe(True)
    reject_reason = first_failure_reason(
        empty_line=is_blank(line),
        no_pause_marker=marker.isNull(),
        cut_line=~line.rlike(_TIMES_SUFFIX_PATTERN),
        unreadable_time=F.col("ts").isNull()
        & ~line.rlike(r"\A *\(concurrent mode failure\)"),
    )
    valid_lines, rejects = split_rejects(
        annotated.filter(~is_concurrent_phase), reject_reason, lines.columns
    )

    pause_sec = F.when(
        marker == PROMOTION_FAILURE_MARKER,
        F.regexp_extract(line, _REAL_TIME_PATTERN, 1),
    ).otherwise(F.regexp_extract(line, _REPORTED_PAUSE_PATTERN, 1))
    event_type = F.coalesce(
        *(F.when(marker == text, gc_type) for text, gc_type in PAUSE_MARKERS.items())
    )
    with_sizes = with_columns_evaluated_once(
        valid_lines,
        **{area: _extract_heap_area_size(area) for area in _HEAP_AREA_SIZE_PATTERNS},
    )
    pauses = with_sizes.select(
        "line_id",
        *WRITER_KEYS,
        "ts",
        event_type.alias("event_type"),
        pause_sec.try_cast("double").alias("pause_sec"),
        *_heap_area_columns("young", "gced"),
        *_heap_area_columns("tenured", "gced", marker != INITIAL_MARK_MARKER),
        *_heap_area_columns("perm", "gced"),
        *_heap_area_columns("heap", "known"),
        "line",
    )
    return ParseResult(pauses, rejects)


def forward_fill_timestamps(pauses: DataFrame) -> DataFrame:
    """Forward-fill null timestamps per site and host, in ``line_id`` order.

    ``timed_by`` is the id of the line that supplied the timestamp, or the row's own id if none did.
    """
    # Line ids are unique, so these nested buckets bound the rows per task for any id distribution.
    id_buckets = [F.shiftright("line_id", bits) for bits in (16, 40)]
    latest_timestamp = RunningAggregate(
        F.max, F.when(F.col("ts").isNotNull(), F.struct("line_id", "ts"))
    )
    filled = prefix_scan(
        pauses, WRITER_KEYS, ["line_id"], id_buckets, {"_timed": latest_timestamp}
    )
    return filled.withColumns(
        {"ts": F.col("_timed.ts"), "timed_by": F.coalesce("_timed.line_id", "line_id")}
    ).drop("_timed")


def pause_metrics(pauses: DataFrame) -> DataFrame:
    """Return metric rows for seconds paused per two-minute window and heap usage at each pause."""

    def build_sample(metric: str, ts: Column, value: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"), ts.alias("at"), value.alias("value")
        )

    def build_gauge(metric: str, flag_col: str, used_col: str) -> Column:
        return build_sample(
            metric, F.col("ts"), F.when(F.col(flag_col), F.col(used_col).cast("double"))
        )

    samples = F.array(
        build_sample(
            "gc.pausetime", period_start("ts", 2 * MINUTE), F.col("pause_sec")
        ),
        build_gauge("gc.memory.young.used", "young_gced", "young_used_k"),
        build_gauge("gc.memory.tenured.used", "tenured_gced", "tenured_used_k"),
        build_gauge("gc.memory.total.used", "heap_known", "heap_used_k"),
    )
    is_counter = F.col("metric") == "gc.pausetime"
    value = F.when(is_counter, F.sum("value")).otherwise(F.max_by("value", "line_id"))
    return (
        pauses.filter(F.col("ts").isNotNull())
        .select("line_id", *WRITER_KEYS, F.inline(samples))
        .filter(is_counter | F.col("value").isNotNull())
        .groupBy(*WRITER_KEYS, "metric", F.col("at").alias("ts"))
        .agg(value.alias("value"))
    )


def pause_alerts(pauses: DataFrame) -> DataFrame:
    """Alert on every "full_gc", and on "long_pauses" totalling at least 30 s in ten minutes."""
    timestamped = pauses.filter(F.col("ts").isNotNull()).select(
        "line_id", *WRITER_KEYS, "ts", "pause_sec", "perm_gced"
    )
    # Sum as decimals so floating-point error cannot push a total of exactly 30 below the threshold.
    pause_sec = F.col("pause_sec").try_cast("decimal(18,10)")
    window_totals = sliding_time_window(
        timestamped,
        Timeline(WRITER_KEYS, "ts", ["line_id"]),
        PAUSE_WINDOW,
        total=("sum", pause_sec),
    )

    def build_rule(name: str, condition: Column, duration_col: str) -> Column:
        paused_sec = F.col(duration_col).cast("double").alias("paused_sec")
        return F.struct(
            F.lit(name).alias("rule_name"), condition.alias("fires"), paused_sec
        )

    rules = F.array(
        build_rule("full_gc", F.col("perm_gced"), "pause_sec"),
        build_rule("long_pauses", F.col("total") >= PAUSE_LIMIT_SEC, "total"),
    )
    alerts = window_totals.select("*", F.inline(rules)).filter("fires")
    return alerts.select("rule_name", "line_id", *WRITER_KEYS, "ts", "paused_sec")
