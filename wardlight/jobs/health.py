"""Jobs that monitor cluster health and raise alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.logs import gc
from wardlight.metrics import rules
from wardlight.metrics.rules import ALERT_THROTTLE_INTERVAL, CLUSTER_TIMELINE
from wardlight.metrics.series import readings
from wardlight.operators.timeline import Timeline
from wardlight.session import meanwhile
from wardlight.sources.quarantine import quarantining
from wardlight.streaming.pauses import PauseTimestampFiller
from wardlight.streaming.runner import StreamRun
from wardlight.streaming.views import WindowedView, maintain_views
from wardlight.streaming.windows import build_throttled_view


def monitor_gc_pauses(run: StreamRun) -> DataFrame:
    """Alert on full GCs and long pauses, and maintain the pause and heap metrics."""
    pauses = run.result("pauses", ["line_id"])
    metrics = run.result("metrics", [*gc.WRITER_KEYS, "metric", "ts"])
    alerts = run.result("alerts", ["rule_name", "line_id"])
    timestamp_filler = PauseTimestampFiller(run, pauses)
    metrics_view = WindowedView(gc.pause_metrics, gc.WRITER_KEYS)
    alerts_view = WindowedView(gc.pause_alerts, gc.WRITER_KEYS, before=gc.PAUSE_WINDOW)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = gc.parse_gc_lines(lines)
        with quarantining(parsed.rejects, f"{run.output}/quarantine", batch_id):
            timestamp_filler.advance(parsed.rows, batch_id)
        with meanwhile(
            run.spark, lambda: metrics_view.refresh(pauses, metrics, batch_id)
        ):
            alerts_view.refresh(pauses, alerts, batch_id)

    run.each_batch(gc.filter_gc_lines(run.read("service_log")), process_batch)
    return alerts.read()


def monitor_metric_thresholds(run: StreamRun) -> DataFrame:
    """Raise throttled alerts when cluster health metrics cross the standard thresholds."""
    violations = rules.find_threshold_violations(readings(run.read("metric_events")))
    view = build_throttled_view(
        Timeline(["rule_name", "site", "host"], "ts", ["event_id"]),
        ALERT_THROTTLE_INTERVAL,
    )
    key = ["rule_name", "event_id"]
    return maintain_views(
        run, violations, run.journal("hits", key), (view, run.result("alerts", key))
    )


def _monitor_reading_pairs(
    run: StreamRun,
    metrics: Sequence[str],
    pairs_view: WindowedView,
    rule_keys: Sequence[str] = (),
) -> DataFrame:
    """Maintain reading pairs and throttled alerts; return the pairs with an ``alerted`` flag."""
    key = [*rule_keys, "first_id"]
    pairs = run.result("pairs", key)
    timeline = Timeline([*rule_keys, *pairs_view.keys], "ts", ["second_id", "first_id"])
    alerts = maintain_views(
        run,
        readings(run.read("metric_events"), *metrics),
        run.journal("readings", ["event_id"]),
        (pairs_view, pairs),
        (
            build_throttled_view(timeline, ALERT_THROTTLE_INTERVAL),
            run.result("alerts", key),
        ),
    )
    alert_flags = alerts.select(*key, F.lit(True).alias("alerted"))
    return pairs.read().join(alert_flags, key, "left").fillna(False, ["alerted"])


def monitor_metric_changes(run: StreamRun) -> DataFrame:
    """Raise throttled alerts on NameNode failovers and sudden drops in live DataNodes."""
    lookback = max(rules.FAILOVER_WINDOW, rules.NODE_DROP_WITHIN)
    pairs_view = WindowedView(rules.sudden_changes, ["site", "host"], before=lookback)
    monitored_metrics = [rules.FAILOVER_STATE, rules.LIVE_DATA_NODES]
    return _monitor_reading_pairs(run, monitored_metrics, pairs_view, ["rule_name"])


def monitor_name_node_lag(run: StreamRun) -> DataFrame:
    """Raise throttled alerts when a NameNode's journal lags far behind another in its cluster."""
    pairs_view = WindowedView(
        rules.journal_lags, CLUSTER_TIMELINE.keys, before=rules.JOURNAL_WITHIN
    )
    return _monitor_reading_pairs(run, [rules.JOURNAL_POSITION], pairs_view)


def report_journal_gaps(run: StreamRun) -> DataFrame:
    """Report the gaps between the recent journal positions of a cluster's NameNodes."""
    view = WindowedView(
        rules.journal_gaps, CLUSTER_TIMELINE.keys, before=rules.JOURNAL_WITHIN
    )
    positions = readings(run.read("metric_events"), rules.JOURNAL_POSITION)
    gaps = run.result("gaps", ["event_id", "other_host"])
    return maintain_views(
        run, positions, run.journal("readings", ["event_id"]), (view, gaps)
    )


def report_call_queue_pressure(run: StreamRun) -> DataFrame:
    """Report ten-minute windows with a sustained call queue backlog, based on per-minute peaks.

    The peaks are written to a separate table that downstream jobs can stream with ``follow``.
    """
    key = [*CLUSTER_TIMELINE.keys, "period_start"]
    return maintain_views(
        run,
        readings(run.read("metric_events"), rules.CALL_QUEUE),
        run.journal("readings", ["event_id"]),
        (
            WindowedView(rules.minute_peaks, CLUSTER_TIMELINE.keys),
            run.result("peaks", key, key[-1]),
        ),
        (
            WindowedView(rules.sustained_peaks, CLUSTER_TIMELINE.keys),
            run.result("pressure", key, key[-1]),
        ),
    )
