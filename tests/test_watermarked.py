"""Tests for watermarked stateful streaming jobs across restarts."""

from pathlib import Path

from tests.samples import audit
from tests.support import at, append_parquet_file, collect_tuples
from wardlight.functions.times import SECOND
from wardlight.jobs import live

# Event times in seconds, per batch: 10 is duplicated, 55 is out of order and 20 arrives too late.
INPUT_BATCHES = [[10, 10, 62], [55, 130], [20, 1000]]


def run_and_collect(run, job, **options):
    for batch in INPUT_BATCHES:
        lines = [
            audit(second, at(second), "open", "/a", allowed=second == 1000)
            for second in batch
        ]
        append_parquet_file(Path(run.input), "hdfs_audit_log", lines)
        output_df = job(run, delay=10 * SECOND, **options)
    return output_df


def test_minute_windows_close_after_watermark_delay(run):
    counts_df = run_and_collect(run, live.count_live_messages)
    assert collect_tuples(counts_df, "period_start", "messages") == [
        (at(0), 2),
        (at(60), 1),
        (at(120), 1),
    ]


def test_denials_are_throttled_in_event_time_order_and_emitted_when_watermark_advances(
    run,
):
    throttled_df = run_and_collect(run, live.flag_live_refusals, gap=45 * SECOND)
    assert collect_tuples(throttled_df, "line_id", "ts") == [
        (10, at(10)),
        (55, at(55)),
        (130, at(130)),
    ]
