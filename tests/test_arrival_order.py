"""Tests that streaming results are unchanged when input arrives out of order in several batches.

Shuffling makes most rows arrive days late and spreads duplicates across micro-batches.
"""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, data_dir, rows, run_duckdb_query
from wardlight.cli import all_queries
from wardlight.plans.specifications import load_specification
from wardlight.plans.workspace import FILES_PER_BATCH_SETTING

STREAMED_TABLES = [
    "hdfs_audit_log",
    "service_log",
    "metric_events",
    "host_probes",
    "job_pages",
]
LOOKUP_TABLES = ["alert_policies", "sensitivity_rules", "ip_zones"]
NUM_BATCHES = 3

STREAMING_QUERIES = """
    hdfs_audit_monitor alert_delivery json_stream_monitor policy_metrics policy_reload
    gc_pause_monitor metric_change_monitor namenode_lag_monitor metric_threshold_monitor
    anchored_batch_window append_sequence_pattern arrival_rate_window break_in_sequence
    chained_window_aggregate count_batch_window folder_activity_expand jmx_metric_collection
    job_crawl_incremental json_event_ingest last_readings_window late_event_grace
    message_distribution_metrics metric_aggregate_persist metric_downsample metric_latest_gauge
    metric_streams_fan_out running_login_totals security_log_routing transaction_gap_join
    tumbling_refusal_counts zone_lookup_refresh declared_command_patterns
""".split()


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("shuffled")
    sample_dir = Path(data_dir("sf0.01"))
    for table in LOOKUP_TABLES:
        shutil.copy(sample_dir / f"{table}.parquet", output_dir)
    rng = random.Random(7)
    for table in STREAMED_TABLES:
        arrow_table = pq.read_table(sample_dir / f"{table}.parquet")
        indices = rng.sample(range(len(arrow_table)), len(arrow_table))
        (output_dir / f"{table}.parquet").mkdir()
        # Keep the last batch small so that most previously written history must be left unchanged.
        boundaries = [
            0,
            len(indices) * 60 // 100,
            len(indices) * 97 // 100,
            len(indices),
        ]
        for batch_index in range(NUM_BATCHES):
            batch = arrow_table.take(
                indices[boundaries[batch_index] : boundaries[batch_index + 1]]
            )
            pq.write_table(
                batch, output_dir / f"{table}.parquet" / f"part-{batch_index}.parquet"
            )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, shuffled_dir, side_by_side):
    session = spark.newSession()
    session.conf.set(FILES_PER_BATCH_SETTING, "1")
    return side_by_side(lambda name: rows(all_queries()[name](session, shuffled_dir)))


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_results_are_independent_of_batch_boundaries_and_arrival_order(results, name):
    assert_same_rows(
        results[name].result(),
        run_duckdb_query(load_specification(name), data_dir("sf0.01")),
    )
