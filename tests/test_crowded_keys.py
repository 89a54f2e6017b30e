"""Tests for order-dependent queries on synthetic data with a hot key, ties, duplicates and nulls."""

import math
import random
import shutil
from pathlib import Path

import pytest

from tests.samples import audit, login, policy
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    append_parquet_file,
    rows,
    run_duckdb_query,
)
from wardlight.cli import all_queries
from wardlight.metrics import rules
from wardlight.plans.specifications import load_specification

QUERIES = """
    hdfs_audit_monitor authorization_monitor hdfs_user_commands append_sequence_pattern
    break_in_sequence late_event_grace metric_change_monitor namenode_lag_monitor
    transaction_gap_join anchored_batch_window
""".split()


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(9)
    ids = [rng.getrandbits(64) - 2**63 for _ in range(1500)]

    def random_timestamp():
        return at(rng.randrange(-120, 120) * 30)

    def random_user():
        return rng.choice(["busy", "busy", "busy", "ana", "Ana"])

    def make_audit_record(line_id):
        cmd = rng.choice(["getfileinfo", "create", "delete", "rename", "append"])
        src = rng.choice(["/f", "/f._COPYING_", "null"])
        record = audit(
            line_id,
            random_timestamp(),
            cmd,
            src,
            "/f",
            random_user(),
            rng.random() < 0.8,
        )
        return {**record, "received_at": random_timestamp()}

    def make_login_record(line_id):
        return login(
            line_id,
            random_timestamp(),
            rng.choice(["failed", "successful"]),
            random_user(),
        )

    def make_metric_event(event_id):
        metrics = [rules.JOURNAL_POSITION, rules.FAILOVER_STATE, rules.LIVE_DATA_NODES]
        return {
            "event_id": event_id,
            "site": "north",
            "cluster": "c1",
            "host": rng.choice(["nn1", "nn1", "nn2", "nn3"]),
            "metric": rng.choice(metrics),
            "ts": random_timestamp(),
            "value": rng.choice([None, math.nan, -0.5, 0.9, 5.0, 100.0, 100.9, 250.0]),
        }

    factories = {
        "hdfs_audit_log": make_audit_record,
        "service_log": make_login_record,
        "metric_events": make_metric_event,
    }
    for table, make_record in factories.items():
        records = [make_record(record_id) for record_id in ids]
        append_parquet_file(
            output_dir / f"{table}.parquet",
            table,
            records + records[:50] + records[:1] * 700,
        )
    window_options = {
        "window_sec": 90,
        "group_field": "user_name",
        "min_count": 3,
        "alert_dedup_min": 1,
    }
    policies = [
        policy(revision_id, name, name, ("allowed", "eq", "false"), **window_options)
        for revision_id, name in enumerate(["hdfs", "security"])
    ]
    append_parquet_file(
        output_dir / "alert_policies.parquet", "alert_policies", policies
    )
    for table in ("sensitivity_rules", "ip_zones", "job_pages"):
        shutil.copy(Path(data_dir("sf0.001")) / f"{table}.parquet", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, crowded_dir, side_by_side):
    return side_by_side(lambda name: rows(all_queries()[name](spark, crowded_dir)))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, crowded_dir, name):
    expected = run_duckdb_query(load_specification(name), crowded_dir)
    assert len(expected) > 20
    assert_same_rows(results[name].result(), expected)
