"""Boundary tests with hand-computed results for inputs at and just past each rule's limit."""

import json
import math
import statistics

import pytest

from tests.samples import make_probe
from tests.support import at, data_dir, append_parquet_file, make_df, collect_tuples
from wardlight.functions.times import DAY, SECOND
from wardlight.jobs import entities
from wardlight.logs import behaviour
from wardlight.metrics import jmx, rules, series
from wardlight.policies.catalog import sensitive_access_report
from wardlight.profiles import activity, density
from wardlight.sources.database import DatabaseTable, get_database_url
from wardlight.sources.inputs import load
from wardlight.sources.tables import AppendTable


def readings(spark, *events):
    """Build metric events with IDs from 0, given ``(metric, seconds, value, host, cluster)`` tuples."""
    column_names = ("metric", "ts", "value", "host", "cluster")
    records = [
        {
            "event_id": n,
            "site": "north",
            **dict(zip(column_names, (metric, at(seconds), *rest))),
        }
        for n, (metric, seconds, *rest) in enumerate(events)
    ]
    return make_df(spark, "metric_events", records)


def test_threshold_violations_at_boundary_values(spark):
    five_hours_ago = (at().timestamp() - 5 * 3600) * 1000
    values = [
        (rules.LAST_CHECKPOINT, five_hours_ago),
        (rules.LAST_CHECKPOINT, five_hours_ago - 1),
    ]
    values += [
        (rules.MISSING_BLOCKS, 0.99),
        (rules.MISSING_BLOCKS, 1),
        (rules.SAFE_MODE, 1),
    ]
    values += [(rules.ACTIVE_NAME_NODES, count) for count in (0, 1, 2)]
    violations_df = rules.find_threshold_violations(
        readings(spark, *((metric, 0, value) for metric, value in values))
    )
    assert collect_tuples(violations_df, "event_id", "rule_name") == [
        (1, "stale_checkpoint"),
        (3, "missing_blocks"),
        (5, "no_active_namenode"),
        (7, "many_active_namenodes"),
    ]


def test_metric_filter_is_pushed_down_to_scan(spark, capsys):
    rules.find_threshold_violations(
        load(spark, data_dir("sf0.001"), "metric_events")
    ).explain("formatted")
    assert "In(metric, [hadoop." in capsys.readouterr().out


def test_journal_lag_threshold_is_inclusive_and_gap_threshold_is_exclusive(spark):
    cases = {
        "short": (299, 99),
        "exact": (299, 100),
        "more": (299, 101),
        "last moment": (300, 101),
    }
    cases["too late"] = (301, 101)
    events = []
    for cluster, (seconds, txid_delta) in cases.items():
        events += [
            ("txid", 0, 0, "behind", cluster),
            ("txid", seconds, txid_delta, "ahead", cluster),
        ]
    events += [
        ("txid", 0, 0, "alone", "own host"),
        ("txid", 1, 500, "alone", "own host"),
    ]
    positions_df = readings(spark, *events)
    lagging_clusters = [
        cluster
        for (cluster,) in collect_tuples(rules.journal_lags(positions_df), "cluster")
    ]
    assert lagging_clusters == ["exact", "last moment", "more"]
    assert collect_tuples(rules.journal_gaps(positions_df), "cluster", "gap") == [
        ("more", 101.0)
    ]


def test_call_queue_peaks_must_average_over_100(spark):
    values = [(0, 99), (59, 1), (599, 101), (600, 100), (660, 101)]
    peaks_df = rules.minute_peaks(
        readings(spark, *(("queue", *value) for value in values))
    )
    assert collect_tuples(
        rules.sustained_peaks(peaks_df), "period_start", "avg_peak"
    ) == [(at(600), 100.5)]


def test_rollup_average_is_weighted_by_reading_count(spark):
    values = [(0, 1), (59, 2), (899, 9), (900, 5)]
    minute_totals_df = series.minute_totals(
        readings(spark, *(("load", *value) for value in values))
    )
    actual = collect_tuples(
        series.roll_up(minute_totals_df, [15]), "period_start", "readings", "avg_value"
    )
    assert actual == [(at(), 3, 4.0), (at(900), 1, 5.0)]


def test_unpack_samples_keeps_all_finite_points(spark):
    packed_rows = [([1.0, None, math.nan, -math.inf, 1.0],), ([],), (None,)]
    samples_df = series.unpack_samples(
        make_df(spark, "points array<double>", packed_rows)
    )
    assert collect_tuples(samples_df) == [(1.0,), (1.0,)]


def test_density_quantiles_are_second_and_sixth_of_ten_periods(spark):
    counts = [float(2**n) for n in range(10)]
    schema = "site string, user_name string, features array<double>"
    vectors_df = make_df(spark, schema, [("north", "ana", [count]) for count in counts])
    normal_dist = statistics.NormalDist.from_samples(counts)
    log_densities = sorted(math.log10(normal_dist.pdf(count)) for count in counts)
    model_df = density.train_density_models(
        vectors_df, activity.compute_user_baselines(vectors_df, ["open"])
    )
    (thresholds,) = collect_tuples(model_df, *density.THRESHOLD_COLUMNS)
    assert thresholds == pytest.approx([log_densities[index] for index in (0, 1, 5, 9)])


def test_break_in_requires_delete_after_login_within_time_limit(spark):
    limit_seconds = behaviour.SEQUENCE_TIME_LIMIT / SECOND
    delete_offsets = {
        "with the login": 1,
        "just after": 2,
        "last moment": limit_seconds,
        "late": limit_seconds + 1,
    }
    events = [
        (stream, 10 * user_index + step, "north", user, at(seconds), step > 0, "/a")
        for user_index, (user, delete_offset) in enumerate(delete_offsets.items())
        for step, (stream, seconds) in enumerate(
            [("login", 0), ("login", 1), ("audit", delete_offset)]
        )
    ]
    schema = """
        stream string, line_id long, site string, user_name string, ts timestamp, allowed boolean,
        src string"""
    actual = collect_tuples(
        behaviour.break_ins(make_df(spark, schema, events)), "user_name"
    )
    assert actual == [("just after",), ("last moment",)]


def test_probes_are_parsed_into_cluster_metrics_or_rejected(spark):
    state_bean = {
        "name": f"{jmx.NAME_NODE_BEAN_PREFIX}FSNamesystem",
        "tag.HAState": "standby",
    }
    probes = [make_probe(1, "namenode_jmx", json.dumps({"beans": [state_bean]}))]
    probes.append(make_probe(2, "namenode_jmx", "{", host="nn2"))
    events_df, rejected_df = jmx.parse_metric_events(
        make_df(spark, "host_probes", probes)
    )
    counts = {"active": 0.0, "failed": 1.0, "standby": 1.0, "total": 2.0}
    assert collect_tuples(events_df, "cluster", "host", "metric", "value") == [
        *(
            ("c1", "c1", f"hadoop.namenode.hastate.{name}.count", n)
            for name, n in counts.items()
        ),
        ("c1", "nn1", rules.FAILOVER_STATE, 1.0),
    ]
    assert collect_tuples(rejected_df, "probe_id", "reason") == [
        (2, "unreadable_beans")
    ]


def test_sensitive_accesses_are_deduplicated_and_grouped_by_utc_day(spark):
    schema = """
        line_id long, ts timestamp, src string, allowed boolean, site string, user_name string,
        job_id string, resource string, scope string, status string"""
    accesses = [
        (1, at(-1), "/pay", True),
        (2, at(), "/PAY", False),
        (3, at(5), "/pay", True),
    ]
    accesses += [accesses[1], (4, at(), "/payroll", True)]
    file_accesses_df = make_df(
        spark, schema, [(*access, "north") for access in accesses]
    )
    empty_df = make_df(spark, schema, [])
    sensitivity_rules_df = make_df(
        spark, "sensitivity_rules", [(1, "north", "hdfs", "/pay", "WAGE")]
    )
    report_df = sensitive_access_report(
        file_accesses_df, empty_df, empty_df, sensitivity_rules_df
    )
    assert collect_tuples(
        report_df, "access_day", "user_name", "accesses", "refused", "resources"
    ) == [
        (at(-1).date(), "NA", 1, 0, 1),
        (at().date(), "NA", 2, 1, 2),
    ]


def test_database_round_trip_preserves_duplicate_rows(spark):
    input_df = make_df(spark, "ts timestamp, name string", [(at(), "same")] * 3)
    table = DatabaseTable(
        get_database_url(spark), "equal_rows", input_df.schema, connections=2
    )
    table.write(input_df)
    table.write(input_df.limit(1), append=True)
    assert table.read(spark, at(), at() + DAY).count() == 4


def test_out_of_order_change_is_quarantined(spark, tmp_path):
    table_path = str(tmp_path / "runs")
    quarantine_path = str(tmp_path / "quarantine")
    source_path = append_parquet_file(
        tmp_path / "source", "job_runs", [{"run_id": 1, "ts": at()}]
    )
    entities.load_job_runs(spark, source_path, table_path)
    for change_id in (5, 3):
        change = {
            "change_id": change_id,
            "op": "UPDATE",
            "run_id": 1,
            "num_maps": change_id,
        }
        feed_path = append_parquet_file(
            tmp_path / "feed", "job_run_changes", [{**change, "changed_at": at()}]
        )
        runs_df = entities.merge_entity_changes(
            spark, table_path, feed_path, quarantine_path
        )
    assert collect_tuples(runs_df, "num_maps") == [(5,)]
    quarantined_df = AppendTable.open(spark, quarantine_path).read()
    assert collect_tuples(quarantined_df, "change_id", "reason") == [
        (3, "out_of_order")
    ]
