"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from tests.support import data_dir
from wardlight.cli import all_queries
from wardlight.operators.ranking import PageCursor, get_next_page
from wardlight.sources.inputs import load


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query_name: str) -> str:
        all_queries()[query_name](spark, data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query, pushed",
    [
        ("error_burst_alerts", "EqualTo(event_type,error)"),
        ("metric_unpack_range", "EqualTo(metric,event.count)"),
        ("entity_time_series", "GreaterThanOrEqual(ts,"),
        ("cpu_usage", "EqualTo(kind,stat)"),
        ("jmx_derived_metrics", "EqualTo(kind,namenode_jmx)"),
    ],
)
def test_filters_are_pushed_down(plan_of, query, pushed):
    assert all(
        pushed in filters
        for filters in re.findall(r"PushedFilters: (.*)", plan_of(query)) or [""]
    )


def test_page_cursor_filter_is_pushed_down(spark, capsys):
    runs_df = load(spark, data_dir("sf0.001"), "job_runs")
    get_next_page(runs_df, PageCursor(micros=0, key=7), 100, "run_id").explain(
        "formatted"
    )
    (filters,) = re.findall(r"PushedFilters: (.*)", capsys.readouterr().out)
    assert "LessThanOrEqual(ts," in filters and "GreaterThan(run_id,7)" in filters


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<site:string,msg_key:string>" in plan_of(
        "heavy_key_estimate"
    )


@pytest.mark.parametrize(
    "query",
    [
        "error_burst_alerts",
        "custom_keyed_detector",
        "cpu_usage",
        "window_expiry_events",
    ],
)
def test_windows_are_not_partitioned_by_key_alone(plan_of, query):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(query)
    )
    assert window_specs and all(
        "_slice" in spec or "_block" in spec for spec in window_specs
    )


@pytest.mark.parametrize(
    "query",
    [
        "sensitive_access_report",
        "table_catalog_sensitivity",
        "entity_time_series",
        "activity_features",
    ],
)
def test_parsing_and_lookups_avoid_python_udfs_and_cross_joins(plan_of, query):
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(query))


def test_limits_apply_before_the_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("entity_bucket_limit"))
    assert "TakeOrderedAndProject" in plan_of("entity_top_groups")
