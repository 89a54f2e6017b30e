"""Tests for parsing job-manager pages into tables, using synthetic valid and malformed pages."""

import json

from tests.samples import page
from tests.support import at, append_parquet_file, make_df, collect_tuples
from wardlight.jobpages import configs, status
from wardlight.jobs import jobpages
from wardlight.sources.tables import AppendTable


def conf(*properties):
    properties_xml = "".join(
        f"<property><name>{name}</name>{value}</property>" for name, value in properties
    )
    return f'<?xml version="1.0"?>\n<conf><path>x</path>{properties_xml}</conf>\n'


HIVE_PROPERTY = (configs.STATEMENT_KEY, "<value/>")


def test_xml_preserves_whitespace_and_keeps_last_duplicate_property(spark):
    body = conf(
        HIVE_PROPERTY,
        ("a", "<value>1</value>"),
        ("b", ""),
        ("a", "<value> &lt;2&#62;\n</value>"),
    )
    parsed = configs.parse_config_pages(
        make_df(spark, "job_pages", [page(1, "conf_xml", body)])
    )
    properties_df = configs.explode_properties(configs.first_configs(parsed.rows))
    assert collect_tuples(properties_df, "property_name", "property_value") == [
        ("a", " <2>\n"),
        ("b", ""),
        (configs.STATEMENT_KEY, ""),
    ]


def test_html_parses_only_body_rows_of_conf_table(spark):
    body = (
        '<table id="config"><tr><td>no</td><td>no</td></tr></table>'
        "<TABLE class=x id='conf'><thead><tr><td>key</td><td>value</td></tr></thead>"
        f"<tr><td> {configs.STATEMENT_KEY}\n</td><td>select\n <b>a</b> &amp;  b</td><td>x</td></tr>"
        "<tr><td>alone</td></tr></TABLE>"
    )
    parsed = configs.parse_config_pages(
        make_df(spark, "job_pages", [page(1, "conf_html", body)])
    )
    assert collect_tuples(
        configs.explode_properties(parsed.rows), "property_name", "property_value"
    ) == [
        ("alone", ""),
        (configs.STATEMENT_KEY, "select a & b"),
    ]


def test_uses_earliest_valid_config_page_across_runs(spark, tmp_path):
    invalid_bodies = [
        None,
        conf(HIVE_PROPERTY)[:-9],
        conf(HIVE_PROPERTY) + "x",
        conf(HIVE_PROPERTY).replace("conf>", "config>"),
    ]
    first_run = [
        *(
            page(fetch_id, "conf_xml", body)
            for fetch_id, body in enumerate(invalid_bodies)
        ),
        page(5, "conf_html", '<table id="conf"><tr><td>cut'),
        page(7, "conf_xml", conf(HIVE_PROPERTY)),
        page(8, "conf_xml", conf(), "job_2"),
    ]
    second_run = [
        page(6, "conf_xml", conf(HIVE_PROPERTY)),
        page(9, "conf_xml", conf(HIVE_PROPERTY), "job_2"),
    ]
    output_path = str(tmp_path / "output")
    for input_dir, pages, expected_fetch_id in [
        ("a", first_run, 7),
        ("b", second_run, 6),
    ]:
        configs_df = jobpages.extract_job_configs(
            spark,
            append_parquet_file(tmp_path / input_dir, "job_pages", pages),
            output_path,
        )
        assert collect_tuples(configs_df, "job_id", "fetch_id") == [
            ("job_1", expected_fetch_id)
        ]
    rejected_df = AppendTable.open(spark, f"{output_path}/quarantine").read()
    assert collect_tuples(rejected_df, "fetch_id") == [(0,), (1,), (2,), (3,), (5,)]


def test_statement_without_context_uses_defaults(spark, tmp_path):
    body = conf((configs.STATEMENT_KEY, "<value>drop table t</value>"))
    source_path = append_parquet_file(
        tmp_path / "pages", "job_pages", [page(1, "conf_xml", body)]
    )
    accesses_df = jobpages.extract_hive_access(
        spark, source_path, str(tmp_path / "output")
    )
    assert collect_tuples(accesses_df, "resource", "ts", "user_name") == [
        ("/null/t", at(days=-19786, seconds=-0.001), "NA")
    ]


def test_listings_keep_running_and_recently_finished_jobs(spark):
    def make_app(app_id, state="FINISHED", app_type="MAPREDUCE", minutes_ago=500):
        finished_ms = int(at(minutes=-minutes_ago).timestamp() * 1000)
        return {
            "id": f"application_{app_id}",
            "applicationType": app_type,
            "state": state,
            "finishedTime": finished_ms,
        }

    apps = [
        make_app(1, "RUNNING"),
        make_app(2, minutes_ago=119),
        make_app(3, minutes_ago=120),
        None,
        7,
        make_app(4, "RUNNING", "SPARK"),
    ]
    bodies = [
        json.dumps({"apps": {"app": apps}}),
        '{"apps": {"app": []}}',
        '{"apps": null}',
    ]
    parsed = status.parse_listings(
        make_df(
            spark,
            "job_pages",
            [page(n, "app_list", b, None) for n, b in enumerate(bodies)],
        )
    )
    assert collect_tuples(parsed.rows, "job_id", "user_name") == [
        ("job_1", None),
        ("job_2", None),
    ]
    assert collect_tuples(parsed.rejects, "fetch_id") == [(2,)]


def test_later_invalid_detail_page_does_not_overwrite_valid_one(spark, tmp_path):
    job = {
        "name": "n",
        "startTime": int(at().timestamp() * 1000),
        "finishTime": 0,
        "mapsTotal": 3,
    }
    bodies = [
        json.dumps({"jobs": {"job": job_list}})
        for job_list in ([{"name": "old"}], [job, {}], [])
    ]
    source_path = append_parquet_file(
        tmp_path / "pages",
        "job_pages",
        [page(n, "detail_json", b) for n, b in enumerate(bodies)],
    )
    jobs_df = jobpages.extract_job_details(spark, source_path, str(tmp_path / "output"))
    actual = collect_tuples(
        jobs_df,
        "fetch_id",
        "job_name",
        "started_at",
        "finished_at",
        "maps_total",
        "state",
    )
    assert actual == [(1, "n", at(), None, 3, None)]


def test_extracts_counters_from_json_and_html_pages(spark, tmp_path):
    counter = {"name": "N", "mapCounterValue": 1, "totalCounterValue": "many"}
    groups = [
        {"counterGroupName": "G", "counter": [counter, counter]},
        {"counterGroupName": "E"},
    ]
    json_body = json.dumps({"jobCounters": {"counterGroup": groups}})
    html_body = (
        '<table id="counters"><tr><td><a href="/x">Back</a></td></tr>'
        '<tr><td><a href="/singlejobcounter/j/A &amp; B/N">R &lt; 1</a></td>'
        "<td> 1,234 </td><td>n/a</td></tr></table>"
    )
    pages = [
        page(1, "counters_json", json_body),
        page(2, "counters_html", html_body, "job_2"),
        page(3, "counters_json", json_body, "job_3"),
        page(4, "counters_json", '{"jobCounters": {}}', "job_3"),
    ]
    source_path = append_parquet_file(tmp_path / "pages", "job_pages", pages)
    assert collect_tuples(
        jobpages.extract_job_counters(spark, source_path, str(tmp_path / "out")).drop(
            "site"
        )
    ) == [
        ("job_1", "G", "N", 1, None, None),
        ("job_1", "G", "N", 1, None, None),
        ("job_2", "A & B", "R < 1", 1234, None, None),
    ]
