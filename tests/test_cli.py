"""Tests for the command-line interface."""

import json

import pytest

from tests.samples import audit, message, policy
from tests.support import at, data_dir, append_parquet_file, collect_tuples
from wardlight import cli
from wardlight.functions.times import MINUTE
from wardlight.sources.tables import ChangeLog


def test_every_job_has_subcommand_with_help(capsys):
    for name in cli.all_jobs():
        with pytest.raises(SystemExit) as exc_info:
            cli.build_parser().parse_args([name.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0
    assert "--files-per-batch" in capsys.readouterr().out


def test_options_are_parsed_by_type():
    command = "train-user-profiles --source a --models b --end 2024-03-04 --period 5m --commands x y"
    options = cli.build_parser().parse_args(command.split())
    assert (options.end, options.start) == (at(), None)
    assert (options.period, options.commands) == (5 * MINUTE, ["x", "y"])
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(command.replace("5m", "soon").split())


def folders(tmp_path):
    return [f"--{name}={tmp_path / name}" for name in ("input", "output", "state")]


def test_runs_streaming_job(spark, tmp_path, capsys):
    append_parquet_file(
        tmp_path / "input",
        "hdfs_audit_log",
        [audit(n, at(n * 20), "delete", "/a") for n in range(3)],
    )
    cli.main(
        ["flag-repeated-deletes", *folders(tmp_path), "--limit=2", "--window=30s"],
        spark,
    )
    assert "deletes" in capsys.readouterr().out
    alerts_df = ChangeLog.open(spark, f"{tmp_path}/output/alerts").read()
    assert collect_tuples(alerts_df, "line_id", "deletes") == [(1, 2), (2, 2)]


def test_monitors_json_stream_defined_by_schema_file(spark, tmp_path):
    fields = [{"name": "at", "type": "long"}, {"name": "door"}]
    schema_path = tmp_path / "schema.json"
    schema_path.write_text(
        json.dumps({"log_type": "doors", "time_field": "at", "fields": fields})
    )
    log_records = [
        message(n, json.dumps({"at": n, "door": door}), "doors")
        for n, door in enumerate("ab")
    ]
    append_parquet_file(tmp_path / "input", "service_log", log_records)
    policies_path = append_parquet_file(
        tmp_path / "policies",
        "alert_policies",
        [policy(1, "p", "doors", ("door", "eq", "b"))],
    )
    cli.main(
        [
            "monitor-json-stream",
            *folders(tmp_path),
            f"--policies={policies_path}",
            f"--schema={schema_path}",
        ],
        spark,
    )
    alerts_df = ChangeLog.open(spark, f"{tmp_path}/output/doors_alerts").read()
    assert collect_tuples(alerts_df, "policy_id", "door") == [("p", "b")]


def test_saves_query_result_as_parquet(spark, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "--show=0",
            "query",
            "entity_top_groups",
            "--data",
            data_dir("sf0.001"),
            "--save",
            output_path,
        ],
        spark,
    )
    assert spark.read.parquet(output_path).count() == 10
