"""Tests for column functions on typical values and edge cases."""

import math
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import at, append_parquet_file, make_df, rows
from wardlight.functions import documents, numbers, paths, patterns, text, times
from wardlight.plans.entities.queries import entity_field_functions
from wardlight.sources.spans import day_partition


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = make_df(spark, f"x {input_type}", [(value,) for value in cases])
        actual = [
            row["y"] for row in rows(input_df.select(column_fn(F.col("x")).alias("y")))
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_normalize_path(check):
    cases = {
        "/a/b": "/a/b",
        "a/b/././../c": "./a/c",
        "./a//b/": "/a/b",
        "/a/../../b": "/b",
        "a/..": "/",
        "/": "/",
        "/.hidden/... /é": "/.hidden/... /é",
        ".x": "/.x",
        "/d" * 3000 + "/..": "/d" * 2999,
        None: None,
    }
    check(paths.normalize_path, cases)


def test_ancestors(check):
    check(paths.ancestors, {"/a/b/c": ["/", "/a", "/a/b"], "/é": ["/"], "/": []})


def test_short_user_name(check):
    cases = {
        "ana/node1@EXAMPLE.COM (auth:SIMPLE)": "ana",
        "ana@EXAMPLE.COM (auth:SIMPLE)": "ana",
        " ana (auth:PROXY) via gate": "ana",
        "ana (auth:PROXY) via gate/host": "ana (auth:PROXY) via gate",
        "\tAna\n": "Ana",
        "": "",
    }
    check(text.short_user_name, cases)


def test_case_insensitive_matching_ignores_only_ascii_case(check):
    check(
        lambda x: text.equals_ignore_case(x, F.lit("Ké")),
        {"ké": True, "KÉ": False, None: None},
    )
    check(lambda x: text.contains_ignore_case(x, F.lit("k")), {"aKb": True, "K": False})
    check(
        lambda x: patterns.full_match(x, "a|b", True),
        {"A": True, "ab": False, "a\n": False},
    )


def test_text_operations(check):
    check(
        lambda x: text.replace_first(x, r"\d+", "$"),
        {"a12b3": "a$b3", "7": "$", "": ""},
    )
    check(lambda x: text.char_at(x, 1), {"a😀b": "😀", "a": None})
    check(lambda x: text.compare(x, F.lit("b")), {"a": -1, "b": 0, "é": 1, None: None})
    check(text.to_hex, {"é:": "c3a93a"})
    check(text.from_hex, {"c3a93a": "é:", "ff": None, "xy": None})


def test_anchor_pattern_validates_and_anchors_regex(check):
    def is_full_match(pattern):
        return F.regexp_like(F.lit("a+b"), patterns.anchor_pattern(pattern))

    cases = {
        "a.b": True,
        "a": False,
        r"\Qa+b": True,
        "(?x) a.b # note": True,
        "a(": None,
        ")(": None,
    }
    check(is_full_match, cases)


def test_numeric_functions(check):
    check(
        numbers.parse_decimal,
        {"-1.5": -1.5, ".5e1": 5.0, "NaN": None, "1e999": None, "1d": None},
    )
    check(numbers.parse_integer, {"+7": 7, " 7": None, "7.0": None, "9" * 19: None})
    check(numbers.drop_fraction, {-1.9: -1.0, 2.5: 2.0, 1e300: 1e300}, "double")
    check(
        numbers.finite,
        {1.0: 1.0, math.inf: None, -math.inf: None, math.nan: None},
        "double",
    )
    check(
        lambda x: numbers.percent(F.lit(100.07), x),
        {200.0: 50.04, -200.0: -50.04, 0.0: None},
        "double",
    )


def test_log_timestamps_are_validated_and_use_utc(check):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 120_000, UTC)
    cases = {
        "2024-03-10 02:30:00,120 x": dst_gap_ts,
        "2024-03-10 02:30:00,120": None,
        "2024-02-30 02:30:00,120 x": None,
        "2024-03-10 24:00:00,000 x": None,
        "2024-03-10 23:59:60,000 x": None,
        "0000-03-10 02:30:00,120 x": None,
    }
    check(times.leading_log_time, cases)
    check(
        times.format_utc,
        {dst_gap_ts: "2024-03-10 02:30:00,120", None: None},
        "timestamp",
    )


def test_time_truncation_handles_pre_epoch_and_extreme_timestamps(check):
    pre_epoch_ts = times.EPOCH - times.SECOND / 1000
    check(
        times.utc_day,
        {pre_epoch_ts: date(1969, 12, 31), at(): date(2024, 3, 4)},
        "timestamp",
    )
    minute_cases = {pre_epoch_ts: times.EPOCH - times.MINUTE}
    check(lambda x: times.period_start(x, times.MINUTE), minute_cases, "timestamp")
    boundary_cases = {2**63 - 1: "9999-12-31", -(2**63): "0001-01-01"}
    check(lambda x: day_partition(times.from_epoch_millis(x)), boundary_cases, "long")
    far_future_cases = {10**15: 10**15 // 86_400_000}
    check(
        lambda x: F.unix_date(times.utc_day(times.from_epoch_millis(x))),
        far_future_cases,
        "long",
    )


def test_only_well_formed_json_is_decoded(check):
    # Synthetic, deliberately malformed inputs.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a"',
        "[]",
        "",
    ]
    cases = {
        ' {"a": 1} ': {"a": 1},
        "{}": {"a": None},
        **dict.fromkeys([*malformed, "null", None]),
    }
    check(lambda x: documents.decode_json(x, "struct<a int>"), cases)


def test_html_text(check):
    cases = {
        " <b>a</b>\n &lt;b&gt; &amp;lt; &#x27;&apos;&eacute; ": "a <b> &lt; ''é",
        "a & b": "a & b",
    }
    check(documents.html_text, cases)


def test_field_functions_match_python_reference(spark, tmp_path):
    job_names = [" Export_Straße_12 ", "a_b_0123456789012345678", "\t😀_7", "", None]
    runs = [
        {
            "run_id": n,
            "ts": at(3725.5),
            "job_name": name,
            "queue": "etl",
            "status": "Failed",
        }
        for n, name in enumerate(job_names)
    ]
    append_parquet_file(tmp_path / "job_runs.parquet", "job_runs", runs)
    for row in rows(entity_field_functions(spark, str(tmp_path))):
        name = job_names[row["run_id"]]
        label = "NA" if name is None else name.strip(" ")
        suffix_match = re.search(r"_([0-9]{1,18})\Z", label)
        assert row == {
            "run_id": row["run_id"],
            "label": label,
            "label_length": len(label),
            "head": label[:3],
            "reversed": label[::-1],
            "upper_label": label.upper(),
            "masked": re.sub("[0-9]+", "#", label),
            "dashed": label.replace("_", "-", 1),
            "label_hex": label.encode().hex(),
            "suffix_no": suffix_match and int(suffix_match[1]),
            "is_export": label.lower().startswith("export_"),
            "is_failed": True,
            "queue_order": (label > "etl") - (label < "etl"),
            "ts_text": "2024-03-04 01:02:05,500",
            "hour_start": at(minutes=60),
        }
