"""Compare the parsers with plain Python reference implementations on randomly corrupted text."""

import json
import random
import re
import string
from datetime import UTC, datetime
from html import unescape
from xml.etree import ElementTree

import pyarrow.parquet as pq

from tests.support import data_dir, make_df, rows, collect_tuples
from wardlight.jobpages.configs import parse_config_pages
from wardlight.logs.hbase_audit import parse_hbase_lines
from wardlight.logs.hdfs_audit import FIELD_DELIMITERS, parse_audit_lines
from wardlight.logs.json_events import QUERY_LOG_SCHEMA, parse_json_lines
from wardlight.metrics.jmx import parse_bean_probes

INSERTIONS = [*" \t\n:,=/()[]{}\"'\\<>&9-.@;é😀", "dst=", "null", "&amp;", "<!-- -->"]


def damaged(table: str, text_column: str, **filters: str) -> list[dict]:
    """Return three copies of up to 1,000 matching rows, with random edits or truncated text."""
    rng = random.Random(8)
    source_rows = pq.read_table(f"{data_dir('sf0.01')}/{table}.parquet").to_pylist()
    samples = [
        row
        for row in source_rows
        if row[text_column] and row.items() >= filters.items()
    ][:1000]
    corrupted_rows = []
    for row_id, row in enumerate(samples * 3):
        start = rng.randrange(len(row[text_column]) + 1)
        end = rng.choice([start, start, start + 1, start + 8, len(row[text_column])])
        corrupted_text = (
            row[text_column][:start]
            + rng.choice(["", *INSERTIONS])
            + row[text_column][end:]
        )
        corrupted_rows.append(
            {**row, next(iter(row)): row_id, text_column: corrupted_text}
        )
    return corrupted_rows


def parse_json_or_none(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def parse_time_or_none(line: str) -> datetime | None:
    try:
        return datetime.strptime(line[:23], "%Y-%m-%d %H:%M:%S,%f").replace(tzinfo=UTC)
    except ValueError:
        return None


def test_hdfs_audit_parser_matches_reference(spark):
    def parse_line(line):
        delimiters = list(FIELD_DELIMITERS.values())
        offsets = [line.find(delimiter) for delimiter in delimiters]
        if (
            not re.match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} ", line)
            or offsets != sorted(offsets)
            or -1 in offsets
        ):
            return None
        if (timestamp := parse_time_or_none(line)) is None:
            return None
        allowed, ugi, host, cmd, *paths = (
            line[start + len(delimiter) : end].strip(string.whitespace)
            for delimiter, start, end in zip(delimiters, offsets, offsets[1:])
        )
        user = ugi.split(
            next((separator for separator in "/@" if separator in ugi), "(")
        )[0].strip(string.whitespace)
        return (
            timestamp,
            user,
            host,
            cmd,
            *(None if path == "null" else path for path in paths),
            allowed.lower() == "true",
        )

    lines = damaged("hdfs_audit_log", "line")
    expected = [
        (row["line_id"], *event) for row in lines if (event := parse_line(row["line"]))
    ]
    parsed = parse_audit_lines(
        make_df(spark, "hdfs_audit_log", lines), keep=["line_id"]
    )
    assert collect_tuples(parsed.rows) == expected
    assert parsed.rejects.count() == len(lines) - len(expected)


def test_hbase_audit_parser_matches_reference(spark):
    line_pattern = re.compile(
        r"(?s)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} .*?Access (allowed|denied) for user .*?"
        r"; remote address: /?(.*?); request: (.*?); context: \((.*)\)"
    )
    lines = damaged("service_log", "line", log_type="hbase")
    expected = []
    for row in lines:
        if (match := line_pattern.match(row["line"])) and parse_time_or_none(
            row["line"]
        ):
            pairs = (pair.split("=", 1) for pair in match[4].split(",") if "=" in pair)
            context = {name.strip(): value.strip() for name, value in pairs}
            expected.append(
                (row["line_id"], *match.group(1, 2, 3), context.get("action"))
            )
    events_df = parse_hbase_lines(make_df(spark, "service_log", lines)).rows
    assert (
        collect_tuples(events_df, "line_id", "status", "host", "request", "action")
        == expected
    )


def test_json_event_parser_matches_reference(spark):
    lines = damaged("service_log", "line", log_type="cql")
    documents = {row["line_id"]: parse_json_or_none(row["line"]) for row in lines}
    events = rows(
        parse_json_lines(make_df(spark, "service_log", lines), QUERY_LOG_SCHEMA).rows
    )
    assert {row["line_id"] for row in events} == {
        line_id for line_id, document in documents.items() if isinstance(document, dict)
    }
    for row in events:
        user = documents[row["line_id"]].get("user")
        assert row["user_name"] == (user if isinstance(user, str) else "NA")


def test_jmx_bean_parser_matches_reference(spark):
    probes = damaged("host_probes", "payload", kind="namenode_jmx")
    documents = {row["probe_id"]: parse_json_or_none(row["payload"]) for row in probes}
    expected = {
        probe_id: document["beans"]
        for probe_id, document in documents.items()
        if isinstance(document, dict) and "beans" in document
    }
    parsed = rows(parse_bean_probes(make_df(spark, "host_probes", probes)).rows)
    assert {
        row["probe_id"]: list(map(json.loads, row["beans"])) for row in parsed
    } == expected


def properties(spark, pages):
    parsed = rows(parse_config_pages(make_df(spark, "job_pages", pages)).rows)
    return {
        row["fetch_id"]: [tuple(item.values()) for item in row["properties"]]
        for row in parsed
    }


def test_xml_config_parser_matches_reference(spark):
    pages = damaged("job_pages", "body", kind="conf_xml")
    expected = {}
    for page in pages:
        try:
            root = ElementTree.fromstring(page["body"])
        except ElementTree.ParseError:
            continue
        if root.tag == "conf" and page["job_id"]:
            pairs = [
                (item.findtext("name"), item.findtext("value", ""))
                for item in root.findall("property")
            ]
            expected[page["fetch_id"]] = [pair for pair in pairs if pair[0]]
    actual = properties(spark, pages)
    mismatches = [
        page["body"]
        for page in pages
        if actual.get(page["fetch_id"]) != expected.get(page["fetch_id"])
    ]
    assert mismatches == []


def test_html_config_parser_matches_reference(spark):
    pages = damaged("job_pages", "body", kind="conf_html")
    actual = properties(spark, pages)
    for page in pages:
        table_match = re.search(
            r'(?s)<table id="conf">(<thead><tr>(<th>\w+</th>)*</tr></thead>.*)</table>',
            page["body"],
        )
        if "</table" not in page["body"].partition("conf")[2]:
            assert page["fetch_id"] not in actual
        elif table_match:
            for cells in re.findall(
                r"<tr>\n<td>([^<>]*)</td>\n<td>([^<>]*)</td>", table_match[1]
            ):
                if not re.search(r"&(?!(lt|gt|amp|#x27);)", " ".join(cells)):
                    assert (
                        tuple(" ".join(unescape(cell).split()) for cell in cells)
                        in actual[page["fetch_id"]]
                    )
