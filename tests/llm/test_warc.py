"""Tests for WARC format validity, write/read round trips and byte-range index lookups."""

import base64
import gzip
import hashlib
import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import table
from tests.support import make_df, collect_tuples
from wardlight.llm.capture_index import search_index, url_key, write_index
from wardlight.llm.members import GzipMemberReader, GzipMemberWriter
from wardlight.llm.warc import read_pages, read_records, write_archive

# Synthetic pages, including one whose payload looks like a WARC record boundary.
PAGES = [
    (5, "http://www.example.org/a?y=2&x=1#top", "<p>same</p>"),
    (2, "https://example.org/b", "<p>same</p>"),
    (2, "https://example.org/b", "<p>same</p>"),
    (None, "https://example.org:8080/c", "<p>same</p>"),
    (3, "https://blog.example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (4, None, None),
    (6, "https://example-two.org/a b\r\nWARC-Type: x", ""),
    (7, "not a url", "é🙂" * 500_000),
    *((page_id, "http://busy.test/", f"page {page_id}") for page_id in range(100, 160)),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = (
        table(spark, "pages", PAGES).withColumn("digest", F.lit(1)).repartition(3)
    )
    date = datetime(2024, 3, 4, tzinfo=UTC)
    write_archive(pages_df, str(archive_dir), date, file_bytes=4000, block_lines=4)
    return archive_dir


def test_reads_all_records_with_duplicate_payloads_as_revisits(spark, archive):
    records_df = read_records(table(spark, "pages", PAGES), str(archive))
    original_by_revisit = {5: 2, 6: 4}
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            page_id in original_by_revisit,
            original_by_revisit.get(page_id),
        )
        for page_id, _, html in sorted(PAGES, key=lambda page: page[0] or 0)
    ]
    is_revisit = F.col("record_type") == "revisit"
    columns = "page_id", "payload_bytes", "payload_digest", is_revisit, "refers_to"
    assert collect_tuples(records_df, *columns) == expected


def test_files_parse_sequentially_as_standard_warc(archive):
    records, files = [], list((archive / "records").iterdir())
    for path in files:
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            remaining = remaining[int(fields["Content-Length"]) :]
            assert (version, remaining[:4]) == ("WARC/1.1", b"\r\n\r\n")
            records, remaining = [*records, fields], remaining[4:]
    assert len(files) > 3 and len(records) == len(PAGES) + len(files)
    response_ids = {
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    }
    referenced_ids = [
        r["WARC-Refers-To"] for r in records if r["WARC-Type"] == "revisit"
    ]
    assert len(referenced_ids) == 2 and response_ids.issuperset(referenced_ids)


@pytest.mark.parametrize(
    ("url", "match", "expected"),
    [
        ("HTTPS://example.org:443/a?x=1&y=2", "exact", [5]),
        ("example.org/b", "prefix", [2, 2]),
        ("example.org", "host", [2, 2, 5]),
        ("example.org", "domain", [None, 2, 2, 3, 5]),
        ("zzz.zzz/absent", "exact", []),
    ],
)
def test_url_match_types(spark, archive, url, match, expected):
    records_df = read_records(
        make_df(spark, "url string", [(url,)]), str(archive), match
    )
    assert [page_id for (page_id,) in collect_tuples(records_df, "page_id")] == expected


def test_revisit_resolves_to_payload_of_another_url(spark, archive):
    expected_df = table(spark, "pages", [PAGES[0], PAGES[4], PAGES[7]])
    actual_df = read_pages(expected_df, str(archive))
    assert collect_tuples(actual_df, "page_id", "html") == collect_tuples(
        expected_df, "page_id", "html"
    )


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "http://user@WWW.Example.org.:80/P?b&a#x": "org,example)/p?a&b",
        "https://a.b.test:8443": "test,b,a:8443)/",
        "": ")/",
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected_keys])
    assert dict(collect_tuples(urls_df, "url", url_key(F.col("url")))) == expected_keys


def test_index_search_reads_only_matching_block(spark, tmp_path):
    entries_df = spark.range(100).selectExpr(
        "format_string('k%03d', id) AS key", "'e' AS entry"
    )
    write_index(entries_df, str(tmp_path), block_lines=10, shards=1)
    directory = json.loads(
        gzip.decompress(next(tmp_path.glob("*.directory.gz")).read_bytes())
    )
    assert [row[:2] for row in directory] == [[f"k0{n}0", f"k0{n}9"] for n in range(10)]
    # Deliberately corrupt all blocks but the fifth.
    index_path, (_, _, offset, length) = next(tmp_path.glob("*.cdxj.gz")), directory[4]
    index_path.write_bytes(
        bytes(offset) + index_path.read_bytes()[offset : offset + length]
    )
    key_ranges_df = make_df(spark, "low string, high string", [("k040", "k050")])
    assert search_index(key_ranges_df, str(tmp_path)).count() == 10


def test_writer_is_idempotent_on_task_retry(tmp_path):
    for _ in range(2):
        writer = GzipMemberWriter(tmp_path.as_uri(), 1)
        writer.add(b"first")
        byte_range = writer.add(b"second")
        file_name = writer.finish(".gz")
    assert [path.name for path in tmp_path.iterdir()] == [file_name]
    assert GzipMemberReader(tmp_path.as_uri()).read(file_name, *byte_range) == b"second"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")]
    pages_df = table(spark, "pages", records)
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=4)
    actual = collect_tuples(
        read_records(pages_df, str(tmp_path)), "page_id", "refers_to"
    )
    assert actual == [(1, None), (2, None), (3, None), (4, 3)]
