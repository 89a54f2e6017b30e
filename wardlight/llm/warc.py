"""Read and write web pages as WARC 1.1 archives with payload deduplication and a URL index.

An archive is a directory. ``records`` holds ``.warc.gz`` files with one gzip member per record,
``captures`` is a Parquet table of record locations, and ``index`` is its two-level index.
Only records listed in ``captures`` belong to the archive, so task retries are safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once, let
from wardlight.llm.blocks import map_rows
from wardlight.llm.capture_index import key_ranges, search_index, url_key, write_index
from wardlight.llm.members import GzipMemberReader, GzipMemberWriter, resolve_folder_uri
from wardlight.llm.steps import CheckpointStore
from wardlight.session import materialize

PLACEHOLDER_URL = "about:blank"

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_SCHEMA = (
    "url string, digest string, filename string, offset bigint, length bigint"
)
# The base-32 alphabets of Spark's conv() and RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORDS_PER_FILE = 100_000
# Records in the same 4 MiB offset bucket of a file are read by the same task.
_OFFSET_BUCKET_BITS = 22


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest of a payload as uppercase Base32."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        )
        padded = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(padded, _RADIX_DIGITS, _BASE32_DIGITS)

    return let(F.sha1(payload), hex_to_base32)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression_level: int = 1,
    block_lines: int = 1000,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: pages with the smallest id become response records and
    the rest become revisit records. A page with a null id is always a response. A null URL is
    written as ``about:blank``, and whitespace in URLs is percent-encoded. Other columns are
    ignored. Files are gzipped at ``compression_level`` and roll over on reaching ``file_bytes``.
    """
    spark = pages.sparkSession
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    records_uri = resolve_folder_uri(spark, f"{archive_dir}/records")
    payloads = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        _target_uri(F.col("url")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    payloads = with_columns_evaluated_once(
        payloads, digest=payload_digest(F.col("payload"))
    )

    def write_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        while True:
            writer, written = None, []
            for record, url, digest in records:
                if not writer:
                    writer = GzipMemberWriter(records_uri, compression_level)
                    writer.add(_build_warcinfo_record(date, record))
                written.append((url, digest, writer.add(record)))
                if writer.size >= file_bytes or len(written) == _RECORDS_PER_FILE:
                    break
            if not writer:
                return
            filename = writer.finish(".warc.gz")
            yield from (
                (url, digest, filename, *byte_range)
                for url, digest, byte_range in written
            )

    with CheckpointStore(spark, "archive") as checkpoints:
        originals = checkpoints.store(
            payloads.filter(
                F.col("page_id").isNotNull()
                & (F.length("payload") >= min_revisit_bytes)
            )
            .groupBy("digest")
            .agg(
                F.min(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("pages"),
            )
            .filter("pages > 1")
        )
        records = payloads.join(originals, "digest", "left").select(
            _serialize_record(date), "url", "digest"
        )
        map_rows(records, write_partition, _CAPTURE_SCHEMA).write.parquet(
            f"{archive_dir}/captures"
        )

    captures = spark.read.schema(_CAPTURE_SCHEMA).parquet(f"{archive_dir}/captures")
    entry = F.concat(F.lit(f"{captured_at:%Y%m%d%H%M%S} "), F.to_json(F.struct("*")))
    entries = captures.select(url_key(F.col("url")).alias("key"), entry.alias("entry"))
    write_index(entries, f"{archive_dir}/index", block_lines)


def read_records(
    urls: DataFrame, archive_dir: str, match: str = "exact", url: str = "url"
) -> DataFrame:
    """Look up URLs in an archive's index and read their records by byte range.

    See ``key_ranges`` for ``match``. Each record is returned once, even if requested repeatedly. A
    null URL matches pages written without one, and an unknown URL matches nothing. The output has
    ``page_id``, ``url``, ``record_type``, ``payload``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` and ``refers_to_url``. A revisit has a null payload and the size and digest of its
    original. A response whose payload does not match its digest raises an error.
    """
    records_uri = resolve_folder_uri(urls.sparkSession, f"{archive_dir}/records")
    ranges = urls.select(F.inline_outer(key_ranges(_target_uri(F.col(url)), match)))
    entry = F.from_json(F.split("entry", " ", 2)[1], _CAPTURE_SCHEMA)
    offset_bucket = F.shiftright("offset", _OFFSET_BUCKET_BITS).alias("stretch")
    # Location rows are small but their records are large, so AQE must not coalesce the partitions.
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = (
        search_index(ranges, f"{archive_dir}/index")
        .select(F.inline_outer(F.array(entry)))
        .select("filename", "offset", "length", offset_bucket)
        .distinct()
        .repartition(num_partitions, "filename", "stretch")
        .sortWithinPartitions("filename", "offset")
        .drop("stretch")
    )

    def read_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        with closing(GzipMemberReader(records_uri)) as reader:
            for location in partition:
                warc_header, http_header, body = reader.read(*location).split(
                    _BLANK_LINE, 2
                )
                yield warc_header.decode(), http_header.decode(), body.removesuffix(
                    _BLANK_LINE
                )

    return _parse_records(
        map_rows(
            locations, read_partition, "header string, http string, payload binary"
        )
    )


def read_pages(
    urls: DataFrame, archive_dir: str, match: str = "exact", url: str = "url"
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` via ``read_records``, resolving revisit records."""
    records = materialize(read_records(urls, archive_dir, match, url))
    revisits = records.filter("record_type = 'revisit'")
    originals = read_records(revisits, archive_dir, url="refers_to_url").filter(
        "payload IS NOT NULL"
    )
    payloads = originals.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved = revisits.drop("payload").join(materialize(payloads), "payload_digest")
    pages = records.filter("record_type = 'response'").unionByName(resolved)
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(url, F.lit(PLACEHOLDER_URL))


def _serialize_record(date: str) -> Column:
    """Serialize a page as a WARC record. A revisit keeps the HTTP header and omits the payload."""
    original = F.col("original")
    digest = F.col("digest")
    is_revisit = F.coalesce(original["page_id"] < F.col("page_id"), F.lit(False))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": F.lit(date),
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("url"), digest, date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    headers = F.concat(_header("WARC/1.1", fields), http_header).cast("binary")
    return F.concat(headers, body, F.lit(_BLANK_LINE)).alias("record")


def _header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header block with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF))


def _record_id(page_id: Column, url: Column, digest: Column, date: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive the id of its original."""
    hex_digest = F.md5(
        F.concat_ws(" ", page_id.cast("string"), url, digest, F.lit(date))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_warcinfo_record(date: str, first_record: bytes) -> bytes:
    body = f"software: wardlight{_CRLF}format: WARC File Format 1.1{_CRLF}"
    lines = [
        "WARC/1.1",
        "WARC-Type: warcinfo",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_OID, first_record.hex()).urn}>",
        f"WARC-Date: {date}",
        "Content-Type: application/warc-fields",
        f"Content-Length: {len(body)}",
    ]
    return _CRLF.join([*lines, "", body]).encode() + _BLANK_LINE


def _parse_records(records: DataFrame) -> DataFrame:
    parsed = with_columns_evaluated_once(
        records,
        warc=F.str_to_map("header", F.lit(_CRLF), F.lit(": ")),
        size=F.substring_index("http", "Content-Length: ", -1).cast("bigint"),
    )
    warc = F.col("warc")
    is_response = warc["WARC-Type"] == "response"
    digest = F.substring_index(warc["WARC-Payload-Digest"], ":", -1)
    corruption_error = F.raise_error(
        F.concat(F.lit("damaged record "), warc["WARC-Record-ID"])
    )
    digest_check = F.when(
        is_response & (payload_digest(F.col("payload")) != digest), corruption_error
    )
    return parsed.select(
        warc["WARC-Page-ID"].cast("bigint").alias("page_id"),
        warc["WARC-Target-URI"].alias("url"),
        warc["WARC-Type"].alias("record_type"),
        F.when(is_response, F.col("payload")).alias("payload"),
        F.when(is_response, F.length("payload"))
        .otherwise(F.col("size"))
        .alias("payload_bytes"),
        digest_check.otherwise(digest).alias("payload_digest"),
        warc["WARC-Refers-To-Page-ID"].cast("bigint").alias("refers_to"),
        warc["WARC-Refers-To-Target-URI"].alias("refers_to_url"),
    )
