"""A two-level index of captures by URL.

Index lines are sorted by a URL key with the host reversed, so a host and its subdomains are
adjacent, and are compressed in blocks. A sparse directory stores the first and last key of each
block. A lookup binary-searches the directory, then reads only the byte ranges of matching blocks.
Both levels are sharded by key range, so no task has to write or load either one in full.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import let
from wardlight.llm.blocks import map_rows
from wardlight.llm.members import GzipMemberReader, GzipMemberWriter, resolve_folder_uri

MAX_SHARDS = 100_000

_SHARD_SCHEMA = (
    "first_key string, last_key string, blocks string, directory string, length bigint"
)
_COMPRESSION_LEVEL = 6
# Matches a lowercase URL. The capture groups are host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)


def url_key(url: Column) -> Column:
    """Return a URL's SURT sort key: ``http://www.a.org:80/P?y&x#top`` becomes ``org,a)/p?x&y``."""

    def build_key(lower_url: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
        )
        labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
        sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
        return F.concat(
            F.array_join(F.reverse(labels), ","),
            F.regexp_replace(F.concat(F.lit(":"), port), "^:(80|443)?$", ""),
            F.lit(")"),
            F.regexp_replace(path, "^$", "/"),
            F.regexp_replace(sorted_query, "^(?=.)", "?"),
        )

    return let(F.lower(url), build_key)


def key_ranges(url: Column, match: str) -> Column:
    """Return the half-open key ranges ``[low, high)`` to scan for a URL.

    ``match`` is ``exact``, ``prefix`` (URLs that start with it), ``host`` (all URLs with the same
    host and port) or ``domain`` (also includes subdomains and other ports).
    """
    suffixes = {
        "exact": [("", "\x00")],
        "prefix": [("", "\U0010ffff")],
        "host": [(")", "*")],
        "domain": [(")", "*"), (",", "-"), (":", ";")],
    }
    if match not in suffixes:
        raise ValueError(f"match must be one of {', '.join(suffixes)}")

    def build_ranges(prefix: Column) -> Column:
        bounds = (
            [F.concat(prefix, F.lit(suffix)) for suffix in pair]
            for pair in suffixes[match]
        )
        return F.array(
            *(F.struct(low.alias("low"), high.alias("high")) for low, high in bounds)
        )

    key = url_key(url)
    return let(
        F.substring_index(key, ")", 1) if match in ("host", "domain") else key,
        build_ranges,
    )


def write_index(
    entries: DataFrame, folder: str, block_lines: int = 1000, shards: int | None = None
) -> None:
    """Index ``entries`` (a whitespace-free ``key`` and a single-line ``entry``) in a new folder.

    Entries for one key may span blocks and shards. The index is committed once its shard manifest
    is written. ``shards`` defaults to the number of shuffle partitions.
    """
    spark = entries.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if shards > MAX_SHARDS:
        raise ValueError(f"an index has at most {MAX_SHARDS} shards")
    uri = resolve_folder_uri(spark, folder)

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        block_writer, directory = None, []
        while block := list(islice(rows, block_lines)):
            block_writer = block_writer or GzipMemberWriter(uri, _COMPRESSION_LEVEL)
            lines = "".join(f"{key} {entry}\n" for key, entry in block)
            directory.append(
                (block[0][0], block[-1][0], *block_writer.add(lines.encode()))
            )
        if block_writer:
            directory_writer = GzipMemberWriter(uri, _COMPRESSION_LEVEL)
            directory_writer.add(json.dumps(directory).encode())
            file_names = block_writer.finish(".cdxj.gz"), directory_writer.finish(
                ".directory.gz"
            )
            yield directory[0][0], directory[-1][1], *file_names, directory_writer.size

    partitioned_df = entries.select("key", "entry").repartitionByRange(
        shards, "key", "entry"
    )
    manifest_df = map_rows(
        partitioned_df.sortWithinPartitions("key", "entry"), write_shard, _SHARD_SCHEMA
    )
    manifest_df.write.parquet(f"{folder}/shards")


def search_index(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the ``key`` and ``entry`` of the index lines in each distinct ``[low, high)`` range.

    Blocks are located and read in separate stages, so reads for a wide range or a hot key are
    spread across many tasks.
    """
    spark = ranges.sparkSession
    uri = resolve_folder_uri(spark, folder)
    shards = sorted(
        map(
            tuple,
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect(),
        )
    )

    def find_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        with closing(GzipMemberReader(uri)) as reader:
            load_directory = lru_cache(4)(
                lambda name, length: json.loads(reader.read(name, 0, length))
            )
            for low, high in rows:
                for _, _, blocks_file, *directory_ref in _find_overlapping(
                    shards, low, high
                ):
                    for _, _, offset, length in _find_overlapping(
                        load_directory(*directory_ref), low, high
                    ):
                        yield blocks_file, offset, length, low, high

    def read_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        with closing(GzipMemberReader(uri)) as reader:
            for block, requests in groupby(rows, itemgetter(0, 1, 2)):
                text = reader.read(*block).decode()
                lines = [tuple(line.split(" ", 1)) for line in text.split("\n")[:-1]]
                for *_, low, high in requests:
                    yield from lines[
                        bisect_left(lines, (low,)) : bisect_left(lines, (high,))
                    ]

    distinct_ranges = ranges.select("low", "high").distinct()
    sorted_ranges = distinct_ranges.repartitionByRange(
        "low", "high"
    ).sortWithinPartitions("low")
    schema = "file string, offset bigint, length bigint, low string, high string"
    blocks = map_rows(sorted_ranges, find_blocks, schema).hint(
        "rebalance", "file", "offset"
    )
    sorted_blocks = blocks.sortWithinPartitions("file", "offset")
    return map_rows(sorted_blocks, read_blocks, "key string, entry string")


def _find_overlapping(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the sorted ``(first_key, last_key, ...)`` spans that overlap ``[low, high)``."""
    start = bisect_left(spans, low, key=itemgetter(1))
    return spans[start : bisect_left(spans, high, start, key=itemgetter(0))]
