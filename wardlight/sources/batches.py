"""The directory layout shared by all Parquet tables that the jobs write.

A table is a directory of numbered batches, ``batch=N/[...]/day=D/*.parquet``. Each batch is written
to a hidden staging directory and committed with an atomic rename. Writing an existing batch ID is
a no-op, so writes are idempotent and safe to retry after a failure. Files are never modified or
deleted. A table supports one writer at a time and, like streaming checkpoints, requires storage
with atomic renames.

A partition that spans many directories is compacted into one under ``_merged``, dropping retracted
rows. Reads then use the compacted copy; the original batches remain for downstream consumers.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.session import materialize_with_metrics
from wardlight.sources.folders import Folder, escape_glob
from wardlight.sources.spans import (
    UNDATED_PARTITION,
    TimeRanges,
    day_partition,
    collect_unit_ranges,
)

BATCH_COLUMN = "batch"
# Number of hash shards for tables that are read by key rather than by time.
NUM_KEY_SHARDS = 16

_DAY, _SHARD, _MERGED = "day", "shard", "_merged"
_COMPACTION_THRESHOLD = 8
_METADATA_FILE = "_batch.json"

# Maps each partition, e.g. "day=2024-03-04", to the [first, last] ranges of batches with its rows.
Manifest = dict[str, list[list[int]]]


def touches(time_ranges: TimeRanges | None, partition: str) -> bool:
    """Return whether the partition's day overlaps ``time_ranges``. None matches every day."""
    return time_ranges is None or time_ranges.touches(partition.rpartition("=")[2])


def is_in_shards(shards: Collection[int] | None, partition: str) -> bool:
    """Return whether the partition belongs to one of ``shards``. None matches every shard."""
    return shards is None or int(partition.split("/")[-2].partition("=")[2]) in shards


class MaterializedRows(NamedTuple):
    """A materialized DataFrame with its row count, time ranges and shards (None means all)."""

    rows: DataFrame
    size: int
    spans: TimeRanges | None
    shards: Collection[int] | None


class BatchStore:
    """A table of numbered, atomic batches, partitioned by ``split_by`` and the UTC day of ``time``.

    Each batch stores a cumulative manifest, so reads never list the contents of earlier batches.
    If ``shards`` is set, rows are also hash-partitioned by key into that many shards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        time: str | None = None,
        split_by: Sequence[str] = (),
        shards: int = 0,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.time = time
        self.split_by = list(split_by)
        self.shards = shards
        self._last_seen: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the key and partitioning recorded in its metadata."""
        metadata = cls(spark, path).metadata()
        shards = metadata.get("shards", 0)
        return cls(
            spark, path, metadata["key"], metadata["time"], metadata["split_by"], shards
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self.folder.exists(f"{BATCH_COLUMN}={batch_id}")

    def has_changes(self, batch_id: int) -> bool:
        """Return whether a committed batch contains any rows."""
        return bool(self.folders(batch_id=batch_id))

    def skip(self, batch_id: int) -> None:
        """Commit an empty batch to an existing table without running a Spark job."""
        self._publish(_new_staging_name(), batch_id, self.metadata())

    def locate(self, df: DataFrame) -> MaterializedRows:
        """Materialize ``df``, collecting its row count, time ranges and shards in the same pass."""
        aggregates = {"size": F.count(F.lit(1))}
        if self.time:
            aggregates["units"] = collect_unit_ranges(self.time)
        if self.shards:
            aggregates["shards"] = F.collect_set(self._shard())
        df, metrics = materialize_with_metrics(df, **aggregates)
        time_ranges = TimeRanges.from_units(metrics["units"]) if self.time else None
        return MaterializedRows(df, metrics["size"], time_ranges, metrics.get("shards"))

    def superseded_folders(self) -> list[str]:
        """List the directories that reads no longer reference and that can be garbage collected.

        Downstream jobs must have consumed them before they are deleted.
        """
        stored_dirs = (
            self._stored_folders(f"{root}{BATCH_COLUMN}=*")
            for root in ("", f"{_MERGED}/")
        )
        return sorted(set().union(*stored_dirs) - set(self.folders()))

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        last_id = self._last_seen
        if last_id is None:
            batch_ids = (
                int(name.partition("=")[2])
                for name in self.folder.matching(f"{BATCH_COLUMN}=*")
            )
            last_id = max(batch_ids, default=None)
        while last_id is not None and self.has_batch(last_id + 1):
            last_id += 1
        self._last_seen = last_id
        return last_id

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.last_batch() is not None

    def batches_behind(self, source: BatchStore) -> range:
        """Return the IDs of the ``source`` batches that this derived table has yet to process."""
        first_id = (
            self.last_batch() + 1 if self.exists() else source.metadata()["first_batch"]
        )
        return range(first_id, source.last_batch() + 1)

    def metadata(self) -> dict:
        """Return the schema, partitioning, manifest and notes as of the latest batch."""
        if (last_id := self.last_batch()) is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return json.loads(
            self.folder.read_text(f"{BATCH_COLUMN}={last_id}/{_METADATA_FILE}")
        )

    def follow(self) -> DataFrame:
        """Stream the rows written by each batch, with their ``batch`` ID, for downstream jobs."""
        schema = self._schema()
        reader = self.spark.readStream.schema(StructType([*schema]).add(_DAY, "string"))
        batch_glob = f"{escape_glob(self.folder.path)}/{BATCH_COLUMN}=*"
        return (
            reader.option("basePath", self.folder.path)
            .parquet(batch_glob)
            .select(schema.names)
        )

    def folders(
        self,
        time_ranges: TimeRanges | None = None,
        batch_id: int | None = None,
        shards: Collection[int] | None = None,
    ) -> list[str]:
        """List the table's partition directories, optionally pruned by time, shard or batch."""
        metadata, dirs = self.metadata(), []
        for partition, batch_ranges in metadata["contents"].items():
            if not (
                touches(time_ranges, partition) and is_in_shards(shards, partition)
            ):
                continue
            if batch_id is None:
                last_compacted, has_rows = metadata.get("merged", {}).get(
                    partition, (batch_ranges[0][0] - 1, 0)
                )
                dirs += [
                    f"{_MERGED}/{BATCH_COLUMN}={last_compacted}/{partition}"
                ] * has_rows
                batch_ids = [
                    n
                    for first, last in batch_ranges
                    for n in range(first, last + 1)
                    if n > last_compacted
                ]
            else:
                batch_ids = [
                    batch_id
                    for first, last in batch_ranges
                    if first <= batch_id <= last
                ]
            dirs += (f"{BATCH_COLUMN}={n}/{partition}" for n in batch_ids)
        return dirs

    def _schema(self) -> StructType:
        return StructType.fromJson(self.metadata()["schema"]).add(BATCH_COLUMN, "long")

    def _levels(self) -> list[str]:
        return [*self.split_by, *([_SHARD] if self.shards else []), _DAY]

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.shards))

    def _stored_folders(self, batch_pattern: str) -> list[str]:
        return self.folder.matching(
            "/".join([batch_pattern, *(f"{n}=*" for n in self._levels())])
        )

    def _pending(self, batch_id: int | None) -> int | None:
        """Return the batch ID to write (by default the next), or None if already committed."""
        if batch_id is None:
            return self.last_batch() + 1 if self.exists() else 0
        return None if self.has_batch(batch_id) else batch_id

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        kept: Manifest | None = None,
        **notes: object,
    ) -> None:
        """Commit a batch that adds ``df`` to the ``kept`` manifest, by default the current one."""
        initial_metadata = {"first_batch": batch_id, "contents": {}, "notes": {}}
        previous_metadata = self.metadata() if self.exists() else initial_metadata
        compacted = previous_metadata.get("merged", {})
        if kept is None and previous_metadata["contents"]:
            compacted |= self._merge_crowded(previous_metadata["contents"])

        staging_dir = self._stage(df)
        manifest = previous_metadata["contents"] if kept is None else kept
        for name in self._stored_folders(staging_dir):
            batch_ranges = manifest.setdefault(name.partition("/")[2], [])
            first = (
                batch_ranges.pop()[0]
                if batch_ranges and batch_ranges[-1][1] == batch_id - 1
                else batch_id
            )
            batch_ranges.append([first, batch_id])
        metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "key": self.key,
            "time": self.time,
            "split_by": self.split_by,
            "shards": self.shards,
            "first_batch": previous_metadata["first_batch"],
            "contents": manifest,
            "merged": compacted,
            "notes": {**previous_metadata["notes"], **notes},
        }
        self._publish(staging_dir, batch_id, metadata)

    def _stage(self, df: DataFrame) -> str:
        staging_dir = _new_staging_name()
        partitioned_df = df.withColumn(
            _DAY, day_partition(self.time) if self.time else F.lit(UNDATED_PARTITION)
        )
        if self.shards:
            partitioned_df = partitioned_df.withColumn(_SHARD, self._shard())
        writer = partitioned_df.hint("rebalance", *self._levels()).write.partitionBy(
            *self._levels()
        )
        writer.parquet(f"{self.folder.path}/{staging_dir}")
        return staging_dir

    def _publish(self, staging_dir: str, batch_id: int, metadata: dict) -> None:
        self.folder.write_text(f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata))
        self.folder.publish(staging_dir, f"{BATCH_COLUMN}={batch_id}")
        self._last_seen = batch_id

    def _merge_crowded(self, manifest: Manifest) -> dict[str, tuple[int, bool]]:
        """Compact fragmented partitions, mapping each to ``(last compacted batch, has rows)``.

        A day is compacted less often as its batch count grows, which balances the cost of
        rewriting it against the cost of opening many small files.
        """

        def get_partition_key(name: str) -> tuple[str, ...]:
            return tuple(name.split("/")[-len(BatchStore._levels(self)) :])

        dirs, batch_counts = self.folders(), Counter()
        for partition, batch_ranges in manifest.items() if self.time else ():
            batch_counts[get_partition_key(partition)] += sum(
                last - first + 1 for first, last in batch_ranges
            )
        dir_counts = Counter(map(get_partition_key, dirs)).items()
        fragmented = {
            key
            for key, n in dir_counts
            if n >= _COMPACTION_THRESHOLD and n * n >= 2 * batch_counts[key]
        }
        if not fragmented:
            return {}
        target_dir = f"{_MERGED}/{BATCH_COLUMN}={self.last_batch()}"
        if not self.folder.exists(target_dir):
            live_df = self._standing(
                [name for name in dirs if get_partition_key(name) in fragmented]
            )
            self.folder.publish(self._stage(live_df), target_dir)
        return {
            partition: (
                self.last_batch(),
                self.folder.exists(f"{target_dir}/{partition}"),
            )
            for partition in manifest
            if get_partition_key(partition) in fragmented
        }

    def _standing(
        self, dirs: Sequence[str], time_ranges: TimeRanges | None = None
    ) -> DataFrame:
        """Read the live (non-retracted) rows in ``dirs``, with their stored columns."""
        return self._scan(dirs, time_ranges).drop(BATCH_COLUMN)

    def _scan(
        self, dirs: Sequence[str], time_ranges: TimeRanges | None = None
    ) -> DataFrame:
        """Read the stored columns and the batch ID. No data file outside ``dirs`` is opened."""
        schema, dfs = self._schema(), []
        for root in ("", f"{_MERGED}/"):
            if names := [
                name for name in dirs if name.startswith(f"{root}{BATCH_COLUMN}=")
            ]:
                base_path = f"{self.folder.path}/{root}"
                paths = (escape_glob(f"{self.folder.path}/{name}") for name in names)
                reader = self.spark.read.schema(schema).option("basePath", base_path)
                dfs.append(reader.parquet(*paths).select(schema.names))
        if not dfs:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(null_cols).limit(0)
        df = dfs[0].union(dfs[1]) if dfs[1:] else dfs[0]
        return df if time_ranges is None else df.filter(time_ranges.may_hold(self.time))


def _new_staging_name() -> str:
    return f"_staged-{uuid.uuid4().hex}"
