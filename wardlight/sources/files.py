"""Readers for log files and CSV exports, including metadata derived from their paths."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.times import DAY, EPOCH, HOUR, MINUTE
from wardlight.session import overridden, new_scratch_path, run_concurrently
from wardlight.sources.folders import Folder, escape_glob

# Supported path template fields, each with its strftime format and the step used to expand it.
TEMPLATE_FIELDS = {
    "yyyy": ("%Y", DAY),
    "MM": ("%m", DAY),
    "dd": ("%d", DAY),
    "HH": ("%H", HOUR),
    "mm": ("%M", MINUTE),
}

_PLACEHOLDER_PATTERN = re.compile(r"\$\{([^}]*)\}")
_TEMPLATE_FIELD_PATTERN = re.compile("|".join(TEMPLATE_FIELDS))

_USER_PARTITION_PREFIX = "user_name="
# The CSV parser allocates one buffer per file, about a million characters by default.
_CSV_BUFFER_CHARS = 1 << 15
# Enough to keep the cores busy while the next scan is planned.
_MAX_CONCURRENT_SCANS = 3


def stream_log_files(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Recursively stream plain and compressed text files as ``(path, line)`` rows."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(root).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def expand_template(
    template: str, instant: datetime, duration: timedelta
) -> dict[str, datetime]:
    """Expand a path template over the epoch-aligned period containing ``instant``.

    Templates such as ``${yyyy-MM-dd}/${HH}`` are rendered in UTC. The result maps each directory
    to its earliest timestamp in the period.
    """
    used_fields = _TEMPLATE_FIELD_PATTERN.findall(
        " ".join(_PLACEHOLDER_PATTERN.findall(template))
    )
    step = min((TEMPLATE_FIELDS[field][1] for field in used_fields), default=DAY)
    start = instant - (instant - EPOCH) % duration
    time, dir_times = start.astimezone(EPOCH.tzinfo), {}

    def render_placeholder(placeholder: re.Match) -> str:
        return _TEMPLATE_FIELD_PATTERN.sub(
            lambda field: time.strftime(TEMPLATE_FIELDS[field[0]][0]), placeholder[1]
        )

    while time < start + duration:
        dir_times.setdefault(
            _PLACEHOLDER_PATTERN.sub(render_placeholder, template).strip("/"), time
        )
        time += step - (time - EPOCH) % step
    return dir_times


def read_dated_folders(
    spark: SparkSession,
    root: str,
    template: str,
    instant: datetime,
    duration: timedelta,
) -> DataFrame:
    """Read one period's directories under ``root`` as ``(folder_time, line)`` rows.

    Missing directories are skipped, and no other directory is listed or read.
    """
    root_dir = Folder(spark, root)
    dir_times = expand_template(template, instant, duration)
    existing_dirs = {
        name: time for name, time in dir_times.items() if root_dir.exists(name)
    }
    dir_times_df = spark.createDataFrame(
        list(existing_dirs.items()), "folder string, folder_time timestamp"
    )
    if not existing_dirs:
        return dir_times_df.select("folder_time", F.col("folder").alias("line"))

    depth = template.strip("/").count("/") + 1
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    relative_dir = F.array_join(
        F.slice(F.split(file_path, "/"), -depth - 1, depth), "/"
    )
    raw_df = spark.read.text(
        [escape_glob(f"{root_dir.path}/{name}") for name in existing_dirs]
    )
    lines_df = raw_df.select(relative_dir.alias("folder"), F.col("value").alias("line"))
    return lines_df.join(F.broadcast(dir_times_df), "folder").select(
        "folder_time", "line"
    )


def _list_user_partitions(root_dir: Folder, users_df: DataFrame) -> list[str]:
    """List the partition paths under ``root_dir`` whose ``user_name`` is in ``users_df``."""
    names = (
        name for name in root_dir.names() if name.startswith(_USER_PARTITION_PREFIX)
    )
    partitions = [
        (name, unquote(name.removeprefix(_USER_PARTITION_PREFIX))) for name in names
    ]
    partitions_df = root_dir.spark.createDataFrame(
        partitions, "folder string, user_name string"
    )
    matched_df = partitions_df.join(
        users_df.select("user_name").distinct(), "user_name", "left_semi"
    )
    return sorted(
        escape_glob(f"{root_dir.path}/{row.folder}") for row in matched_df.collect()
    )


def _small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for scanning many small files.

    Listing uses one task per core rather than per directory. A read task handles up to 256 files;
    more would increase memory use, because a task retains each file's parser until it finishes.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.openCostInBytes": "128k",
    }


def read_user_exports(
    spark: SparkSession,
    root: str,
    users_df: DataFrame,
    schema: str,
    header: bool = True,
    users_per_scan: int = 2000,
) -> DataFrame:
    """Read the CSV exports under ``user_name=<user>/log_day=<date>`` for the users in ``users_df``.

    Users without a partition are skipped, and other users' partitions are never listed or read.
    Spark keeps each scan's file index in memory, so the records are imported in chunks of
    ``users_per_scan`` users into a staging table in shared scratch storage.
    """
    root_dir = Folder(spark, root)
    partition_paths = _list_user_partitions(root_dir, users_df)
    full_schema = StructType.fromDDL(f"user_name string, {schema}, log_day date")
    if not partition_paths:
        return spark.createDataFrame([], full_schema)
    staging_path = new_scratch_path(spark, "imported")

    def import_chunks(worker_id: int) -> None:
        for offset in range(0, len(partition_paths), users_per_scan)[
            worker_id::_MAX_CONCURRENT_SCANS
        ]:
            reader = spark.read.options(
                basePath=root_dir.path, inputBufferSize=_CSV_BUFFER_CHARS
            )
            chunk_paths = partition_paths[offset : offset + users_per_scan]
            chunk_df = reader.csv(
                chunk_paths,
                schema=full_schema,
                header=header,
                multiLine=True,
                escape='"',
            )
            chunk_df.write.parquet(f"{staging_path}/{offset}")

    with overridden(spark, _small_file_settings(spark)):
        run_concurrently(
            spark,
            (
                partial(import_chunks, worker_id)
                for worker_id in range(_MAX_CONCURRENT_SCANS)
            ),
        )
        return spark.read.schema(full_schema).parquet(
            staging_path, recursiveFileLookup=True
        )
