"""Spark session defaults, shared scratch storage and checkpointing helpers."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every micro-batch builds and compiles the same plans, which overflow the default codegen
    # cache. Capturing a column's call site for debugging costs more than building the column.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8
_MAX_OPEN_PARTITIONS = 16

# Scratch directories created by this module inside the innermost ``temporaries`` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("made")


def build_session(
    app_name: str = "wardlight",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name shared
    storage, because anything kept on one machine is lost with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wardlight-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage for a single run's temporary data."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        _scratch_paths.get([]).append(checkpoint_path.get())
    return checkpointed_df


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute small aggregate metrics in the same pass."""
    summary = F.to_json(
        F.struct(*(value.alias(name) for name, value in aggregates.items()))
    )
    observed_df = df.observe("summary", summary.alias("json"))
    checkpointed_df = materialize(observed_df)
    # An ``Observation`` would wait for an event that a busy listener bus may drop.
    metrics_row = observed_df._jdf.queryExecution().observedMetrics().apply("summary")
    return checkpointed_df, json.loads(metrics_row.getString(0))


def measured(df: DataFrame) -> DataFrame:
    """Materialize a lookup table as Parquet so Spark knows its size and broadcasts it if small."""
    path = new_scratch_path(df.sparkSession, "lookup")
    df.write.parquet(path)
    _scratch_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, partition_id: Column, num_partitions: int
) -> list[DataFrame]:
    """Materialize ``df`` and return one DataFrame per partition, each reading only its own files.

    ``partition_id`` assigns each row to a partition, from 0 to ``num_partitions - 1``.
    """
    spark = df.sparkSession
    partitioned_df = df.withColumn("_part", partition_id)
    path = new_scratch_path(spark, "parts")
    # A task skips sorting its rows if it can keep a writer open for every partition.
    with overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_PARTITIONS)}
    ):
        partitioned_df.write.partitionBy("_part").parquet(path)
    _scratch_paths.get([]).append(path)
    stored_df = spark.read.schema(partitioned_df.schema).parquet(path)
    return [
        stored_df.filter(F.col("_part") == i).drop("_part")
        for i in range(num_partitions)
    ]


def ensure_min_partitions(batch_df: DataFrame) -> DataFrame:
    """Repartition a micro-batch if it has fewer partitions than the default parallelism."""
    cores = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(cores)
        if batch_df.rdd.getNumPartitions() < cores
        else batch_df
    )


@contextmanager
def temporaries(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data written by :func:`materialize` and its variants in the block."""
    paths: list[str] = []
    token = _scratch_paths.set(paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def meanwhile(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run independent Spark actions in background threads and wait for them on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        yield
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently and wait for all of them to finish."""
    with meanwhile(spark, *actions):
        pass
