"""Scratch directory setup for queries that run a job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardlight.session import new_scratch_path
from wardlight.sources.inputs import get_table_path
from wardlight.streaming.runner import StreamRun

# Files per micro-batch, so that streaming queries can process a large table incrementally.
FILES_PER_BATCH_SETTING = "spark.wardlight.filesPerBatch"


def create_stream_run(spark: SparkSession, data_dir: str, table: str) -> StreamRun:
    """Create a runner that streams a table in ``data_dir`` to new output and state directories."""
    scratch_dir = new_scratch_path(spark, table)
    return StreamRun(
        spark,
        input=get_table_path(data_dir, table),
        output=f"{scratch_dir}/output",
        state=f"{scratch_dir}/state",
        files_per_batch=int(spark.conf.get(FILES_PER_BATCH_SETTING, "0")),
    )


def create_batch_job_args(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[SparkSession, str, str]:
    """Return the session, source path and a new output directory for a single-table batch job."""
    return spark, get_table_path(data_dir, table), new_scratch_path(spark, table)
