"""Parquet checkpoints for the intermediate results of multi-step jobs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wardlight.session import new_scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class CheckpointStore:
    """Checkpoints intermediate results to a new shared directory that is deleted on exit.

    A checkpoint survives executor loss and has a known size, so Spark can broadcast it if it is
    small and otherwise split skewed join keys. Its shuffle files are no longer needed and are
    cleaned up immediately. Call ``materialize`` on any result that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._folder = new_scratch_path(spark, label)
        self._numbers = count()

    def __enter__(self) -> CheckpointStore:
        self._was_off = self.spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
        self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._was_off:
            self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly checkpoint ``df`` and read it back."""
        return stored(df, f"{self._folder}/{next(self._numbers)}")
