"""Configure a streaming job's input, output and state locations, and run its query."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardlight.session import temporaries
from wardlight.sources.batches import BATCH_COLUMN, NUM_KEY_SHARDS
from wardlight.sources.folders import Folder
from wardlight.sources.inputs import read_stream
from wardlight.sources.tables import AppendTable, ChangeLog


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming job with the given paths and trigger settings.

    ``input`` is a Parquet path or ``kafka://servers/topic``. ``every`` is the trigger interval, such
    as "30 seconds", and keeps the job running; without it the job processes the available input and
    returns. Restarting with the same paths resumes from the checkpoint.
    """

    spark: SparkSession
    input: str
    output: str
    state: str
    every: str | None = None
    files_per_batch: int | None = None

    def read(self, table: str, location: str | None = None) -> DataFrame:
        """Read the input, or ``location`` if given, as a stream with the schema of ``table``."""
        return read_stream(
            self.spark, location or self.input, table, self.files_per_batch
        )

    def journal(
        self, name: str, key: Sequence[str], time: str | None = "ts"
    ) -> AppendTable:
        """Return an append-only state table for input that the job needs to reread."""
        return AppendTable(self.spark, f"{self.state}/{name}", key, time)

    def stage(
        self, name: str, key: Sequence[str], time: str | None = "ts"
    ) -> ChangeLog:
        """Return a changelog state table for an intermediate result."""
        return ChangeLog(self.spark, f"{self.state}/{name}", key, time)

    def facts(
        self,
        name: str,
        key: Sequence[str],
        time: str | None = "ts",
        split_by: Sequence[str] = (),
    ) -> AppendTable:
        """Return an append-only output table for rows that are final once written."""
        return AppendTable(self.spark, f"{self.output}/{name}", key, time, split_by)

    def result(
        self,
        name: str,
        key: Sequence[str],
        time: str | None = "ts",
        split_by: Sequence[str] = (),
    ) -> ChangeLog:
        """Return a changelog output table for results that late data can revise."""
        return ChangeLog(self.spark, f"{self.output}/{name}", key, time, split_by)

    def keyed_result(self, name: str, key: Sequence[str]) -> ChangeLog:
        """Return an output table updated by key at any age; a batch reads only its keys' shards."""
        return ChangeLog(
            self.spark, f"{self.output}/{name}", key, shards=NUM_KEY_SHARDS
        )

    def each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch(batch, batch_id)`` for every micro-batch.

        A failed batch is retried with the same ID, which the tables use to skip writes that were
        already committed. Data materialized during a batch is cleaned up when the batch ends.
        """

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with temporaries(self.spark):
                process_batch(batch, batch_id)

        self._check_folders_belong_together()
        self.start(stream_df.writeStream.foreachBatch(process_with_cleanup))
        if not Folder(self.spark, self.state).matching("progress/commits/[0-9]*"):
            # No input has arrived yet. Process an empty batch so the job's tables can be read.
            process_with_cleanup(self.spark.createDataFrame([], stream_df.schema), -1)

    def start(self, writer: DataStreamWriter) -> None:
        """Run a streaming query with the configured trigger, checkpointing to the state directory."""
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = writer.trigger(**trigger_options).start(
            checkpointLocation=f"{self.state}/progress"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _check_folders_belong_together(self) -> None:
        # A new checkpoint restarts batch IDs at 0, which existing tables would skip as committed.
        is_new_checkpoint = not Folder(self.spark, self.state).exists("progress")
        if is_new_checkpoint and Folder(self.spark, self.output).matching(
            f"*/{BATCH_COLUMN}=0"
        ):
            raise FileExistsError(
                f"{self.output} was written with another state folder"
            )
