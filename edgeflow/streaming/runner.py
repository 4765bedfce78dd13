"""Base class for streaming jobs: file sources, checkpoints, side outputs and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from edgeflow.plans import sizing
from edgeflow.plans.scratch import MaterializedTable, materialize, temporary_tables
from edgeflow.sources import folders
from edgeflow.sources.keyed_table import KeyedTable


@dataclass
class StreamJob(ABC):
    """Incrementally update a result in the `output` directory as files arrive under `source`.

    Checkpoints and tables are both stored in `output`. Every table write is tagged with its batch id
    and every read sees the table as it was before that batch, so replaying a batch after a restart
    is idempotent.

    `state_partitions` defaults to the session's shuffle partition count. Spark fixes it on the first
    run and commits every partition in every batch, so size it for the state's eventual volume.
    """

    spark: SparkSession
    source: str
    output: str
    max_files_per_batch: int | None = None
    state_partitions: int | None = None

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches applied so far."""

    def side_outputs(self) -> dict[str, DataFrame]:
        """Return named streams of excluded input rows, each appended to `output`/<name>."""
        return {}

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a `trigger_interval` such as "1 minute", or else an available-now trigger."""
        writers = {
            "main": self.updates()
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_and_tidy)
        }
        for name, stream_df in self.side_outputs().items():
            writers[name] = stream_df.writeStream.format("parquet").option(
                "path", folders.join_path(self.output, name)
            )
        with sizing.shuffle_width(self.spark, self.state_partitions):
            return [
                self._launch(name, writer, trigger_interval)
                for name, writer in writers.items()
            ]

    def run(self, trigger_interval: str | None = None) -> dict:
        """Start and block until the available files are processed or, with `trigger_interval`, a query fails."""
        queries = self.start(trigger_interval)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        progress = queries[0].lastProgress
        return {"last_batch": progress.batchId if progress else None}

    def lines(self) -> DataFrame:
        """Read the source as a stream of text files with a single `line` column."""
        return self._reader().text(self.source).selectExpr("value AS line")

    def rows(self, schema: str) -> DataFrame:
        """Read the source as a stream of Parquet files."""
        return self._reader().schema(schema).parquet(self.source)

    def table(
        self, name: str, schema: str, *keys: str, bucket_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return the keyed table stored at `output`/<name>."""
        return KeyedTable(
            self.spark,
            folders.join_path(self.output, name),
            schema,
            keys,
            bucket_by=bucket_by,
        )

    def hold(self, batch_df: DataFrame, **metrics: str) -> MaterializedTable:
        """Materialize a batch and read it back in the job's own session, where adaptive execution applies."""
        table = materialize(batch_df, **metrics)
        return table.view(table.read_with(self.spark))

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )

    def _launch(
        self, name: str, writer: DataStreamWriter, trigger_interval: str | None
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=folders.join_path(self.output, "checkpoints", name)
        )

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self.apply(batch_df, batch_id)
