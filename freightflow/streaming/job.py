"""Base class for streaming jobs, providing a landing directory source, checkpointing and backfills.

Spark replays interrupted micro-batches. Every job uses the batch id as the table version, which makes
writes idempotent, and any table that it also reads from is written last. Rows are therefore neither
lost nor duplicated. No job sets a watermark, so shipments are processed however late they arrive.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightflow.operators.batches import DEFAULT_BATCHES, split_into_batches
from freightflow.sources import files
from freightflow.sources.storage import Storage
from freightflow.sources.stored import StoredTable
from freightflow.sources.tables import SCHEMAS

ARRIVAL_ORDER_COLUMNS = {
    "shipments": "shipment_id",
    "location_updates": "update_id",
    "order_lines": "line_id",
}
# By default Spark would ignore a file that lands with a modification time more than a week old.
LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class StreamJob(ABC):
    """A streaming job that processes the Parquet files of one ``feed`` as they arrive in ``<root>/landing/<feed>``."""

    name: ClassVar[str]
    feed: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, storage: Storage):
        self.storage = storage
        self.spark = storage.spark
        self.landing = storage.landing_folder(self.feed)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state Spark keeps in the checkpoint."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the transformed stream.

        Spark only updates streaming state when a batch is consumed. A stateful job must therefore
        ``save`` the batch, even a replayed one whose write is skipped.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def compact(self) -> None:
        """Compact the per-batch directories of the job's log tables. The job must not be running."""
        for table in vars(self).values():
            if isinstance(table, StoredTable):
                table.compact()

    def start(
        self, until_caught_up: bool = False, max_files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the job. It runs until stopped, or with ``until_caught_up`` until all files are processed."""
        files.make_folder(self.spark, self.landing)
        reader = self.spark.readStream.schema(SCHEMAS[self.feed]).options(
            **LANDING_OPTIONS
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = (
            self.transform(reader.parquet(self.landing))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.storage.checkpoint(self.name))
            .foreachBatch(self.store)
        )
        return (
            writer.trigger(availableNow=True) if until_caught_up else writer
        ).start()

    def backfill(self, n_batches: int = DEFAULT_BATCHES) -> DataFrame:
        """Replay the feed's stored table in arrival order, one micro-batch at a time, and return the result.

        Each batch is staged while the previous one is processed. Batches that have already landed are skipped.
        """
        source = self.storage.read(self.feed)
        batches = split_into_batches(
            source, ARRIVAL_ORDER_COLUMNS[self.feed], n_batches
        ) or [source]
        self._land(batches[0], 0, wait=lambda: None)
        query = self.start()
        try:
            for batch_index, batch in enumerate(batches[1:], start=1):
                self._land(batch, batch_index, wait=query.processAllAvailable)
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def _land(
        self, batch: DataFrame, batch_index: int, wait: Callable[[], None]
    ) -> None:
        target_dir = f"{self.landing}/backfill-{batch_index}"
        if not files.exists(self.spark, target_dir):
            with files.staging_folder(self.spark, self.landing) as staging_dir:
                batch.write.parquet(staging_dir, mode="append")
                wait()
                files.publish(self.spark, staging_dir, target_dir)
