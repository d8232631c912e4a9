"""Base class for streaming jobs: manages the query lifecycle and a directory for the checkpoint and tables."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.sources.table import WriteMarker, Table

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A query that passes each micro-batch to :meth:`process`. Reusing a ``folder`` resumes from its checkpoint."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._processing = threading.Lock()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``. If it is omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def run(self, stream: DataFrame) -> Self:
        """Process all currently available data and wait for completion."""
        self.start(stream).awaitTermination()
        return self

    def stop(self, query: StreamingQuery) -> None:
        """Wait for the running micro-batch to finish, then stop the query returned by :meth:`start`."""
        # Release the lock before stopping to avoid a deadlock: Spark waits for any batch that starts in the meantime.
        self._processing.acquire()
        self._processing.release()
        query.stop()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, mark: WriteMarker) -> None:
        """Write one micro-batch. After a restart, the last batch may be replayed with the same ``mark``."""

    def table(
        self,
        name: str,
        schema: str,
        time_column: str | None = None,
        **table_options: str | None,
    ) -> Table:
        """Open or create a table in the job's directory, and warn about unused directories left by earlier runs."""
        table = Table(
            self.spark, f"{self.folder}/{name}", schema, time_column, **table_options
        )
        if unused_dirs := table.unused_folders():
            log.warning(
                "%s/%s has %d folders to clean up; unused-folders lists them.",
                self.folder,
                name,
                len(unused_dirs),
            )
        return table

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batch IDs reset by a new checkpoint aren't mistaken for replays.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with self._processing:
            self.process(batch, WriteMarker(f"stream-{query_id}", batch_id))
