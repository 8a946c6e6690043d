"""Base class and shared helpers for streaming jobs.

Readings can arrive arbitrarily late and must never be dropped, so watermarks cannot be used, and
per-reading state would grow unbounded in a state store. The jobs keep this state in their output
tables instead, and each micro-batch reads only the partitions for its own keys.

Every write is labelled with its batch ID. A batch replayed after a restart therefore skips the
writes it already committed, so no data is lost or duplicated.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattloom.sources.tables import Table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it is passed to ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Update the tables with one micro-batch, using ``label`` for every write."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the query, resuming from its checkpoint, and wait for it to terminate."""
        self.start(stream_df, interval).awaitTermination()


def append_new_rows(table: Table, batch_df: DataFrame, label: str) -> None:
    """Deduplicate a batch and append the rows that are not already in the table."""
    new_df = batch_df.distinct()
    if table.exists():
        new_df = new_df.subtract(table.read(near=batch_df))
    table.append(new_df, label)
    table.compact_if_due()
