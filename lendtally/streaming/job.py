"""Base class for streaming jobs: output directory, checkpointing and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendtally.sources.parquet import create_empty_df
from lendtally.sources.scratch import materialize
from lendtally.sources.versioned import KeyedTable


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables in ``output_dir``.

    When restarted on the same directory, it resumes from its checkpoint. Spark may then replay the last batch,
    which is idempotent because every upsert carries the batch's label. A job that writes two tables must
    write the one it reads state from last, unless reprocessing a batch against the updated state is safe.

    No watermarks are set. Entries can arrive months late and must still be counted, so state is never evicted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = str(output_dir)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, whose state is managed by Spark."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Update the output tables with one micro-batch of ``prepare``'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running on a trigger ``interval`` such as ``"1 minute"``."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize first so that the stateful plan runs exactly once, however often `apply` reads it.
            materialized_df = materialize(batch_df)
            # A union uses its left side's session. This avoids the stream's session, where AQE is disabled.
            self.apply(
                create_empty_df(self.spark, batch_df.schema).unionByName(
                    materialized_df
                ),
                f"batch-{batch_id}",
            )

        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(apply_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _table(self, name: str, ddl: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", ddl, key)
