"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quayside.storage.files import Folder


def stream_files(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in ``input_dir`` and its subdirectories."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
    ).parquet(input_dir)


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location (``path``) and trigger interval (``every``) of a streaming query.

    Without an interval, such as ``"5 minutes"``, the query processes all available data and stops.
    When restarted with the same ``path``, it resumes from its checkpoint.
    """

    path: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.option("checkpointLocation", self.path).trigger(**trigger).start()

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch and a label that is stable across replays.

        The label includes the query ID, so a query with a new checkpoint never reuses an old label.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = Folder(batch_df.sparkSession, self.path).read_json("metadata")[
                "id"
            ]
            batch_fn(batch_df, f"{query_id}-{batch_id}")

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )
