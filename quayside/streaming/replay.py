"""Backfill a streaming job from stored tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from quayside.session import run_concurrently
from quayside.storage.files import Folder
from quayside.storage.scratch import scratch_path
from quayside.streaming.runner import StreamConfig, stream_files


def replay(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Stream every row of the Parquet ``tables``, unchanged, to ``start_query(*streams, progress=...)``.

    The rows arrive in ``num_batches`` batches and in no particular order. The query terminates after
    each batch and restarts from its checkpoint for the next.
    """
    spark = tables[0].sparkSession
    root = scratch_path(spark, "replay")
    folders = [Folder(spark, f"{root}/table-{index}") for index in range(len(tables))]
    inputs = list(zip(tables, folders, strict=True))
    run_concurrently(
        spark,
        [
            partial(_split_into_batches, table, folder, num_batches)
            for table, folder in inputs
        ],
    )
    for batch_index in range(num_batches):
        streams = [
            _deliver_batch(table, folder, batch_index) for table, folder in inputs
        ]
        start_query(
            *streams, progress=StreamConfig(f"{root}/progress")
        ).awaitTermination()


def _split_into_batches(table: DataFrame, folder: Folder, num_batches: int) -> None:
    batch_index = pmod(
        xxhash64("_metadata.file_path", "_metadata.row_index"), lit(num_batches)
    )
    table.withColumn("instalment", batch_index).write.partitionBy("instalment").parquet(
        f"{folder.path}/waiting"
    )
    folder.create("inbox")


def _deliver_batch(table: DataFrame, folder: Folder, batch_index: int) -> DataFrame:
    staging_dir = f"waiting/instalment={batch_index}"
    input_dir = f"{folder.path}/inbox"
    if folder.exists(staging_dir):
        folder.move(staging_dir, f"{input_dir}/{batch_index}")
    else:
        table.limit(0).write.parquet(f"{input_dir}/{batch_index}")
    return stream_files(table.sparkSession, input_dir, table.schema)
