"""Rewrite partitions of a plain Parquet dataset in place."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.storage.commits import CommitLog
from quayside.storage.files import working_folder

FILE_NUMBER_COLUMN = "_file"


class PartitionRewriter:
    """Rewrites partitions in place without risking data loss or leaving stale files behind.

    Overwriting a partition is not atomic, so the new rows are first staged and the staging path is recorded
    in a journal. If the job fails during the overwrite, :meth:`recover` replays it from the staged data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        work_path: str,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.work_path = work_path
        self._journal = CommitLog(spark, f"{work_path}/journal")

    def replace(self, rows: DataFrame, file_count: int | None = None) -> None:
        """Overwrite the partitions present in ``rows``.

        If ``file_count`` is set, ``FILE_NUMBER_COLUMN`` assigns each row to an output file.
        """
        with working_folder(self.spark, self.work_path) as staging_path:
            rows.write.parquet(staging_path)
            self._journal.append(
                "copied",
                {
                    "copy": staging_path,
                    "schema": rows.schema.jsonValue(),
                    "file_count": file_count,
                },
            )
            self.recover()

    def is_unfinished(self) -> bool:
        """Return whether a rewrite is pending, in which case partitions may be incomplete."""
        return bool(self._journal.latest())

    def recover(self) -> None:
        """Complete the pending rewrite, if any."""
        if pending := self._journal.latest():
            rows = self.spark.read.schema(
                StructType.fromJson(pending["schema"])
            ).parquet(pending["copy"])
            self._overwrite(rows, pending["file_count"])
            self._journal.append("replaced", {})

    def _overwrite(self, rows: DataFrame, file_count: int | None) -> None:
        if file_count:
            output_df = rows.repartitionById(file_count, FILE_NUMBER_COLUMN).drop(
                FILE_NUMBER_COLUMN
            )
        else:
            output_df = rows.hint("rebalance", *self.partition_by)
        writer = output_df.write.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, "overwrite")
