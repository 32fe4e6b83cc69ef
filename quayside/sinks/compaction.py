"""Small-file compaction for day-partitioned datasets."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, count_if, pmod, xxhash64
from pyspark.sql.types import StructType

from quayside.session import create_literal_df
from quayside.sources.parquet_files import list_files, read_merged, read_stored_schemas
from quayside.storage.day_folders import (
    LANDED_ON,
    DayPartitionedDataset,
    parse_partition_date,
    with_day_partition_columns,
)
from quayside.storage.rewrites import FILE_NUMBER_COLUMN, PartitionRewriter

TARGET_FILE_BYTES = 128 * 1024 * 1024


class Compactor:
    """Compacts a dataset's daily partitions. An interrupted run loses no rows, and the next run completes it."""

    def __init__(self, dataset: DayPartitionedDataset, rewriter: PartitionRewriter):
        self.dataset = dataset
        self.rewrite = rewriter

    def files_per_day(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Return ``file_count``, ``total_bytes`` and ``is_compact`` per partition from the current file listing.

        A partition needs compaction if it has multiple files that would fit into one, at least two
        files under half the target size, or any file over twice the target size.
        """
        size = col("size")
        file_count = count("*")
        total_bytes = F.sum("size")
        is_fragmented = ((file_count > 1) & (total_bytes <= target_bytes)) | (
            count_if(size < target_bytes / 2) > 1
        )
        is_compact = ~is_fragmented & (F.max(size) <= 2 * target_bytes)
        files = list_files(self.dataset.spark, self.dataset.path)
        return files.groupBy(parse_partition_date(col("path")).alias(LANDED_ON)).agg(
            file_count.alias("file_count"),
            total_bytes.alias("total_bytes"),
            is_compact.alias("is_compact"),
        )

    def run(self, target_bytes: int = TARGET_FILE_BYTES) -> list[date]:
        """Rewrite partitions that need compaction into files of about ``target_bytes`` and return their dates."""
        self.rewrite.recover()
        spark = self.dataset.spark
        partitions_to_compact = self.files_per_day(target_bytes).filter(
            col(LANDED_ON).isNotNull() & ~col("is_compact")
        )
        target_file_counts = dict(
            partitions_to_compact.select(
                LANDED_ON, ceil(col("total_bytes") / target_bytes)
            ).collect()
        )
        if not target_file_counts:
            return []

        def read_partitions(schema: StructType) -> DataFrame:
            position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
            return self.dataset.read(schema, target_file_counts).withColumn(
                "_position", position_hash
            )

        *file_offsets, file_count = accumulate(target_file_counts.values(), initial=0)
        plan_rows = zip(
            target_file_counts, file_offsets, target_file_counts.values(), strict=True
        )
        compaction_plan = create_literal_df(
            spark, plan_rows, f"{LANDED_ON} date, _first_file int, _files int"
        )
        df = (
            read_merged(
                read_partitions,
                read_stored_schemas(
                    spark, *self.dataset.folders_of(target_file_counts)
                ),
            )
            .join(broadcast(compaction_plan), LANDED_ON)
            .withColumn(
                FILE_NUMBER_COLUMN,
                (col("_first_file") + pmod("_position", "_files")).cast("int"),
            )
            .drop("_position", "_first_file", "_files")
        )
        self.rewrite.replace(with_day_partition_columns(df), file_count)
        return sorted(target_file_counts)
