"""Landing zone that stores raw feeds as date-partitioned Parquet, with manifests and rejected records."""

import logging
from collections.abc import Collection
from datetime import date, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from quayside.functions.dates import month_start
from quayside.session import run_concurrently
from quayside.sinks.compaction import Compactor
from quayside.sinks.manifest import Manifest
from quayside.sources.delivery import SOURCE_FILE_SCHEMA, Delivery
from quayside.sources.parquet_files import list_files, read_merged, read_stored_schemas
from quayside.storage.day_folders import (
    DAY_PARTITION_COLUMNS,
    LANDED_ON,
    DayPartitionedDataset,
    parse_partition_date,
)
from quayside.storage.files import Folder
from quayside.storage.rewrites import PartitionRewriter

log = logging.getLogger(__name__)


class LandingZone:
    """Reads and writes feeds under ``ROOT/landing/FEED``. Assumes one writer per feed at a time.

    The landing directory holds only data. Manifests, rejects and staging files go in sibling directories.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "landing"):
        self.spark = spark
        self.root = root
        self.prefix = prefix

    def land(self, feed: str, delivery: Delivery, run_time: datetime) -> DataFrame:
        """Overwrite only the day partitions covered by ``delivery`` and return their manifest entries."""
        manifest = self.manifest(feed)
        self._recover(manifest)
        counts_by_day = self._data(feed).replace(delivery.rows, delivery.days)
        audit_outputs = {
            self._rejects(feed): delivery.rejects,
            self._source_files(feed): delivery.files,
        }
        writes = [
            partial(dataset.replace, df, counts_by_day)
            for dataset, df in audit_outputs.items()
            if df is not None
        ]
        run_concurrently(
            self.spark,
            [
                *writes,
                partial(
                    manifest.record,
                    self._data(feed),
                    counts_by_day,
                    delivery.source,
                    run_time,
                ),
            ],
        )
        log.info(
            "landed %d day(s) of %s from %s", len(counts_by_day), feed, delivery.source
        )
        return manifest.read(counts_by_day)

    def append(
        self, feed: str, delivery: Delivery, delivery_id: str, run_time: datetime
    ) -> None:
        """Append the rows of ``delivery`` to their day partitions, exactly once per ``delivery_id``.

        Files are staged, recorded in the manifest and then moved into place. A retry skips a delivery
        that is already recorded, and the feed's next write moves any files left by an interrupted run.
        """
        manifest = self.manifest(feed)
        staged = self._staged(feed, delivery_id)
        with manifest.table.listed_once():
            self._recover(manifest)
            if delivery_id not in manifest.labels():
                counts_by_day = staged.replace(delivery.rows, keep_others=False)
                manifest.record(
                    staged, counts_by_day, delivery.source, run_time, delivery_id
                )
                self._move_in(feed, delivery_id)

    def has_landed(self, feed: str) -> bool:
        """Return whether ``feed`` has received any delivery, even an empty one."""
        return Folder(self.spark, self._data(feed).path).exists()

    def days(
        self, feed: str, start_date: date = date.min, end_date: date = date.max
    ) -> list[date]:
        """List the partition dates of ``feed`` from ``start_date`` to ``end_date``."""
        return self._data(feed).days(start_date, end_date)

    def day_versions(self, feed: str) -> dict[date, int]:
        """Return a version hash per day that changes when the partition is appended to, overwritten or emptied.

        An appended delivery is included only after all its files have been moved out of staging.
        """
        manifest = self.manifest(feed)
        with manifest.table.listed_once():
            entries = manifest.read().filter(
                ~col("delivery_id").isin(self._unmoved(manifest))
            )
        return dict(
            entries.groupBy(LANDED_ON).agg(bit_xor(xxhash64("delivery_id"))).collect()
        )

    def read(
        self,
        feed: str,
        days: Collection[date] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read ``feed`` with its ``landed_on`` column. If ``days`` is given, only those partitions are opened.

        Without a ``schema``, the file schemas are merged to handle schema drift.
        """
        if self.rewrite(feed).is_unfinished():
            raise RuntimeError(
                f"{feed} is being rewritten, or its erasure or compaction was stopped; finish it first"
            )
        return (
            self._read_merged(self._data(feed), days)
            if schema is None
            else self._data(feed).read(schema, days)
        )

    def read_range(
        self,
        feed: str,
        start_date: date,
        end_date: date,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the rows landed from ``start_date`` to ``end_date`` inclusive, skipping missing partitions."""
        return self.read(feed, self.days(feed, start_date, end_date), schema)

    def read_rejects(self, feed: str) -> DataFrame:
        """Read the feed's rejected records and their rejection reasons."""
        return self._read_merged(self._rejects(feed))

    def read_source_files(self, feed: str) -> DataFrame:
        """Read the byte and record counts of each file downloaded for the feed."""
        return self._source_files(feed).read(SOURCE_FILE_SCHEMA)

    def manifest(self, feed: str) -> Manifest:
        """Return the manifest that holds the audit trail of ``feed``."""
        return Manifest(
            self.spark, f"{self.root}/manifests/{feed}", feed, f"{self.prefix}/{feed}"
        )

    def compaction(self, feed: str) -> Compactor:
        """Return the small-file compactor for ``feed``."""
        return Compactor(self._data(feed), self.rewrite(feed))

    def rewrite(self, feed: str) -> PartitionRewriter:
        """Return an in-place partition rewriter for ``feed``. The feed is unreadable until a rewrite completes."""
        return PartitionRewriter(
            self.spark,
            self._data(feed).path,
            DAY_PARTITION_COLUMNS,
            f"{self.root}/rewrites/landed/{feed}",
        )

    def inventory(self) -> DataFrame:
        """Summarize day, file and byte counts per feed and month, using only a file listing."""
        path, day = col("path"), col(LANDED_ON)
        encoded_feed = regexp_extract(
            path, rf".*/\Q{self.prefix}\E/(.+)/year=\d+/month=", 1
        )
        feed = url_decode(replace(encoded_feed, lit("+"), lit("%2B")))
        return (
            list_files(self.spark, f"{self.root}/{self.prefix}")
            .withColumn(LANDED_ON, parse_partition_date(path))
            .groupBy(feed.alias("feed"), month_start(day).alias("month_start"))
            .agg(
                count_distinct(day).alias("day_count"),
                F.min(day).alias("first_day"),
                F.max(day).alias("last_day"),
                count("*").alias("file_count"),
                F.sum("size").alias("total_bytes"),
            )
        )

    def _recover(self, manifest: Manifest) -> None:
        """Recover from an interrupted rewrite or append of the feed."""
        self.rewrite(manifest.feed).recover()
        for delivery_id in self._unmoved(manifest):
            self._move_in(manifest.feed, delivery_id)

    def _unmoved(self, manifest: Manifest) -> list[str]:
        """List the IDs of recorded deliveries that still have staged files. Only the latest can have any."""
        latest_staged = {
            delivery_id: self._staged(manifest.feed, delivery_id)
            for delivery_id in manifest.labels()[-1:]
        }
        return [
            delivery_id
            for delivery_id, staged in latest_staged.items()
            if any(staged.sizes_of(staged.days()).values())
        ]

    def _move_in(self, feed: str, delivery_id: str) -> None:
        Folder(self.spark, self._staged(feed, delivery_id).path).move_contents(
            self._data(feed).path
        )

    def _staged(self, feed: str, delivery_id: str) -> DayPartitionedDataset:
        return DayPartitionedDataset(
            self.spark, f"{self.root}/incoming/{feed}/{quote(delivery_id, safe='')}"
        )

    def _read_merged(
        self, dataset: DayPartitionedDataset, days: Collection[date] | None = None
    ) -> DataFrame:
        schemas = read_stored_schemas(
            self.spark, *([dataset.path] if days is None else dataset.folders_of(days))
        )
        return read_merged(lambda schema: dataset.read(schema, days), schemas)

    def _source_files(self, feed: str) -> DayPartitionedDataset:
        return DayPartitionedDataset(self.spark, f"{self.root}/source_files/{feed}")

    def _data(self, feed: str) -> DayPartitionedDataset:
        return DayPartitionedDataset(self.spark, f"{self.root}/{self.prefix}/{feed}")

    def _rejects(self, feed: str) -> DayPartitionedDataset:
        return DayPartitionedDataset(self.spark, f"{self.root}/rejected/{feed}")
