"""Per-feed audit trail of landed partitions, their sources and their ingestion times."""

from collections.abc import Collection, Mapping
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, year

from quayside.functions.dates import is_in_dates, timestamp_ntz_literal
from quayside.session import create_literal_df
from quayside.storage.day_folders import (
    LANDED_ON,
    DayPartitionedDataset,
    day_partition_path,
)
from quayside.storage.versioned import COMPACTION, LayeredTable

MANIFEST_ENTRY_SCHEMA = (
    "feed string, landed_on date, delivery_id string, source string, target string, record_count bigint,"
    " file_size_bytes bigint, ingestion_timestamp timestamp_ntz, status string"
)


class Manifest:
    """Tracks the row counts and file sizes written to a feed, with one entry per day and delivery.

    A failed write raises an error and is not recorded, so the status is always SUCCESS.
    """

    def __init__(self, spark: SparkSession, path: str, feed: str, target: str):
        self.spark = spark
        self.feed = feed
        self.target = target
        self.table = LayeredTable(
            spark, path, year(LANDED_ON), _to_single_partition, rebalance=False
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the manifest entries, optionally filtered to ``days``."""
        entries = self._entries_of_years(None)
        return (
            entries
            if days is None
            else entries.filter(is_in_dates(col(LANDED_ON), days))
        )

    def labels(self) -> list[str]:
        """List labels in commit order: the delivery ID for an append, or ``replacement`` for an overwrite."""
        return [label for label in self.table.labels() if label != COMPACTION]

    def record(
        self,
        dataset: DayPartitionedDataset,
        counts_by_day: Mapping[date, int],
        source: str,
        ingested_at: datetime,
        delivery_id: str | None = None,
    ) -> None:
        """Record one entry per day written. Without a ``delivery_id``, overwrite those days' existing entries."""
        landed_on = col(LANDED_ON)
        sizes_by_day = dataset.sizes_of(counts_by_day)
        metrics = [
            (day, count, sizes_by_day[day]) for day, count in counts_by_day.items()
        ]
        metrics_df = create_literal_df(
            self.spark,
            metrics,
            f"{LANDED_ON} date, record_count bigint, file_size_bytes bigint",
        )
        entries = metrics_df.select(
            lit(self.feed).alias("feed"),
            landed_on,
            lit(delivery_id or uuid4().hex).alias("delivery_id"),
            lit(source).alias("source"),
            concat(lit(f"{self.target}/"), day_partition_path(landed_on)).alias(
                "target"
            ),
            "record_count",
            "file_size_bytes",
            timestamp_ntz_literal(ingested_at).alias("ingestion_timestamp"),
            lit("SUCCESS").alias("status"),
        )
        if delivery_id is not None:
            self.table.append(_to_single_partition(entries), delivery_id)
            return
        years = {str(day.year) for day in counts_by_day}
        unchanged_entries = self._entries_of_years(years).filter(
            ~is_in_dates(landed_on, counts_by_day)
        )
        self.table.write(
            _to_single_partition(unchanged_entries.unionByName(entries)),
            "replacement",
            years,
        )

    def _entries_of_years(self, years: Collection[str] | None) -> DataFrame:
        return (
            self.table.read(years)
            if self.table.labels()
            else create_literal_df(self.spark, [], MANIFEST_ENTRY_SCHEMA)
        )


def _to_single_partition(entries: DataFrame) -> DataFrame:
    """Coalesce to one partition. No shuffle is needed, as entries scale with days and deliveries, not rows."""
    return entries.coalesce(1)
