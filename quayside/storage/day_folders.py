"""Parquet datasets partitioned as ``year=YYYY/month=MM/day=DD``.

The ``landed_on`` date column is stored only in the partition paths and is reconstructed on read.
"""

from calendar import monthrange
from collections.abc import Collection
from datetime import date
from posixpath import dirname

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    format_string,
    lit,
    lpad,
    make_date,
    raise_error,
    regexp_extract,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from quayside.session import to_struct_type
from quayside.storage.files import Folder

LANDED_ON = "landed_on"
DAY_PARTITION_COLUMNS = ("year", "month", "day")
_DAY_PARTITION_FORMAT = "year=%04d/month=%02d/day=%02d"
_DAY_PARTITION_REGEX = r".*/year=(\d+)/month=(\d+)/day=(\d+)/"
# A frequent-items sketch is exact while all distinct values fit. This capacity covers 2,700 years of days.
_MAX_DAYS_COUNTED = 1_000_000


def day_partition_path(day: Column) -> Column:
    """Return the zero-padded partition path for a date, such as ``year=2024/month=02/day=09``."""
    return format_string(
        _DAY_PARTITION_FORMAT, F.year(day), F.month(day), dayofmonth(day)
    )


def parse_partition_date(path: Column) -> Column:
    """Parse the partition date from a file path; null if the file is not in a day partition."""
    parts = [regexp_extract(path, _DAY_PARTITION_REGEX, group) for group in (1, 2, 3)]
    return concat_ws("-", *parts).try_cast("date")


def with_day_partition_columns(rows: DataFrame) -> DataFrame:
    """Replace ``landed_on`` with the zero-padded ``DAY_PARTITION_COLUMNS``."""
    landed_on = coalesce(LANDED_ON, raise_error(f"a row has no {LANDED_ON}"))
    year, month, day = (
        extract_part(landed_on).cast("string")
        for extract_part in (F.year, F.month, dayofmonth)
    )
    partition_columns = {
        "year": lpad(year, 4, "0"),
        "month": lpad(month, 2, "0"),
        "day": lpad(day, 2, "0"),
    }
    if conflicts := [
        name for name in rows.columns if name.lower() in partition_columns
    ]:
        raise ValueError(
            f"rename the columns {conflicts}: the day folders use those names"
        )
    return rows.withColumns(partition_columns).drop(LANDED_ON)


class DayPartitionedDataset:
    """A Parquet dataset with one partition per day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder_of(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/{_DAY_PARTITION_FORMAT % (day.year, day.month, day.day)}"

    def folders_of(self, days: Collection[date]) -> list[str]:
        """Return the existing paths for ``days``, using a month's path if all its partitions are requested."""
        if not days:
            return []
        requested_days = set(days)
        start = min(days)
        end = max(days)
        existing_days = self.days(
            start.replace(day=1), end.replace(day=monthrange(end.year, end.month)[1])
        )
        partial_months = {
            (day.year, day.month) for day in existing_days if day not in requested_days
        }
        paths_by_day = {
            day: self.folder_of(day) for day in existing_days if day in requested_days
        }
        return sorted(
            {
                path if (day.year, day.month) in partial_months else dirname(path)
                for day, path in paths_by_day.items()
            }
        )

    def sizes_of(self, days: Collection[date]) -> dict[date, int]:
        """Return the partition size in bytes for each of ``days``, based on a file listing."""
        root = Folder(self.spark, self.path)
        return {
            day: root.size_of(_DAY_PARTITION_FORMAT % (day.year, day.month, day.day))
            for day in days
        }

    def days(self, start: date = date.min, end: date = date.max) -> list[date]:
        """Return the existing partition dates from ``start`` to ``end`` inclusive, listing only those months."""
        root = Folder(self.spark, self.path)
        years = [
            year
            for year in _list_partition_values(root, "")
            if start.year <= year <= end.year
        ]
        months = [
            date(year, month, 1)
            for year in years
            for month in _list_partition_values(root, f"year={year:04d}")
        ]
        days = [
            month.replace(day=day)
            for month in months
            if start.replace(day=1) <= month <= end
            for day in _list_partition_values(
                root, f"year={month.year:04d}/month={month.month:02d}"
            )
        ]
        return [day for day in days if start <= day <= end]

    def read(
        self, schema: StructType | str, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read all partitions, or only those that exist for ``days`` without opening any other files.

        Columns missing from a file are null, and narrower numeric types are widened.
        """
        data_fields = [
            field for field in to_struct_type(schema) if field.name != LANDED_ON
        ]
        reader = self.spark.read.schema(
            StructType(
                data_fields
                + [StructField(name, IntegerType()) for name in DAY_PARTITION_COLUMNS]
            )
        )
        paths = []
        if Folder(self.spark, self.path).exists():
            reader.option("basePath", self.path)
            paths = [self.path] if days is None else self.folders_of(days)
        return (
            reader.parquet(*paths)
            .withColumn(LANDED_ON, make_date(*DAY_PARTITION_COLUMNS))
            .drop(*DAY_PARTITION_COLUMNS)
        )

    def replace(
        self, rows: DataFrame, days: Collection[date] = (), keep_others: bool = True
    ) -> dict[date, int]:
        """Overwrite the partitions in ``rows``, truncate the remaining ``days`` and return row counts per day.

        Multi-day input is rebalanced by day first so that each task does not write a file for
        every day. Spark splits skewed partitions, so no day has to fit in a single task. Row counts
        are observed during the write, and Spark counts each task once, even if it is retried.
        """
        output_df = rows if len(days) == 1 else rows.hint("rebalance", LANDED_ON)
        observation = Observation()
        counts_expr = call_function(
            "approx_top_k",
            col(LANDED_ON),
            lit(_MAX_DAYS_COUNTED),
            lit(_MAX_DAYS_COUNTED),
        )
        writer = with_day_partition_columns(
            output_df.observe(observation, counts_expr.alias("counts"))
        ).write.partitionBy(*DAY_PARTITION_COLUMNS)
        writer.option(
            "partitionOverwriteMode", "dynamic" if keep_others else "static"
        ).parquet(self.path, "overwrite")
        counts = dict(observation.get["counts"])
        for folder in map(self.folder_of, set(days) - counts.keys()):
            if Folder(self.spark, folder).exists():
                rows.drop(LANDED_ON).limit(0).write.parquet(folder, "overwrite")
        return {day: counts.get(day, 0) for day in sorted({*counts, *days})}


def _list_partition_values(root: Folder, subfolder: str) -> list[int]:
    values = (name.partition("=")[2] for name in root.names(subfolder))
    return [int(value) for value in values if value.isdigit()]
