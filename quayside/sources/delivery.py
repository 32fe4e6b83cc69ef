"""The batch of data that a source passes to the landing zone."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

SOURCE_FILE_SCHEMA = "file_id bigint, source string, downloaded_bytes bigint, record_count bigint, rejected_count bigint"


@dataclass(frozen=True)
class Delivery:
    """A batch of rows to land, with a ``landed_on`` date column.

    ``source`` is written to the manifest and must not contain secrets. ``days`` lists partitions to
    overwrite even if the delivery has no rows for them. ``rejects`` holds unparseable records, with
    ``landed_on`` and a ``reason``. ``files`` has one ``SOURCE_FILE_SCHEMA`` row per file, with ``landed_on``.
    """

    source: str
    rows: DataFrame
    days: Collection[date] = ()
    rejects: DataFrame | None = None
    files: DataFrame | None = None

    def with_rows(self, extra_rows: DataFrame) -> "Delivery":
        """Return a copy of this delivery with ``extra_rows`` unioned by column name."""
        return replace(
            self, rows=self.rows.unionByName(extra_rows, allowMissingColumns=True)
        )
