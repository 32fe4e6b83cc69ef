"""Warehouse sinks for curated tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from quayside.session import session_settings
from quayside.storage.database import Database
from quayside.storage.versioned import VersionedTable

_REDACTION_REGEX_KEY = "spark.sql.redaction.options.regex"


class Warehouse(Protocol):
    """Interface for reading and writing tables by name."""

    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``rows``. This operation is idempotent."""

    def append(self, rows: DataFrame, table: str) -> None:
        """Append ``rows`` to ``table``, creating it if it does not exist."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` as a DataFrame."""


@dataclass(frozen=True)
class ParquetWarehouse:
    """Warehouse backed by a directory on shared storage. Each table is overwritten atomically."""

    path: str

    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``rows``."""
        VersionedTable(rows.sparkSession, f"{self.path}/{table}").write(rows, "load")

    def append(self, rows: DataFrame, table: str) -> None:
        """Append ``rows`` to ``table``."""
        VersionedTable(rows.sparkSession, f"{self.path}/{table}").append(rows, "load")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` as a DataFrame."""
        return VersionedTable(spark, f"{self.path}/{table}").read()


@dataclass(frozen=True)
class ConnectorWarehouse:
    """Warehouse accessed through any Spark connector, such as a cloud warehouse's bulk loader.

    ``table_option`` is the connector option that receives ``table_prefix`` plus the uppercased table
    name. All ``options`` are passed through, with credentials redacted from Spark's plans and logs.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str = "dbtable"
    table_prefix: str = ""

    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``rows``."""
        self._save(rows, table, "overwrite")

    def append(self, rows: DataFrame, table: str) -> None:
        """Append ``rows`` to ``table``."""
        self._save(rows, table, "append")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` as a DataFrame."""
        return spark.read.format(self.format).options(**self._options_for(table)).load()

    def _save(self, rows: DataFrame, table: str, mode: str) -> None:
        redaction_regex = f"{rows.sparkSession.conf.get(_REDACTION_REGEX_KEY)}|(?i:user|passw|private_?key)"
        with session_settings(
            rows.sparkSession, {_REDACTION_REGEX_KEY: redaction_regex}
        ):
            rows.write.format(self.format).options(**self._options_for(table)).mode(
                mode
            ).save()

    def _options_for(self, table: str) -> dict[str, str]:
        return {**self.options, self.table_option: self.table_prefix + table.upper()}


def get_warehouse(location: str, options: Mapping[str, str] | None = None) -> Warehouse:
    """Return a SQL database for a ``jdbc:`` URL, or a Parquet warehouse for any other location."""
    return (
        Database(location, options or {})
        if location.startswith("jdbc:")
        else ParquetWarehouse(location)
    )
