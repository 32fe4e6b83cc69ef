"""Versioned Parquet tables with atomic overwrites and appends."""

from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif
from pyspark.sql.types import StructType

from quayside.storage.commits import CommitLog
from quayside.storage.files import Folder

COMPACTION = "fold"
NO_PARTITION = "none"

_PARTITION_COLUMN = "table_partition"
_MAX_LAYERS = 64


class VersionedTable:
    """A table that stages each write in a new folder and publishes it with an atomic commit.

    An interrupted write leaves the previous version intact. Each write has a label, such as a
    landing date or a batch ID, so that a job can tell what it has already applied.

    ``partition`` is a partition expression with bounded cardinality, such as the row's week. A write
    can then overwrite some partitions and reuse the others from the previous version.
    With ``rebalance``, rows are shuffled by partition to produce fewer, evenly sized files.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        rebalance: bool = True,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition = partition
        self._rebalance = rebalance
        self._options = options or {}
        self._folder = Folder(spark, path)
        self._log = CommitLog(spark, f"{path}/_commits")

    def listed_once(self) -> AbstractContextManager[None]:
        """Cache the commit log listing for a block of reads and writes, such as one batch."""
        return self._log.listed_once()

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return self._log.labels()

    def notes(self, label: str) -> dict[str, Any]:
        """Return the metadata stored with the commit for ``label``."""
        return self._log.latest(label)["notes"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes don't affect it."""
        commit = self._log.latest()
        if commit is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        folders = [
            f"{self.path}/{folder}"
            for name, layers in commit["layers"].items()
            if partitions is None or name in partitions
            for folder in layers
        ]
        return self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *folders
        )

    def write(
        self,
        rows: DataFrame,
        label: str,
        partitions: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        existing = {} if partitions is None else self._layers()
        retained = {
            name: layers for name, layers in existing.items() if name not in partitions
        }
        written = self._write_files(rows)
        if overlap := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"rows fall into partitions that are not being replaced: {overlap}"
            )
        self._commit(label, rows.schema, retained, written, notes)

    def append(
        self,
        rows: DataFrame,
        label: str,
        notes: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> None:
        """Append ``rows`` as a new layer of their partitions, without reading or rewriting existing data.

        Set ``arranged`` to skip the shuffle if the rows are already rebalanced by partition.
        """
        self._commit(
            label, rows.schema, self._layers(), self._write_files(rows, arranged), notes
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by partition as a write would. The shuffle is cheaper before joins add columns."""
        with_partition = rows.withColumn(
            _PARTITION_COLUMN, partition_name(self._partition)
        )
        return with_partition.hint("rebalance", _PARTITION_COLUMN).drop(
            _PARTITION_COLUMN
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version no longer references, for a retention policy to expire."""
        in_use = {folder for layers in self._layers().values() for folder in layers}
        partly_used = {folder.partition("/")[0] for folder in in_use} - in_use
        folders = [
            f"{version}/{name}"
            for version in partly_used
            for name in self._folder.names(version)
        ]
        folders += [
            version for version in self._folder.names() if version not in partly_used
        ]
        return sorted(
            f"{self.path}/{folder}" for folder in folders if folder not in in_use
        )

    def _layers(self) -> dict[str, list[str]]:
        return (self._log.latest() or {"layers": {}})["layers"]

    def _commit(
        self,
        label: str,
        schema: StructType,
        retained: dict,
        written: dict[str, str],
        notes: Mapping[str, Any] | None,
    ) -> None:
        layers = retained | {
            name: [*retained.get(name, ()), folder] for name, folder in written.items()
        }
        self._log.append(
            label,
            {"schema": schema.jsonValue(), "layers": layers, "notes": notes or {}},
        )

    def _write_files(self, rows: DataFrame, arranged: bool = False) -> dict[str, str]:
        version = f"version-{uuid4().hex[:16]}"
        if self._partition is None:
            rows.write.options(**self._options).parquet(f"{self.path}/{version}")
            return {NO_PARTITION: version}
        with_partition = rows.withColumn(
            _PARTITION_COLUMN, partition_name(self._partition)
        )
        if self._rebalance and not arranged:
            with_partition = with_partition.hint("rebalance", _PARTITION_COLUMN)
        with_partition.write.options(**self._options).partitionBy(
            _PARTITION_COLUMN
        ).parquet(f"{self.path}/{version}")
        return {
            unquote(name.partition("=")[2]): f"{version}/{name}"
            for name in self._folder.names(version)
        }


class LayeredTable(VersionedTable):
    """A merge-on-read table. Updates are appended as layers, so write cost scales with the batch size.

    ``combine`` must reduce its input to one row per key, and the key must determine the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column,
        combine: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, partition, rebalance, options)
        self._combine = combine

    def merge(self, updates: DataFrame, label: str) -> None:
        """Upsert ``updates`` idempotently, skipping the write if ``label`` is already committed."""
        with self.listed_once():
            if label not in self.labels():
                self.append(self._combine(updates), label)

    def append(
        self,
        rows: DataFrame,
        label: str,
        notes: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> None:
        """Append a layer, then compact partitions at the layer limit to bound read cost for long-running streams."""
        super().append(rows, label, notes, arranged)
        self.fold(_MAX_LAYERS)

    def current(self) -> DataFrame:
        """Return one row per key, shuffling only the partitions that have multiple layers."""
        with self.listed_once():
            uncompacted = self._partitions_with(2)
            compacted_df = self.read(self._layers().keys() - uncompacted)
            return (
                compacted_df.unionByName(self._combine(self.read(uncompacted)))
                if uncompacted
                else compacted_df
            )

    def fold(self, min_layers: int = 2) -> list[str]:
        """Compact each partition with at least ``min_layers`` layers into one layer, and return their names."""
        if to_compact := self._partitions_with(min_layers):
            self.write(self._combine(self.read(to_compact)), COMPACTION, to_compact)
        return to_compact

    def _partitions_with(self, min_layers: int) -> list[str]:
        return sorted(
            name for name, layers in self._layers().items() if len(layers) >= min_layers
        )


def partition_name(partition: Column | None) -> Column:
    """Convert a partition value to its :class:`VersionedTable` partition name."""
    return coalesce(nullif(lit(partition).cast("string"), lit("")), lit(NO_PARTITION))
