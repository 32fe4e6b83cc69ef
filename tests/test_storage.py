"""Tests for versioned tables, scratch space, databases, catalogs and connectors."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from quayside.session import session_settings
from quayside.sinks.parquet import register_table, write_parquet
from quayside.sinks.warehouse import ConnectorWarehouse
from quayside.storage.commits import CommitLog
from quayside.storage.files import Folder
from quayside.storage.scratch import materialize, scratch_path, scratch_scope
from quayside.storage.versioned import LayeredTable, VersionedTable
from tests.support import SimulatedCrash, assert_rows, stop


@pytest.fixture
def totals(spark, tmp_path):
    return LayeredTable(
        spark,
        str(tmp_path),
        col("shop"),
        lambda df: df.groupBy("shop").agg(F.sum("n").alias("n")),
    )


def test_merge_appends_idempotently_and_compaction_rewrites_only_layered_partitions(
    totals, table
):
    def merge_batch(label, *rows):
        totals.merge(table("shop string, n bigint", *rows), label)

    merge_batch("first", ("a/b", 1), ("c", 1), (None, 1))
    initial_files = set(totals.read().inputFiles())
    untouched_files = totals.read(["c"]).inputFiles()
    merge_batch("second", ("a/b", 2), (None, 2))
    merge_batch("second", ("a/b", 2), (None, 2))
    assert_rows(totals.current(), [("a/b", 3), ("c", 1), (None, 3)])
    assert initial_files < set(totals.read().inputFiles())
    assert totals.fold() == ["a/b", "none"] and totals.fold() == []
    assert_rows(totals.read(), [("a/b", 3), ("c", 1), (None, 3)])
    assert untouched_files and totals.read(["c"]).inputFiles() == untouched_files


def test_commit_log_is_listed_once_per_batch(totals, table, monkeypatch):
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self, *parts: listed_paths.append(self.path)
        or original_names(self, *parts),
    )
    for label in ("first", "second"):
        totals.merge(table("shop string, n bigint", ("a", 1)), label)
    assert sum(path.endswith("_commits") for path in listed_paths) == 2


def test_uncommitted_write_is_not_visible(spark, table, tmp_path, monkeypatch):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.write(table("n int", (1,)), "first")
    monkeypatch.setattr(CommitLog, "append", stop)
    with pytest.raises(SimulatedCrash):
        versioned_table.write(table("n int", (2,)), "second")
    assert_rows(versioned_table.read(), [(1,)])
    assert (
        versioned_table.labels() == ["first"]
        and len(versioned_table.superseded_folders()) == 1
    )


def test_scratch_path_uses_shared_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "x")


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        (scoped_file,) = materialize(outer_df.coalesce(1), "passing").inputFiles()
    assert outer_df.count() == 3 and not Folder(spark, scoped_file).exists()


def test_save_modes_ignore_session_partition_overwrite_mode(spark, table, tmp_path):
    def write(mode, region):
        return write_parquet(
            table("region string, n int", (region, 1)),
            str(tmp_path / "out"),
            ["region"],
            mode,
        )

    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write("overwrite", "gone")
        write("overwrite", "007")
    write("append", "")
    with pytest.raises(AnalysisException, match="already exists"):
        write("error", "refused")
    assert_rows(write("ignore", "ignored"), [("007", 1), (None, 1)])


def test_register_table_replaces_existing_table(spark, table, tmp_path):
    for region in ("old", "a/b"):
        name = register_table(
            table("n int, region string", (1, region)),
            "shop",
            "sales",
            str(tmp_path),
            ["region"],
        )
    assert_rows(spark.table(name), [(1, "a/b")])
    assert_rows(spark.sql("SHOW PARTITIONS shop.sales"), [("region=a%2Fb",)])


def test_connector_warehouse_replaces_and_appends(spark, table, tmp_path):
    warehouse = ConnectorWarehouse(
        "orc", table_option="path", table_prefix=f"{tmp_path}/"
    )
    warehouse.replace(table("n int", (1,)), "t")
    warehouse.replace(table("n int", (2,)), "t")
    warehouse.append(table("n int", (3,)), "t")
    assert_rows(warehouse.read(spark, "t"), [(2,), (3,)])


def test_rebalanced_write_produces_one_file_per_small_partition(spark, tmp_path):
    df = spark.range(100, numPartitions=5).selectExpr("id", "id % 2 AS region")
    assert (
        len(
            write_parquet(
                df, str(tmp_path / "out"), ["region"], rebalance=True
            ).inputFiles()
        )
        == 2
    )
