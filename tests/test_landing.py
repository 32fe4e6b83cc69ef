"""Tests for the landing zone: reruns, appends, range reads, schema drift and compaction."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from quayside.queries import ingestion
from quayside.session import session_settings
from quayside.sinks.landing import LandingZone
from quayside.sources.delivery import Delivery
from quayside.sources.parquet_files import SchemaConflictError
from quayside.storage.day_folders import DayPartitionedDataset
from quayside.storage.files import Folder
from quayside.storage.rewrites import PartitionRewriter
from tests.support import (
    SimulatedCrash,
    assert_rows,
    get_data_file_mtimes,
    run_sql,
    stop,
)

EVE = date(2023, 12, 31)
FIRST = date(2024, 1, 1)
SECOND = date(2024, 1, 2)


@pytest.fixture
def delivery(table):
    return lambda *rows, days=(): Delivery(
        "test", table("id int, landed_on date", *rows), days
    )


def test_rerun_overwrites_only_its_partitions_and_manifest_entries_even_when_empty(
    run, delivery
):
    zone = run.landing
    first_day_path = run.path("landing/feed/year=2024/month=01/day=01")
    zone.land("feed", delivery((1, EVE), (2, FIRST), (3, SECOND)), run.time)
    mtimes_before = get_data_file_mtimes(first_day_path)
    zone.land("feed", delivery((4, SECOND), (4, SECOND)), run.time)
    zone.land("feed", delivery(days=[EVE]), run.time)
    assert_rows(zone.read("feed"), [(2, FIRST), (4, SECOND), (4, SECOND)])
    assert_rows(
        zone.manifest("feed").read().select("landed_on", "record_count"),
        [(EVE, 0), (FIRST, 1), (SECOND, 2)],
    )
    assert mtimes_before and get_data_file_mtimes(first_day_path) == mtimes_before


def test_failed_write_preserves_partition_and_adds_no_manifest_entry(run, delivery):
    run.landing.land("feed", delivery((1, FIRST)), run.time)
    bad_df = run.spark.range(2).selectExpr(
        "int(raise_error('broken source')) AS id", "DATE '2024-01-01' AS landed_on"
    )
    with pytest.raises(Exception, match="broken source"):
        run.landing.land("feed", Delivery("broken", bad_df), run.time)
    assert_rows(run.landing.read("feed", schema="id int"), [(1, FIRST)])
    assert_rows(run.landing.manifest("feed").read().select("source"), [("test",)])


def test_range_read_prunes_partitions_outside_range(run, delivery):
    run.landing.land(
        "feed",
        delivery((0, date(2023, 12, 30)), (1, EVE), (2, FIRST), (3, SECOND)),
        run.time,
    )
    for excluded_partition in (
        "year=2023/month=12/day=30",
        "year=2024/month=01/day=02",
    ):
        # Deliberately corrupt, so the test fails if this file is read.
        Path(
            run.path("landing/feed", excluded_partition, "part-corrupt.parquet")
        ).write_text("not Parquet")
    assert_rows(run.landing.read_range("feed", EVE, FIRST), [(1, EVE), (2, FIRST)])
    assert run.landing.read_range(
        "feed", date(2025, 1, 1), date(2025, 2, 1), "id int"
    ).isEmpty()


def test_append_is_idempotent_across_crash_and_retries(run, delivery, monkeypatch):
    zone = run.landing
    zone.append("feed", delivery((1, FIRST)), "a", run.time)
    versions = zone.day_versions("feed")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_contents", stop)
        zone.append("feed", delivery((1, FIRST), (2, SECOND)), "b", run.time)
    assert zone.day_versions("feed") == versions
    for _ in range(2):
        zone.append("feed", delivery((1, FIRST), (2, SECOND)), "b", run.time)
    assert zone.day_versions("feed")[FIRST] != versions[FIRST]
    assert_rows(
        zone.read("feed", schema="id int"), [(1, FIRST), (1, FIRST), (2, SECOND)]
    )
    entries = (
        zone.manifest("feed").read().select("delivery_id", "landed_on", "record_count")
    )
    assert_rows(entries, [("a", FIRST, 1), ("b", FIRST, 1), ("b", SECOND, 1)])


def test_schema_merge_widens_types_and_reports_conflicting_column(run, table):
    dataset = DayPartitionedDataset(run.spark, run.path("landing/feed"))
    dataset.replace(
        table(
            "n int, price decimal(4,1), old string, landed_on date",
            (1, Decimal("999.5"), "x", EVE),
        )
    )
    dataset.replace(
        table(
            "price decimal(4,2), n bigint, landed_on date",
            (Decimal("0.25"), 2**40, FIRST),
        )
    )
    assert_rows(
        run.landing.read("feed"),
        [(1, Decimal("999.5"), "x", EVE), (2**40, Decimal("0.25"), None, FIRST)],
    )
    dataset.replace(table("n string, landed_on date", ("one", SECOND)))
    with pytest.raises(SchemaConflictError, match="column 'n'"):
        run.landing.read("feed")


def test_rejects_delivery_with_null_landing_date(run, delivery):
    with pytest.raises(Exception, match="a row has no landed_on"):
        run.landing.land("feed", delivery((1, FIRST), (2, None)), run.time)
    assert run.landing.days("feed") == []


def test_rejects_columns_that_collide_with_partition_columns(run, table):
    with pytest.raises(ValueError, match="Month"):
        run.landing.land(
            "feed", Delivery("test", table("Month int, landed_on date")), run.time
        )


def test_compaction_recovers_from_crash_and_skips_compacted_partitions(
    run, table, delivery, monkeypatch
):
    zone = run.landing
    dataset = DayPartitionedDataset(run.spark, run.path("landing/feed"))
    zone.append("feed", delivery((1, FIRST), (2, SECOND)), "a", run.time)
    zone.append(
        "feed",
        Delivery("test", table("id int, note string, landed_on date", (1, "x", FIRST))),
        "b",
        run.time,
    )
    mtimes_before = get_data_file_mtimes(dataset.folder_of(SECOND))

    def truncate_partition_and_crash(*_):
        table("id int").write.parquet(dataset.folder_of(FIRST), "overwrite")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionRewriter, "_overwrite", truncate_partition_and_crash)
        zone.compaction("feed").run()
    with pytest.raises(RuntimeError, match="compaction was stopped"):
        zone.read("feed")
    assert zone.compaction("feed").run() == []
    assert_rows(
        zone.read("feed"), [(1, None, FIRST), (1, "x", FIRST), (2, None, SECOND)]
    )
    assert len(get_data_file_mtimes(dataset.folder_of(FIRST))) == 1
    assert get_data_file_mtimes(dataset.folder_of(SECOND)) == mtimes_before


def test_large_partition_is_compacted_into_multiple_files(run):
    df = run.spark.range(60_000, numPartitions=12).selectExpr(
        "xxhash64(id) AS id", "DATE '2024-01-01' AS landed_on"
    )
    DayPartitionedDataset(run.spark, run.path("landing/feed")).replace(df, [FIRST])
    assert run.landing.compaction("feed").run(target_bytes=200_000) == [FIRST]
    assert len(get_data_file_mtimes(run.path("landing/feed"))) == 3
    assert run.landing.read("feed").distinct().count() == 60_000
    assert not get_data_file_mtimes(run.path("rewrites"))


def test_partition_with_skewed_file_sizes_is_compacted(run):
    def make_df(row_count):
        return run.spark.range(row_count, numPartitions=1).selectExpr(
            "xxhash64(id) AS id"
        )

    partition_path = DayPartitionedDataset(
        run.spark, run.path("landing/feed")
    ).folder_of(FIRST)
    make_df(100_000).write.parquet(partition_path)
    make_df(6).write.option("maxRecordsPerFile", 1).parquet(partition_path, "append")
    assert run.landing.compaction("feed").run(target_bytes=150_000) == [FIRST]
    assert all(
        100_000 < file.stat().st_size < 160_000
        for file in Path(partition_path).glob("part-*")
    )
    assert run.landing.compaction("feed").run(target_bytes=150_000) == []
    assert run.landing.read("feed").count() == 100_006


def test_schema_merge_uses_session_filesystem_config(spark, run, delivery):
    run.landing.land("a feed", delivery((1, FIRST)), run.time)
    with session_settings(
        spark, {"fs.viewfs.mounttable.lake.link./zone": f"file://{run.path()}"}
    ):
        assert_rows(
            LandingZone(spark, "viewfs://lake/zone").read("a feed"), [(1, FIRST)]
        )


def test_file_inventory_covers_all_landing_dates(spark, folder):
    inventory = ingestion.file_inventory(spark, folder).collect()
    coverage_sql = " UNION ALL ".join(
        f"""SELECT '{feed}', date_trunc('month', landed_on)::DATE, count(DISTINCT landed_on),
                   min(landed_on), max(landed_on) FROM landed_{feed} GROUP BY ALL"""
        for feed in ("transactions", "customers", "products")
    )
    assert_rows([row[:5] for row in inventory], run_sql(coverage_sql, folder))
    assert all(row.total_bytes > row.file_count >= row.day_count for row in inventory)
