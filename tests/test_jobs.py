"""Tests for batch jobs: validation, crash recovery, warehouse loads and incremental refreshes."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.plans.curate import curate, curate_fact, read_curated_fact
from quayside.plans.erase import erase_departed_customer_pii
from quayside.plans.refresh import get_daily_revenue_store
from quayside.plans.text_feed import cleanse_uploads
from quayside.queries import revenue
from quayside.retail.model import DAILY_REVENUE_TABLE, FACT_TABLE, SALES, sales_facts
from quayside.retail.tables import SCHEMAS
from quayside.sinks.warehouse import ParquetWarehouse
from quayside.sources.delivery import Delivery
from quayside.storage.rewrites import PartitionRewriter
from tests.shop import LANDING_DATE, make_feeds, sale
from tests.support import SimulatedCrash, assert_rows, get_data_file_mtimes, stop


def test_curate_overwrites_both_tables_and_loads_warehouse_only_in_prod(spark, run):
    warehouse = ParquetWarehouse(run.path("warehouse"))
    prod_run = replace(run, environment="prod")
    curate(run, make_feeds(spark, sale(1)), {"bi": warehouse})
    tables = curate(run, make_feeds(spark, sale(2, customer=None)), {"bi": warehouse})
    assert_rows(tables[FACT_TABLE].select("transaction_id", "region"), [(2, None)])
    assert not Path(warehouse.path).exists()
    with pytest.raises(ValueError, match="needs a warehouse"):
        curate(prod_run, make_feeds(spark))
    curate(prod_run, make_feeds(spark, sale(3)), {"bi": warehouse})
    assert_rows(
        warehouse.read(spark, DAILY_REVENUE_TABLE).select("region", "daily_revenue"),
        [("North", Decimal(20))],
    )


def test_refresh_moves_sale_between_days_and_recovers_from_crash(
    spark, run, monkeypatch
):
    def apply_batch(label, *sales):
        store.apply(make_feeds(spark, *sales).transactions, label)

    store = get_daily_revenue_store(run, make_feeds(spark))
    apply_batch("first", sale(1, day=1), sale(2, day=15), sale(None, day=15, version=2))
    files_before = store.facts.table.read(["2024-01-15"]).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.table, "write", stop)
        apply_batch("moved", sale(1, day=8, version=1))
    apply_batch("stale", sale(1, day=1), sale(None, day=22, version=1))
    apply_batch("first", sale(3, day=29))
    assert_rows(
        store.read().select("date", "daily_revenue"),
        [(date(2024, 1, 8), 20), (date(2024, 1, 15), 40)],
    )
    assert (
        files_before
        and store.facts.table.read(["2024-01-15"]).inputFiles() == files_before
    )


def test_small_batch_spanning_five_weeks_writes_only_changed_facts(spark, run):
    history = [sale(key, day=1 + key % 31) for key in range(3100)]
    batch = [sale(key, "99", day=1 + key, version=1) for key in range(0, 31, 7)] + [
        sale(1, day=20, version=1)
    ]
    store = get_daily_revenue_store(run, make_feeds(spark))
    store.apply(make_feeds(spark, *history).transactions, "history")
    files_before = set(store.facts.table.read().inputFiles())
    store.apply(make_feeds(spark, *batch).transactions, "batch")
    files_after = set(store.facts.table.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == len(batch) + 1
    )

    rebuilt_facts = sales_facts(make_feeds(spark, *history, *batch))
    assert_rows(store.facts.read(), rebuilt_facts.collect())
    assert_rows(store.read(), SALES.daily_revenue(rebuilt_facts).collect())
    assert len(
        store.facts.table.fold()
    ) == 5 and store.facts.table.read().count() == len(history)
    assert_rows(store.facts.read(), rebuilt_facts.collect())


def test_interrupted_erasure_resumes_and_removes_pii_from_all_files(
    spark, run, table, monkeypatch
):
    # The customer records are synthetic.
    departed = (1, "Ada", "007", "ada@shop.test", "555", 9, LANDING_DATE)
    active = (2, "Bo", "007", "", None, None, LANDING_DATE)
    customers = table(
        SCHEMAS["landed_customers"],
        departed,
        departed,
        active,
        (*active[:-1], run.day),
        (None, *active[1:]),
    )
    run.landing.land("customers", Delivery("test", customers), run.time)
    curate_fact(
        run,
        make_feeds(spark, sale(1), sale(2, customer=2))._replace(customers=customers),
    )

    def truncate_partition_and_crash(rewriter, df, file_count):
        df.limit(0).write.parquet(
            f"{rewriter.path}/year=2024/month=02/day=01", "overwrite"
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionRewriter, "_overwrite", truncate_partition_and_crash)
        erase_departed_customer_pii(run, date(2024, 3, 1))
    assert erase_departed_customer_pii(run, date(2024, 3, 1)) == {
        "customers": [],
        FACT_TABLE: ["007"],
    }
    erased = (1, None, "007", None, None, 9, LANDING_DATE)
    assert_rows(
        run.landing.read("customers"),
        [erased, erased, active, (*active[:-1], run.day), (None, *active[1:])],
    )
    facts = read_curated_fact(run).select("customer_name", "region", "total_revenue")
    assert_rows(facts, [(None, "007", 20), ("Bo", "007", 20)])
    mtimes = get_data_file_mtimes(run.path())
    assert not any(
        "ada" in str(pq.ParquetFile(run.path(file)).read().to_pydict().values()).lower()
        for file in mtimes
    )
    assert (
        not any(erase_departed_customer_pii(run, date(2024, 3, 1)).values())
        and get_data_file_mtimes(run.path()) == mtimes
    )


def test_cleanse_uploads_reconciles_row_counts(spark, table, tmp_path):
    texts = [("7", "1.5"), ("007", "2.5"), ("8", "$3")]
    rows = [
        (n, key, None, None, amount, None, "2024-01-01", None, date.min)
        for n, (key, amount) in enumerate(texts)
    ]
    clean_df = cleanse_uploads(
        table(SCHEMAS["transaction_text_rows"], *rows).drop("landed_on"), str(tmp_path)
    )
    assert_rows(
        clean_df.select("transaction_id", "transaction_amount", "quantity"),
        [(7, Decimal("2.5"), 1)],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "screened/screening=quarantine"))
    (rejected,) = quarantine_df.collect()
    assert (rejected.original.transaction_amount, rejected.failed_rules) == (
        "$3",
        "not_null_transaction_amount",
    )
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "read": 3,
        "rejected": 1,
        "superseded": 1,
        "kept": 1,
    }
