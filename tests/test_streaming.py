"""Test that streaming jobs are idempotent when a micro-batch is replayed after a crash."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from quayside.plans.refresh import get_daily_revenue_store
from quayside.retail.tables import SCHEMAS, TRANSACTION_SCHEMA
from quayside.storage.versioned import VersionedTable
from quayside.streaming.customers import CustomerStore
from quayside.streaming.monitoring import watch_quality
from quayside.streaming.runner import StreamConfig, stream_files
from quayside.streaming.transactions import cleanse_stream, land_stream, upsert_stream
from tests.shop import make_feeds, sale
from tests.support import assert_rows


@pytest.fixture
def deliver_with_replay(spark, tmp_path):
    """Stream two micro-batches, replaying the first to simulate a crash just before its checkpoint commit."""

    def run_with_replay(start_query, first_df, second_df):
        input_path = str(tmp_path / "inbox")
        config = StreamConfig(str(tmp_path / "progress"))
        first_df.write.parquet(input_path)
        start_query(
            stream_files(spark, input_path, first_df.schema), progress=config
        ).awaitTermination()
        for commit_file in Path(config.path, "commits").iterdir():
            commit_file.unlink()
        second_df.write.parquet(input_path, "append")
        query = start_query(
            stream_files(spark, input_path, first_df.schema), progress=config
        )
        query.awaitTermination()
        assert [progress["batchId"] for progress in query.recentProgress] == [0, 1]

    return run_with_replay


@pytest.fixture
def batches(spark):
    first = [sale(1, "10", version=2), sale(2, "-1")]
    second = [sale(1, "99", version=1), sale(2, "-1"), sale(3, "5")]
    return (
        make_feeds(spark, *first).transactions,
        make_feeds(spark, *second).transactions,
    )


def test_landing_is_idempotent(run, deliver_with_replay, batches):
    deliver_with_replay(partial(land_stream, zone=run.landing, feed="sales"), *batches)
    assert run.landing.read("sales", schema=TRANSACTION_SCHEMA).count() == 5
    assert_rows(
        run.landing.manifest("sales").read().select("record_count"), [(2,), (3,)]
    )


def test_cleansing_is_idempotent(spark, run, deliver_with_replay, batches):
    deliver_with_replay(partial(cleanse_stream, path=run.path("clean")), *batches)
    assert_rows(
        spark.read.parquet(run.path("clean")).select("transaction_id"),
        [(1,), (1,), (2,), (3,)],
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_fact_and_daily_revenue_upserts_are_idempotent(
    spark, run, deliver_with_replay, batches
):
    store = get_daily_revenue_store(run, make_feeds(spark))
    deliver_with_replay(partial(upsert_stream, store=store), *batches)
    assert_rows(
        store.facts.read().select("transaction_id", "total_revenue"),
        [(1, 20), (2, -2), (3, 10)],
    )
    assert_rows(store.read().select("daily_revenue", "transaction_count"), [(28, 3)])
    assert len(store.table.labels()) == 2


def test_windowed_quality_metrics_are_idempotent(
    spark, run, deliver_with_replay, batches
):
    metrics_table = VersionedTable(spark, run.path("periods"))
    deliver_with_replay(partial(watch_quality, table=metrics_table), *batches)
    assert_rows(metrics_table.read().drop("window_start"), [(5, 0, 2, 2, True)] * 4)


def test_customer_upsert_is_idempotent(spark, run, table, deliver_with_replay):
    def make_responses(*responses):
        rows = [
            (hour, "made-up", None, datetime(2024, 4, 2, hour), 200, payload)
            for hour, payload in responses
        ]
        return table(SCHEMAS["customer_api_responses"], *rows)

    store = CustomerStore(spark, run.path("customers"))
    newer_df = make_responses(
        (9, '[{"customer_id": 1, "region": "first"}, {"customer_id": "1"}]'),
        (8, "cut off"),
    )
    deliver_with_replay(
        store.follow,
        newer_df,
        make_responses((7, '{"customer_id": 1, "region": "older"}')),
    )
    assert_rows(
        store.read().select("customer_id", "region", "response_id"), [(1, None, 9)]
    )
    assert_rows(
        store.read_rejects().select("response_id", "reason"), [(8, "not valid JSON")]
    )
