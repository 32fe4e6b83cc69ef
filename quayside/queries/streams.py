"""Streaming jobs backfilled from stored tables. Each job is stopped and resumed during the replay."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quayside.functions.numbers import sum_money
from quayside.plans.refresh import get_daily_revenue_store, get_fact_store
from quayside.queries.common import landed_transactions, create_scratch_run
from quayside.retail.tables import TRANSACTION_SCHEMA, Feeds, read_table
from quayside.storage.versioned import VersionedTable
from quayside.streaming.customers import CustomerStore
from quayside.streaming.monitoring import LoadConfirmation, watch_quality
from quayside.streaming.replay import replay
from quayside.streaming.transactions import cleanse_stream, land_stream, upsert_stream


def stream_file_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream transactions into the landing zone, then compare daily row counts with the manifest."""
    landing_zone = create_scratch_run(spark).landing
    replay(
        [landed_transactions(spark, folder)],
        partial(land_stream, zone=landing_zone, feed="transactions"),
    )
    daily_totals = (
        landing_zone.read("transactions", schema=TRANSACTION_SCHEMA)
        .groupBy("landed_on")
        .agg(
            count("*").alias("row_count"),
            sum_money("transaction_amount").alias("amount_sum"),
        )
    )
    manifest_by_date = landing_zone.manifest("transactions").read().groupBy("landed_on")
    return daily_totals.join(
        manifest_by_date.agg(F.sum("record_count").alias("manifest_count")),
        "landed_on",
        "full",
    )


def stream_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and deduplicate the transaction stream and return the resulting records."""
    path = create_scratch_run(spark).path("curated", "distinct_transactions")
    replay([landed_transactions(spark, folder)], partial(cleanse_stream, path=path))
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of transaction versions into the fact table and return its final state."""
    feeds = Feeds.in_folder(spark, folder)
    store = get_fact_store(create_scratch_run(spark), feeds)
    replay([feeds.transactions], partial(upsert_stream, store=store))
    return store.read()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily revenue from a stream of transaction versions and return the final totals."""
    feeds = Feeds.in_folder(spark, folder)
    store = get_daily_revenue_store(create_scratch_run(spark), feeds)
    replay([feeds.transactions], partial(upsert_stream, store=store))
    return store.read()


def stream_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert customers from a stream of API responses and return the current records."""
    store = CustomerStore(spark, create_scratch_run(spark).path("state", "customers"))
    replay([read_table(spark, folder, "customer_api_responses")], store.follow)
    return store.read().select(
        "customer_id", "customer_name", "region", "email", "fetched_at", "response_id"
    )


def stream_quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Report rule failures and alerts for the transaction stream over one-day sliding windows."""
    table = VersionedTable(
        spark, create_scratch_run(spark).path("reports", "quality_periods")
    )
    replay([landed_transactions(spark, folder)], partial(watch_quality, table=table))
    return table.read()


def stream_load_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each landed version was loaded into the warehouse on time, late or not at all."""
    confirmation = LoadConfirmation(
        spark, create_scratch_run(spark).path("reports", "load_confirmation")
    )
    warehouse_df = read_table(spark, folder, "warehouse_transactions")
    replay([landed_transactions(spark, folder), warehouse_df], confirmation.follow)
    return confirmation.read()
