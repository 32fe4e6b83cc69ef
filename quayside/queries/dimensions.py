"""Dimensions and change tracking: lookups, SCD Type 2 history, surrogate keys and change feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.operators.lookup import lookup
from quayside.operators.snapshots import (
    merge_scd2_history,
    build_scd2_history,
    snapshot_diff,
)
from quayside.operators.versions import build_change_feed
from quayside.queries.common import landed_transactions, create_scratch_run
from quayside.retail.dimensions import (
    facts_at_time_of_sale,
    keyed_customers,
    sales_awaiting_dimensions,
)
from quayside.retail.model import select_sale_versions
from quayside.retail.tables import SALE_CONTENT_COLUMNS, Feeds, read_table
from quayside.sinks.parquet import write_parquet
from quayside.storage.versioned import VersionedTable


def dimension_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Left join landed transactions to the latest customer snapshot, keeping duplicates."""
    feeds = Feeds.in_folder(spark, folder)
    latest_snapshot = feeds.customers.filter(
        col("landed_on") == _get_latest_snapshot_date(feeds.customers)
    )
    joined_df = lookup(
        feeds.transactions.select(
            "transaction_id", "updated_at", "customer_id", "transaction_amount"
        ),
        latest_snapshot.select(
            "customer_id", "customer_name", "region", lit(True).alias("is_matched")
        ),
        "customer_id",
        skewed_like=feeds.transactions,
    )
    return joined_df.fillna({"is_matched": False})


def late_dimension_release(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales with a late-arriving customer or product and report when each can be released."""
    return sales_awaiting_dimensions(Feeds.in_folder(spark, folder))


def point_in_time_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale with its region and category as of the time of sale."""
    return facts_at_time_of_sale(Feeds.in_folder(spark, folder))


def build_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer dimension with stable surrogate keys and read it back."""
    feeds = Feeds.in_folder(spark, folder)
    dimension = keyed_customers(feeds.transactions, feeds.customers)
    return write_parquet(
        dimension, create_scratch_run(spark).path("curated", "dim_customer")
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill SCD Type 2 customer history from earlier snapshots, merge the latest, and return the result."""
    snapshots = read_table(spark, folder, "landed_customers")
    snapshot_date = col("landed_on")
    latest_date = _get_latest_snapshot_date(snapshots)
    scd2_options = {
        "key": "customer_id",
        "day": "landed_on",
        "tracked": ["customer_name", "region", "email"],
    }
    table = VersionedTable(
        spark, create_scratch_run(spark).path("curated", "customer_history")
    )
    table.write(
        build_scd2_history(
            snapshots.filter(snapshot_date < latest_date), **scd2_options
        ),
        "backfill",
    )
    table.write(
        merge_scd2_history(
            table.read(), snapshots.filter(snapshot_date == latest_date), **scd2_options
        ),
        str(latest_date),
    )
    return table.read()


def product_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products added, removed or changed in each catalog snapshot."""
    snapshots = read_table(spark, folder, "landed_products")
    return snapshot_diff(
        snapshots, "product_id", "landed_on", ["product_name", "category", "list_price"]
    )


def transaction_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build a change feed of transaction inserts and updates, excluding duplicates and stale versions."""
    versions = select_sale_versions(landed_transactions(spark, folder)).filter(
        col("transaction_id").isNotNull()
    )
    return build_change_feed(
        versions, "transaction_id", "updated_at", "landed_on", SALE_CONTENT_COLUMNS
    )


def _get_latest_snapshot_date(snapshots: DataFrame) -> date | None:
    """Collect the latest snapshot date up front, since filtering on a literal lets the scan prune other snapshots."""
    return snapshots.agg(F.max("landed_on")).first()[0]
