"""Shared helpers for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.run import RunContext
from quayside.retail.model import (
    build_current_facts,
    build_customer_dimension,
    build_product_dimension,
)
from quayside.retail.tables import Feeds, read_table
from quayside.sources.delivery import Delivery
from quayside.storage.scratch import scratch_path

# A fixed run time keeps results reproducible. The jobs in quayside.plans accept any run time.
RUN_TIME = datetime(2024, 4, 5, 6)


def create_scratch_run(spark: SparkSession) -> RunContext:
    """Create a dev run context with an empty data lake under the cluster's shared checkpoint directory."""
    return RunContext(spark, scratch_path(spark, "lake"), "dev", RUN_TIME)


def landed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed versions of every transaction."""
    return read_table(spark, folder, "landed_transactions")


def facts_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Join current sales to the customer dimension, for reports that need no product attributes."""
    customers = build_customer_dimension(read_table(spark, folder, "landed_customers"))
    return build_current_facts(landed_transactions(spark, folder), [customers])


def facts_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Join current sales to the product dimension, for reports that need no customer attributes."""
    products = build_product_dimension(read_table(spark, folder, "landed_products"))
    return build_current_facts(landed_transactions(spark, folder), [products])


def build_feed_deliveries(feeds: Feeds) -> dict[str, Delivery]:
    """Build a delivery of each feed's full history for backfilling a landing zone."""
    return {
        "transactions": Delivery("database", feeds.transactions),
        "customers": Delivery("landed_customers", feeds.customers),
        "products": Delivery("landed_products", feeds.products),
    }
