"""Feed cleansing: trimming, deduplication, type casting, null filling and quarantining."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.operators import cleansing
from quayside.operators.versions import keep_latest
from quayside.plans.text_feed import cleanse_uploads
from quayside.quality.rules import HasParent
from quayside.quality.screening import with_failed_rules, write_screened
from quayside.queries.common import RUN_TIME, landed_transactions, create_scratch_run
from quayside.retail.model import QUARANTINE_RULES, VERSION_ORDER
from quayside.retail.tables import SALE_SCHEMA, SALE_COLUMNS, Feeds, read_table


def cleanse_transactions(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    environment: str = "dev",
) -> DataFrame:
    """Trim strings, drop exact duplicates and add audit columns to landed transactions."""
    return cleansing.cleanse(landed_transactions(spark, folder), run_time, environment)


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest landed row for each transaction, with all columns unchanged."""
    return keep_latest(
        landed_transactions(spark, folder), ["transaction_id"], VERSION_ORDER
    )


def dedup_latest_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest purchase for each customer and product."""
    return keep_latest(
        landed_transactions(spark, folder).select(*SALE_COLUMNS),
        keys=["customer_id", "product_id"],
        order_by=["transaction_date"],
        tie_breakers=["updated_at", "transaction_id", "transaction_amount", "quantity"],
    )


def cast_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the shops' text uploads to the sale schema and report cast failures."""
    return cleansing.cast_to_schema(
        read_table(spark, folder, "transaction_text_rows").drop("landed_on"),
        SALE_SCHEMA,
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing names, categories and prices in landed products with defaults."""
    defaults = {"product_name": "Unknown", "category": "Uncategorized", "list_price": 0}
    return cleansing.fill_defaults(
        read_table(spark, folder, "landed_products"), defaults
    )


def filter_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split landed transactions into valid and quarantined rows, write both, and read them back."""
    feeds = Feeds.in_folder(spark, folder)
    rules = [
        *QUARANTINE_RULES,
        HasParent("customer_id", feeds.customers),
        HasParent("product_id", feeds.products),
    ]
    path = create_scratch_run(spark).path("screened", "transactions")
    validated_df = write_screened(with_failed_rules(feeds.transactions, rules), path)
    return validated_df.select(
        *SALE_COLUMNS,
        "landed_on",
        (col("failed_rules") == "").alias("is_valid"),
        "failed_rules"
    )


def cleanse_text_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run all cleansing steps on the shops' text uploads and return the latest valid version of each sale."""
    uploads = read_table(spark, folder, "transaction_text_rows")
    return cleanse_uploads(
        uploads, create_scratch_run(spark).path("curated", "shop_uploads")
    )
