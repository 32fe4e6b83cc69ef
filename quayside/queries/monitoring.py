"""Transaction data profiling and daily feed monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.sizing import find_hot_keys
from quayside.quality.api_health import detect_field_drift, find_pages_with_failures
from quayside.quality.monitors import (
    arrival_lags,
    daily_volume,
    detect_distribution_drift,
)
from quayside.quality.profiling import classify_duplicate_keys, profile_columns
from quayside.queries.common import landed_transactions
from quayside.retail.tables import SALE_CONTENT_COLUMNS, read_table


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, min/max and whitespace padding for each transaction column."""
    return profile_columns(landed_transactions(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the rows of each duplicate transaction ID as exact duplicates, versions or conflicts."""
    transactions = landed_transactions(spark, folder)
    return classify_duplicate_keys(
        transactions, "transaction_id", "updated_at", SALE_CONTENT_COLUMNS, "landed_on"
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and product keys that each account for roughly 1% or more of the feed."""
    return find_hot_keys(
        landed_transactions(spark, folder), ["customer_id", "product_id"]
    )


def landing_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report transaction volume per landing date, flagging missing, doubled or abnormally small loads."""
    return daily_volume(landed_transactions(spark, folder), "landed_on", "updated_at")


def late_arrival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the arrival lag of transaction versions in days, to size the incremental lookback window."""
    return arrival_lags(
        landed_transactions(spark, folder), "transaction_id", "updated_at", "landed_on"
    )


def amount_drift(
    spark: SparkSession, folder: str, baseline_end: date = date(2024, 1, 1)
) -> DataFrame:
    """Measure amount distribution drift per landing date against rows landed before ``baseline_end``."""
    return detect_distribution_drift(
        landed_transactions(spark, folder),
        "transaction_amount",
        "landed_on",
        baseline_end,
    )


def api_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect customer API fields that are added, removed or change type from day to day."""
    return detect_field_drift(read_table(spark, folder, "customer_api_responses"))


def api_page_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report each day's failed page and lookup requests, and whether a retry succeeded."""
    return find_pages_with_failures(read_table(spark, folder, "customer_api_responses"))
