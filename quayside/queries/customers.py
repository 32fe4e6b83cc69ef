"""Standardization and entity resolution for current customer records."""

from pyspark.sql import DataFrame, SparkSession

from quayside.retail.customers import (
    find_duplicate_clusters,
    golden_records,
    find_similar_names,
    standardize,
    surviving_accounts,
)
from quayside.retail.model import get_current_rows
from quayside.retail.tables import read_table


def standardize_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the names, regions and contact details of current customers."""
    return standardize(
        _read_current_customers(
            spark, folder, "customer_name", "region", "email", "phone"
        )
    )


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer pairs whose names are within an edit distance of one."""
    return find_similar_names(_read_current_customers(spark, folder, "customer_name"))


def customer_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to a cluster of accounts linked by shared emails or phone numbers."""
    return find_duplicate_clusters(
        _read_current_customers(spark, folder, "email", "phone")
    )


def golden_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build one golden record per person from the latest attributes of their duplicate accounts."""
    return golden_records(
        _read_current_customers(
            spark, folder, "customer_name", "region", "email", "phone", "landed_on"
        )
    )


def resolve_merged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each customer's merge chain to its surviving account, or report why there is none."""
    return surviving_accounts(_read_current_customers(spark, folder, "merged_into"))


def _read_current_customers(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return get_current_rows(
        read_table(spark, folder, "landed_customers"), "customer_id", columns
    )
