"""Reconciliation of current sales with the warehouse, and of row counts across pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, to_date, when

from quayside.functions.numbers import TOTAL_TYPE
from quayside.operators.cleansing import drop_duplicate_rows, trim_strings
from quayside.operators.summaries import find_unmatched_keys
from quayside.plans.verify import reconcile
from quayside.quality.screening import with_failed_rules
from quayside.queries.common import landed_transactions, create_scratch_run
from quayside.reconcile.rows import (
    audit_loads,
    compare_rows,
    join_fanout,
    totals_by_stage,
)
from quayside.reconcile.totals import compare_checksums, compare_totals
from quayside.retail.dimensions import sales_far_from_list_price
from quayside.retail.model import QUARANTINE_RULES, SALES, current_sales
from quayside.retail.tables import SALE_CONTENT_COLUMNS, Feeds, read_table


def reconcile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse row counts and sums, and report the overall status."""
    source, target = _read_source_and_target(spark, folder)
    report = reconcile(
        create_scratch_run(spark),
        "transactions",
        source,
        target,
        ["transaction_amount", "quantity"],
    )
    decimal_casts = {
        name: col(name).cast(TOTAL_TYPE)
        for name in ("source_value", "target_value", "difference")
    }
    return report.select(inline("checks"), "overall_status").withColumns(decimal_casts)


def reconcile_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse row counts and amounts per transaction date."""
    count_check = col("checks")[0]
    sum_check = col("checks")[1]
    return compare_totals(
        *_read_source_and_target(spark, folder), ["transaction_amount"], by=["date"]
    ).select(
        "date",
        count_check["source_value"].cast("bigint").alias("source_count"),
        count_check["target_value"].cast("bigint").alias("target_count"),
        sum_check["source_value"].cast(TOTAL_TYPE).alias("source_sum"),
        sum_check["target_value"].cast(TOTAL_TYPE).alias("target_sum"),
        sum_check["difference_pct"].alias("difference_pct"),
        col("overall_status").alias("status"),
    )


def reconcile_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse content checksums per transaction date."""
    return compare_checksums(
        *_read_source_and_target(spark, folder),
        ["transaction_id", *SALE_CONTENT_COLUMNS],
        by=["date"]
    )


def reconcile_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions that are missing, extra, duplicated or modified in the warehouse."""
    return compare_rows(
        *_read_source_and_target(spark, folder),
        "transaction_id",
        [*SALE_CONTENT_COLUMNS, "updated_at"]
    )


def warehouse_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each load date's rows as matching, duplicated, modified or unknown, to identify loads to rerun."""
    landed_df = landed_transactions(spark, folder)
    warehouse_df = read_table(spark, folder, "warehouse_transactions")
    return audit_loads(
        landed_df,
        warehouse_df,
        "transaction_id",
        [*SALE_CONTENT_COLUMNS, "updated_at"],
        "loaded_at",
    )


def list_price_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales priced above 10x or below 0.1x the list price as of the sale date."""
    return sales_far_from_list_price(
        landed_transactions(spark, folder), read_table(spark, folder, "landed_products")
    )


def approx_referential_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Use key bitmaps to find transaction IDs present only in the feed or only in the warehouse."""
    warehouse_df = read_table(spark, folder, "warehouse_transactions")
    return find_unmatched_keys(
        landed_transactions(spark, folder), warehouse_df, "transaction_id"
    )


def reconcile_stage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each landing date's row count into duplicate, superseded, rejected and published rows."""
    landed_df = landed_transactions(spark, folder)
    current_df = with_failed_rules(current_sales(landed_df), QUARANTINE_RULES)
    is_valid = col("failed_rules") == ""
    stages = [
        (landed_df, lit("landed")),
        (drop_duplicate_rows(trim_strings(landed_df)), lit("distinct")),
        (current_df, when(is_valid, "published").otherwise("rejected")),
    ]
    totals = totals_by_stage(
        stages,
        ["landed", "distinct", "rejected", "published"],
        "landed_on",
        "transaction_amount",
    )
    return totals.select(
        "landed_on",
        "landed_rows",
        (col("landed_rows") - col("distinct_rows")).alias("duplicate_rows"),
        (col("distinct_rows") - col("rejected_rows") - col("published_rows")).alias(
            "superseded_rows"
        ),
        "rejected_rows",
        "published_rows",
        "landed_amount",
        "published_amount",
    )


def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much join fan-out from the raw snapshots would inflate fact row counts and revenue."""
    feeds = Feeds.in_folder(spark, folder)
    snapshots = {"customer_id": feeds.customers, "product_id": feeds.products}
    return join_fanout(
        current_sales(feeds.transactions),
        snapshots,
        SALES.revenue(),
        feeds.transactions,
    )


def _read_source_and_target(spark: SparkSession, folder: str) -> list[DataFrame]:
    datasets = current_sales(landed_transactions(spark, folder)), read_table(
        spark, folder, "warehouse_transactions"
    )
    return [df.withColumn("date", to_date("transaction_date")) for df in datasets]
