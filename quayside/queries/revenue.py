"""Revenue reports computed directly from the landed feeds."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.lookup import lookup
from quayside.operators.summaries import approximate_percentiles
from quayside.queries.common import (
    facts_with_customers,
    facts_with_products,
    landed_transactions,
    create_scratch_run,
)
from quayside.retail import revenue
from quayside.retail.model import SALES, get_current_rows, current_sales, sales_facts
from quayside.retail.order_lines import (
    ORDER_LINES,
    get_current_lines,
    build_order_dimensions,
)
from quayside.retail.tables import Feeds, read_table
from quayside.sinks.parquet import write_parquet


def star_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each sale with its customer, product and revenue. Nothing is written."""
    return sales_facts(Feeds.in_folder(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by day, region and category using each sale's latest version. Nothing is written."""
    return SALES.daily_revenue(star_fact(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals and subtotals for every combination of month, region and category."""
    return revenue.cube(star_fact(spark, folder))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled daily revenue per region, with rolling 7-day, month-to-date and week-over-week metrics."""
    return revenue.compute_revenue_trend(facts_with_customers(spark, folder))


def top_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per region and month, looking up names for those products only."""
    product_names = get_current_rows(
        read_table(spark, folder, "landed_products"), "product_id", ["product_name"]
    )
    ranked_df = lookup(
        revenue.best_sellers(facts_with_customers(spark, folder)),
        product_names,
        "product_id",
    )
    return ranked_df.select(
        "region",
        "month_start",
        "rank_no",
        "product_id",
        "product_name",
        "revenue",
        "units",
    )


def rolling_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count each region's daily new customers and its distinct customers over rolling 1, 7 and 28-day windows."""
    return revenue.active_customers(facts_with_customers(spark, folder))


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily customer sketches and estimate monthly and all-time distinct counts from the sketches alone."""
    sketches = revenue.build_daily_customer_sketches(
        facts_with_customers(spark, folder)
    )
    return revenue.estimate_customers_by_period(
        write_parquet(
            sketches, create_scratch_run(spark).path("curated", "customer_sketches")
        )
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per category."""
    percentiles = approximate_percentiles(
        facts_with_products(spark, folder), "total_revenue", ["category"], [50, 90, 99]
    )
    return percentiles.select(
        "category",
        "percentile",
        "value_count",
        percentiles["value"].alias("order_value"),
    )


def customer_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by lifetime revenue to show revenue concentration."""
    return revenue.rank_customers_by_revenue(
        current_sales(landed_transactions(spark, folder))
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue restatements caused by late-arriving and corrected transactions."""
    return revenue.compute_restatements(landed_transactions(spark, folder))


def order_lines_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily revenue by region and category from a normalized order schema."""
    tables = [
        read_table(spark, folder, name)
        for name in ("orders", "customer", "nation", "region", "part")
    ]
    lineitem = read_table(spark, folder, "lineitem")
    return ORDER_LINES.daily_revenue(
        ORDER_LINES.facts(
            get_current_lines(lineitem), build_order_dimensions(*tables), lineitem
        )
    )
