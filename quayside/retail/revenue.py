"""Revenue reports for dashboards, all derived from the sales fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    datediff,
    desc,
    explode,
    flatten,
    format_string,
    grouping_id,
    inline,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    try_divide,
    unix_date,
    year,
)

from quayside.functions.dates import date_array, month_start
from quayside.functions.numbers import TOTAL_TYPE, sum_money
from quayside.operators.ordering import running_totals, top_n_per_group
from quayside.operators.summaries import distinct_estimate, distinct_sketch
from quayside.operators.versions import daily_states
from quayside.retail.model import SALES, select_sale_versions
from quayside.storage.scratch import materialize_and_measure


def cube(facts: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of month, region and category.

    ``total_level`` is a bitmask of the rolled-up columns (4, 2 and 1 respectively) that distinguishes
    subtotals from null groups. Facts are pre-aggregated per customer, so the cube expands far fewer rows.
    """
    group_columns = ("month_start", "region", "category")
    per_customer = (
        facts.withColumn("month_start", month_start("transaction_date"))
        .groupBy(*group_columns, "customer_id")
        .agg(
            F.sum("total_revenue").alias("revenue"),
            count("transaction_id").alias("transaction_count"),
        )
    )
    totals = per_customer.cube(*group_columns).agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("revenue").alias("revenue"),
        F.sum("transaction_count").alias("transaction_count"),
        count_distinct("customer_id").alias("unique_customers"),
    )
    return totals.select(
        "total_level",
        *group_columns,
        "revenue",
        "transaction_count",
        "unique_customers",
    )


def compute_revenue_trend(facts: DataFrame) -> DataFrame:
    """Compute revenue and rolling totals per region for every day of the months that have sales."""
    daily = (
        facts.dropna(subset="transaction_date")
        .groupBy("region", to_date("transaction_date").alias("date"))
        .agg(F.sum("total_revenue").alias("revenue"))
    )
    daily, months = materialize_and_measure(
        daily, "daily-revenue", collect_set(month_start("date"))
    )
    days = flatten(
        transform(
            date_array(months),
            lambda first_day: sequence(first_day, last_day(first_day)),
        )
    )
    date_spine = daily.select("region").distinct().withColumn("date", explode(days))
    grouped = daily.unionByName(date_spine, allowMissingColumns=True).groupBy(
        "region", "date"
    )
    day_window = Window.partitionBy("region").orderBy(unix_date("date"))
    month_window = Window.partitionBy("region", month_start("date")).orderBy("date")
    revenue_sum = F.sum("revenue")
    revenue_7d_ago = coalesce(revenue_sum.over(day_window.rangeBetween(-7, -7)), lit(0))
    return grouped.agg(sum_money("revenue").alias("revenue")).select(
        "region",
        "date",
        "revenue",
        revenue_sum.over(day_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        revenue_sum.over(month_window).alias("month_to_date"),
        (col("revenue") - revenue_7d_ago).cast(TOTAL_TYPE).alias("week_change"),
    )


def best_sellers(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue for each region and month."""
    totals = (
        facts.dropna(subset=["product_id", "transaction_date", "total_revenue"])
        .groupBy(
            "region", month_start("transaction_date").alias("month_start"), "product_id"
        )
        .agg(F.sum("total_revenue").alias("revenue"), F.sum("quantity").alias("units"))
    )
    return top_n_per_group(
        totals, ["region", "month_start"], [desc("revenue"), "product_id"], top_n
    )


def active_customers(
    facts: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new customers and exact rolling distinct customers per region and day.

    ``window_sizes`` are in days. A purchase keeps its customer active until it leaves the window or
    the next purchase supersedes it. Each count is therefore a running sum of window entries and exits,
    so its cost does not depend on the window size.
    """
    day = col("date")
    aliases = {size: f"customers_{size}d" for size in window_sizes}
    purchases = facts.select(
        "region", "customer_id", to_date("transaction_date").alias("date")
    )
    customer_window = Window.partitionBy("region", "customer_id").orderBy(day)
    purchase_gaps = (
        purchases.dropna(subset=["customer_id", "date"])
        .distinct()
        .withColumn("since", datediff(day, lag(day).over(customer_window)))
        .withColumn("until", datediff(lead(day).over(customer_window), day))
    )

    def exceeds_window(gap_column: str, size: int) -> Column:
        return col(gap_column).isNull() | (col(gap_column) > size)

    daily = purchase_gaps.groupBy("region", day).agg(
        count_if(col("since").isNull()).alias("new_customers"),
        *[
            count_if(exceeds_window("since", size)).alias(f"arrive_{size}")
            for size in window_sizes
        ],
        *[
            count_if(exceeds_window("until", size)).alias(f"depart_{size}")
            for size in window_sizes
        ],
    )
    entries = struct(
        day,
        "new_customers",
        *[col(f"arrive_{size}").alias(name) for size, name in aliases.items()],
    )
    exits = [
        struct(
            date_add(day, exit_offset).alias("date"),
            lit(None).alias("new_customers"),
            *[
                (-col(f"depart_{size}") if size == exit_offset else lit(0)).alias(name)
                for size, name in aliases.items()
            ],
        )
        for exit_offset in window_sizes
    ]
    cumulative_window = Window.partitionBy("region").orderBy(day)
    return (
        daily.select("region", inline(array(entries, *exits)))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in aliases.values()}
        )
        .filter(col("new_customers").isNotNull())
    )


def build_daily_customer_sketches(facts: DataFrame) -> DataFrame:
    """Build a mergeable distinct-count sketch of customers per region and day."""
    return (
        facts.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("region", to_date("transaction_date").alias("date"))
        .agg(
            count("*").alias("fact_rows"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region for each month and for all time (period ``all``)."""
    month = format_string("%04d-%02d", year("date"), F.month("date"))
    return (
        sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("region", "period")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            distinct_estimate("customers").alias("approx_customers"),
        )
    )


def rank_customers_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank all customers by lifetime revenue, with the cumulative revenue share at each rank."""
    totals = (
        sales.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("transaction_rows"),
            sum_money(SALES.revenue()).alias("revenue"),
            F.min("transaction_date").alias("first_purchase"),
            F.max("transaction_date").alias("last_purchase"),
        )
    )
    measures = {"rank_no": lit(1), "cumulative_revenue": col("revenue")}
    share = try_divide(
        col("cumulative_revenue").cast("double"),
        col("cumulative_revenue_overall").cast("double"),
    )
    return running_totals(totals, [desc("revenue"), "customer_id"], measures).select(
        "customer_id",
        "rank_no",
        *totals.columns[1:],
        "cumulative_revenue",
        share.alias("cumulative_share"),
    )


def compute_restatements(transactions: DataFrame) -> DataFrame:
    """Compute how each daily load restated the transaction count and revenue of each sale date.

    Each new version is added to its sale date, and the version it supersedes is subtracted from its
    own sale date. Summing these deltas replays the full history without rebuilding past snapshots.
    """
    states = daily_states(
        select_sale_versions(transactions), "transaction_id", "updated_at", "landed_on"
    )
    state = struct(
        to_date("transaction_date").alias("date"), SALES.revenue().alias("revenue")
    )
    previous_state = lag(state).over(
        Window.partitionBy("transaction_id").orderBy("landed_on")
    )
    deltas = (
        states.select(
            "landed_on",
            create_map(lit(1), state, lit(-1), previous_state).alias("signed"),
        )
        .select("landed_on", explode("signed").alias("sign", "state"))
        .filter(col("state").isNotNull())
        .groupBy("landed_on", "state.date")
        .agg(
            F.sum("sign").alias("count_change"),
            sum_money(col("sign") * col("state.revenue")).alias("revenue_change"),
        )
        .filter((col("count_change") != 0) | (col("revenue_change") != 0))
    )
    cumulative_window = Window.partitionBy("date").orderBy("landed_on")
    return deltas.select(
        "landed_on",
        "date",
        F.sum("count_change").over(cumulative_window).alias("known_count"),
        F.sum("revenue_change").over(cumulative_window).alias("known_revenue"),
        "count_change",
        "revenue_change",
    )
