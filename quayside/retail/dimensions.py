"""Fact and dimension consistency: surrogate keys, late-arriving dimensions and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from quayside.functions.numbers import finite_or_null
from quayside.operators.lookup import lookup, lookup_as_of
from quayside.operators.ordering import running_totals
from quayside.retail.model import (
    SALES,
    get_current_rows,
    current_sales,
    deduplicate_snapshots,
)
from quayside.retail.tables import Feeds


def keyed_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the customer dimension with surrogate keys, adding inferred members for IDs seen only in sales.

    Keys are assigned in order of first-seen date, so later loads never change them.
    """
    occurrences = transactions.select("customer_id", "landed_on").union(
        customers.select("customer_id", "landed_on")
    )
    first_seen = (
        occurrences.dropna()
        .groupBy("customer_id")
        .agg(F.min("landed_on").alias("first_seen"))
    )
    current = get_current_rows(
        customers, "customer_id", ["customer_name", "region"]
    ).withColumn("is_listed", lit(True))
    members = first_seen.join(current, "customer_id", "left")
    return running_totals(
        members, ["first_seen", "customer_id"], {"customer_key": lit(1)}
    ).select(
        "customer_key",
        "customer_id",
        "customer_name",
        "region",
        col("is_listed").isNull().alias("is_inferred"),
        "first_seen",
    )


def sales_awaiting_dimensions(feeds: Feeds) -> DataFrame:
    """Return sales that landed before their customer or product, with the date both became available, if any."""
    sales = current_sales(feeds.transactions)
    for dimension, snapshots in (
        ("customer", feeds.customers),
        ("product", feeds.products),
    ):
        first_seen = snapshots.groupBy(f"{dimension}_id").agg(
            F.min("landed_on").alias(f"{dimension}_known")
        )
        sales = lookup(
            sales, first_seen, f"{dimension}_id", skewed_like=feeds.transactions
        )
    customer_date = col("customer_known")
    product_date = col("product_known")
    lacks_customer, lacks_product = (
        day.isNull() | (day > col("landed_on")) for day in (customer_date, product_date)
    )
    waiting_for = (
        when(lacks_customer & lacks_product, "both")
        .when(lacks_customer, "customer")
        .otherwise("product")
    )
    released_on = when(
        customer_date.isNotNull() & product_date.isNotNull(),
        greatest(customer_date, product_date),
    )
    return sales.filter(lacks_customer | lacks_product).select(
        "transaction_id",
        "landed_on",
        waiting_for.alias("waiting_for"),
        released_on.alias("released_on"),
        datediff(released_on, "landed_on").alias("days_waited"),
    )


def facts_at_time_of_sale(feeds: Feeds) -> DataFrame:
    """Enrich each sale with the region and category from the latest snapshots on or before the sale date."""
    regions = deduplicate_snapshots(feeds.customers, "customer_id", ["region"])
    categories = deduplicate_snapshots(feeds.products, "product_id", ["category"])
    regions = regions.toDF("customer_id", "customer_snapshot", "region_at_sale")
    categories = categories.toDF("product_id", "product_snapshot", "category_at_sale")
    sales = current_sales(feeds.transactions)
    sale_date = to_date("transaction_date")
    sales = lookup_as_of(
        sales,
        regions,
        "customer_id",
        "customer_snapshot",
        sale_date,
        feeds.transactions,
    )
    sales = lookup_as_of(
        sales,
        categories,
        "product_id",
        "product_snapshot",
        sale_date,
        feeds.transactions,
    )
    return sales.select(
        "transaction_id",
        "transaction_date",
        SALES.revenue().alias("total_revenue"),
        *regions.columns[1:],
        *categories.columns[1:],
    )


def sales_far_from_list_price(
    transactions: DataFrame, products: DataFrame, factor: int = 10
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the list price as of the sale date.

    An outlier indicates an error in either the sale or the catalog. Only positive, finite prices are
    compared, using decimals so that a ratio of exactly ``factor`` or ``1 / factor`` is not reported.
    """
    prices = deduplicate_snapshots(
        products, "product_id", ["list_price"]
    ).withColumnRenamed("landed_on", "listed_on")
    sales = current_sales(transactions).filter(col("transaction_amount") > 0)
    ratio = try_divide(
        "transaction_amount",
        when(col("list_price") > 0, finite_or_null(col("list_price"))),
    )
    amount = col("transaction_amount")
    price = col("list_price").try_cast("decimal(30,10)")
    is_outlier = coalesce(
        (amount > price * factor) | (amount * factor < price), lit(True)
    )
    return (
        lookup_as_of(
            sales,
            prices,
            "product_id",
            "listed_on",
            to_date("transaction_date"),
            transactions,
        )
        .filter(ratio.isNotNull() & is_outlier)
        .select(
            "transaction_id",
            "product_id",
            "transaction_amount",
            "list_price",
            "listed_on",
            ratio.alias("ratio"),
        )
    )
