"""Synthetic retail test data with one customer and one product."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from quayside.retail.tables import SCHEMAS, Feeds
from quayside.session import create_literal_df

LANDING_DATE = date(2024, 2, 1)


def sale(
    key: int | None,
    amount: str = "10",
    day: int = 1,
    version: int = 0,
    customer: int | None = 1,
) -> tuple:
    """Build a ``landed_transactions`` row for two units sold on the given day of January 2024."""
    sold_at = datetime(2024, 1, day)
    updated_at = datetime(2024, 1, 31, version)
    return (
        key,
        customer,
        1,
        Decimal(amount),
        2,
        sold_at,
        updated_at,
        "completed",
        "web",
        None,
        LANDING_DATE,
    )


def make_feeds(spark: SparkSession, *sales: tuple) -> Feeds:
    """Build feeds containing the given sales, one customer and one product."""
    return Feeds(
        create_literal_df(spark, sales, SCHEMAS["landed_transactions"]),
        create_literal_df(
            spark,
            [(1, "Ada", "North", None, None, None, LANDING_DATE)],
            SCHEMAS["landed_customers"],
        ),
        create_literal_df(
            spark, [(1, "Lamp", "Home", 10.0, LANDING_DATE)], SCHEMAS["landed_products"]
        ),
    )
