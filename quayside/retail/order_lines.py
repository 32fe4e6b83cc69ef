"""The star model applied to a normalized order schema: lines, orders, customers and parts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.functions.numbers import AMOUNT_TYPE, finite_or_null
from quayside.operators.lookup import lookup
from quayside.operators.star import Dimension, StarModel
from quayside.operators.versions import keep_latest

ORDER_LINES = StarModel(
    sale_id="l_orderkey",
    customer="o_custkey",
    sold_at="o_orderdate",
    unit_amount="amount",
    quantity="units",
)


def get_current_lines(lineitem: DataFrame) -> DataFrame:
    """Return the latest row per order line by ship date, with the amount rounded to cents and integer units."""
    measures = [
        finite_or_null(col(name)).alias(name)
        for name in ("l_extendedprice", "l_quantity")
    ]
    lines = lineitem.select(
        "l_orderkey", "l_linenumber", "l_shipdate", "l_partkey", *measures
    )
    return keep_latest(lines, ["l_orderkey", "l_linenumber"], ["l_shipdate"]).select(
        "l_orderkey",
        "l_partkey",
        col("l_extendedprice").try_cast(AMOUNT_TYPE).alias("amount"),
        col("l_quantity").try_cast("bigint").alias("units"),
    )


def build_order_dimensions(
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    part: DataFrame,
) -> list[Dimension]:
    """Build the order dimension, including the customer's region, and the part dimension.

    Tables are joined smallest first, so the large line item table is shuffled for at most two joins.
    """
    regions = region.select("r_regionkey", col("r_name").alias("region"))
    nations = lookup(
        nation.select("n_nationkey", "n_regionkey"),
        regions,
        "n_regionkey",
        "r_regionkey",
    )
    customer_regions = lookup(
        customer.select("c_custkey", "c_nationkey"),
        nations,
        "c_nationkey",
        "n_nationkey",
    )
    order_dim = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    order_dim = lookup(
        order_dim,
        customer_regions.select("c_custkey", "region"),
        "o_custkey",
        "c_custkey",
    )
    return [
        Dimension(order_dim, "l_orderkey", "o_orderkey"),
        Dimension(
            part.select("p_partkey", col("p_type").alias("category")),
            "l_partkey",
            "p_partkey",
        ),
    ]
