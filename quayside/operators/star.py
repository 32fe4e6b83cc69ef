"""Sales star schema: fact-to-dimension joins and daily revenue aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    pmod,
    size,
    to_date,
    try_divide,
    xxhash64,
)

from quayside.functions.numbers import TOTAL_TYPE, unrounded_mean, sum_or_zero
from quayside.operators.lookup import JoinGrid, lookup
from quayside.operators.sizing import (
    estimated_bytes,
    collect_hot_keys,
    is_broadcastable,
)

_SHARE_BYTES = 64 << 20
_MAX_SHARES = 256


@dataclass(frozen=True)
class Dimension:
    """A dimension table joined to the facts on ``foreign_key``.

    ``key`` is the join key's name in the dimension table, if it differs.
    """

    table: DataFrame
    foreign_key: str
    key: str | None = None

    def keyed(self) -> DataFrame:
        """Return the table with its join key renamed to ``foreign_key``."""
        return self.table.withColumnRenamed(
            self.key or self.foreign_key, self.foreign_key
        )


@dataclass(frozen=True)
class StarModel:
    """Maps the columns of a sales table to their roles in the star schema."""

    sale_id: str
    customer: str
    sold_at: str
    unit_amount: str
    quantity: str
    report_by: Sequence[str] = ("region", "category")

    def revenue(self) -> Column:
        """Return unit amount times quantity, or null if either is null."""
        return (col(self.unit_amount) * col(self.quantity)).cast(TOTAL_TYPE)

    def facts(
        self,
        sales_df: DataFrame,
        dimensions: Sequence[Dimension],
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Join the sales to every dimension and add ``total_revenue``.

        ``source`` is the stored table the sales came from, where hot keys are cheap to detect.
        It is scanned once for all dimensions too large to broadcast, and not at all if there are none.
        Such dimensions also share a single shuffle of the sales when that moves less data.
        """
        shuffle_keys = [
            dim.foreign_key for dim in dimensions if not is_broadcastable(dim.table)
        ]
        hot_keys = (
            collect_hot_keys(source, shuffle_keys)
            if shuffle_keys and source is not None
            else {}
        )
        if len(hot_keys) == len(dimensions) > 1 and (
            grid := _plan_join_grid(sales_df, dimensions, source, hot_keys)
        ):
            sales_df = grid.place(sales_df)
            for dim in dimensions:
                sales_df = grid.lookup(sales_df, dim.keyed(), dim.foreign_key)
            return sales_df.drop("_cell").withColumn("total_revenue", self.revenue())
        for dim in dimensions:
            sales_df = lookup(
                sales_df,
                dim.table,
                dim.foreign_key,
                dim.key,
                hot=hot_keys.get(dim.foreign_key),
            )
        return sales_df.withColumn("total_revenue", self.revenue())

    def daily_revenue(self, fact_df: DataFrame) -> DataFrame:
        """Aggregate revenue by day and reporting group. Null keys form their own groups.

        ``avg_order_value`` is based on the unit amount, whereas ``max_order_value`` is based on ``total_revenue``.
        """
        num_buckets = estimated_bytes(fact_df) // _SHARE_BYTES + 1
        if num_buckets <= _MAX_SHARES:
            return self._daily_revenue_in_shares(fact_df, num_buckets)
        return fact_df.groupBy(
            to_date(self.sold_at).alias("date"), *self.report_by
        ).agg(
            F.sum("total_revenue").alias("daily_revenue"),
            count(self.sale_id).alias("transaction_count"),
            count_distinct(self.customer).alias("unique_customers"),
            unrounded_mean(self.unit_amount).alias("avg_order_value"),
            F.max("total_revenue").alias("max_order_value"),
        )

    def _daily_revenue_in_shares(
        self, fact_df: DataFrame, num_buckets: int
    ) -> DataFrame:
        """Aggregate in two stages, shuffling partial totals per bucket instead of per customer like ``count_distinct``.

        Customers are hashed into disjoint buckets, so each set fits in a task and the distinct counts are additive.
        With too many buckets, as for facts of unknown size, the sets would be too small to reduce the shuffle.
        """
        bucket = pmod(xxhash64(self.customer), num_buckets).alias("_share")
        partial_agg_df = fact_df.groupBy(
            to_date(self.sold_at).alias("date"), *self.report_by, bucket
        ).agg(
            F.sum("total_revenue").alias("_revenue"),
            count(self.sale_id).alias("_sales"),
            size(collect_set(self.customer)).alias("_customers"),
            F.sum(self.unit_amount).alias("_amount"),
            count(self.unit_amount).alias("_amounts"),
            F.max("total_revenue").alias("_largest"),
        )
        return partial_agg_df.groupBy("date", *self.report_by).agg(
            F.sum("_revenue").alias("daily_revenue"),
            sum_or_zero("_sales").alias("transaction_count"),
            sum_or_zero("_customers").alias("unique_customers"),
            try_divide(F.sum("_amount").cast("double"), F.sum("_amounts")).alias(
                "avg_order_value"
            ),
            F.max("_largest").alias("max_order_value"),
        )


def _plan_join_grid(
    sales_df: DataFrame,
    dimensions: Sequence[Dimension],
    source: DataFrame,
    hot_keys: dict,
) -> JoinGrid | None:
    """Plan a grid only if the join key types match; otherwise equal keys could hash to different slices."""
    dim_dfs = {dim.foreign_key: dim.keyed() for dim in dimensions}
    key_types_match = all(
        dim_df.schema[key].dataType == sales_df.schema[key].dataType
        for key, dim_df in dim_dfs.items()
    )
    return JoinGrid.fitting(source, dim_dfs, hot_keys) if key_types_match else None
