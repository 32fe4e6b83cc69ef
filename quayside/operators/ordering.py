"""Ranks, running totals and exact quantiles of tables too large to sort in one task."""

from collections.abc import Mapping, Sequence
from decimal import localcontext
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from quayside.functions.columns import named, nan_to_null
from quayside.session import create_literal_df
from quayside.storage.scratch import materialize


class Quantile(NamedTuple):
    """A quantile value with its inclusive cumulative count and the column's total value count."""

    value: Any
    at_or_below: int
    value_count: int


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add global running sums of non-null values. ``order_by`` must not produce ties.

    Each name in ``totals`` becomes a running sum, and ``<name>_overall`` holds its grand total. The
    running sum of 1 is the row number.

    Rows are range partitioned and materialized so that partition boundaries are stable across retries.
    Each range is summed independently and offset by the totals of the preceding ranges. Only those
    totals, one row per shuffle partition, are collected and broadcast.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    range_sums_df = partitioned_df.groupBy("_range").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(broadcast(_compute_range_offsets(range_sums_df)), "_range")
        .withColumns(
            {
                name: col(name) + F.sum(value).over(window)
                for name, value in totals.items()
            }
        )
        .drop("_range")
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[Quantile]:
    """For each probability p, return the value at rank ``ceiling(p * n)`` among the column's n values.

    Returns an empty list if the column has no values. Values are grouped and counted before
    sorting, so even a heavily skewed value contributes only one row to the sort.
    """
    counts_df = (
        df.select(nan_to_null(df, column).alias("value"))
        .dropna()
        .groupBy("value")
        .count()
    )
    ranked_df = running_totals(counts_df, ["value"], {"position": col("count")})
    position = col("position")
    total = col("position_overall")
    quantile_exprs = [
        F.min(
            when(
                position * p.denominator >= total * p.numerator,
                struct("value", position, total),
            )
        )
        for p in probabilities
    ]
    return [
        Quantile(*row)
        for row in ranked_df.agg(*quantile_exprs).first()
        if row is not None
    ]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    rank = row_number().over(
        Window.partitionBy(*map(named, group_cols)).orderBy(*order_by)
    )
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def _compute_range_offsets(range_sums_df: DataFrame) -> DataFrame:
    """Compute each range's offsets (the sums of all preceding ranges) and the grand totals."""
    rows = sorted(range_sums_df.collect())
    range_field, *sum_fields = range_sums_df.schema
    with localcontext(prec=38):
        prefix_sums = [
            list(accumulate((row[field.name] for row in rows), initial=0))
            for field in sum_fields
        ]
    offsets = [
        (
            row[0],
            *(totals[index] for totals in prefix_sums),
            *(totals[-1] for totals in prefix_sums),
        )
        for index, row in enumerate(rows)
    ]
    overall_fields = [
        StructField(f"{field.name}_overall", field.dataType) for field in sum_fields
    ]
    return create_literal_df(
        range_sums_df.sparkSession,
        offsets,
        StructType([range_field, *sum_fields, *overall_fields]),
    )
