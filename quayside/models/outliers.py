"""Plausible value ranges, estimated by iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    lit,
    try_multiply,
    try_sum,
    when,
)

from quayside.operators.lookup import null_safe_join
from quayside.storage.scratch import materialize, materialize_and_measure

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def sigma_clipped_ranges(
    df: DataFrame,
    value_col: str,
    group_col: str,
    num_stddevs: int = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Return the range and mean of a decimal column per group, after removing outliers.

    Each pass removes values more than ``num_stddevs`` standard deviations from the mean of the remaining
    values, so extreme outliers don't mask smaller ones. ``passes`` counts the passes that removed any.

    The input is scanned once into counts per distinct value. The retained values always form a
    range, so each pass only updates one row per group, and converged groups are skipped.
    """
    scale = df.schema[value_col].dataType.scale
    counts = (
        df.dropna(subset=value_col)
        .groupBy(group_col, col(value_col).alias("value"))
        .count()
    )
    counts = materialize(
        counts.withColumn(
            "units", (col("value") * 10**scale).cast(_INTEGER_DECIMAL_TYPE)
        ),
        "value-counts",
    )
    value = col("value")
    kept_count = col("kept_count")
    is_active = col("is_active")
    moments = _moments()
    is_inlier = value.between(col("min_val"), col("max_val")) & ~_is_outlier(
        num_stddevs
    )
    ranges = counts.groupBy(group_col).agg(*moments)
    ranges = ranges.withColumns(
        {"value_count": kept_count, "passes": lit(0), "is_active": lit(True)}
    )
    for _ in range(max_passes):
        ranges, any_active = materialize_and_measure(
            ranges, "ranges", bool_or(is_active)
        )
        if not any_active:
            break
        clipped = (
            null_safe_join(
                counts, ranges.filter(is_active), [group_col], "inner", also=is_inlier
            )
            .groupBy(
                group_col, "value_count", "passes", kept_count.alias("kept_before")
            )
            .agg(*moments)
            .withColumn("is_active", kept_count < col("kept_before"))
            .withColumn("passes", col("passes") + is_active.cast("int"))
        )
        ranges = ranges.filter(~is_active).unionByName(clipped.drop("kept_before"))
    return ranges.select(
        group_col,
        "passes",
        kept_count,
        (col("value_count") - kept_count).alias("removed_count"),
        "min_val",
        "max_val",
        (col("sum").cast("double") / kept_count / 10**scale).alias("mean"),
    )


def _moments() -> list[Column]:
    units, count = col("units"), col("count")
    squares = try_multiply(try_multiply(units, units), count)
    return [
        F.sum(count).alias("kept_count"),
        F.min("value").alias("min_val"),
        F.max("value").alias("max_val"),
        F.sum(units * count).alias("sum"),
        when(F.count(squares) == F.count("*"), try_sum(squares)).alias("squares"),
        F.sum(F.pow(units, 2) * count).alias("rough_squares"),
    ]


def _is_outlier(num_stddevs: int) -> Column:
    """Return whether ``(n * x - sum)^2 > num_stddevs^2 * (n * squares - sum^2)``.

    Integer arithmetic keeps values exactly on the threshold. Falls back to doubles on overflow past 38 digits.
    """
    count, total = col("kept_count"), col("sum")
    scaled_deviation = count * col("units") - total
    scaled_variance = try_multiply(count, "squares") - try_multiply(total, total)
    exact_check = try_multiply(scaled_deviation, scaled_deviation) > try_multiply(
        scaled_variance, lit(num_stddevs**2)
    )
    approx_scaled_variance = count * col("rough_squares") - F.pow(total, 2)
    approx_check = F.pow(scaled_deviation, 2) > num_stddevs**2 * greatest(
        approx_scaled_variance, F.pow(total, 2) * 1e-12
    )
    return coalesce(exact_check, approx_check)
