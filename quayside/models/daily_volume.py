"""Expected daily row counts, modelled as one intercept per weekday plus a linear trend."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    weekday,
    zeroifnull,
)

from quayside.functions.numbers import sum_or_zero
from quayside.operators.lookup import null_safe_join


def fit_volume(
    counts: DataFrame, group_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Fit least-squares coefficients per group from a ``count`` per ``date``. Missing days count as 0.

    Returns the intercept (``level``) of each ``weekday`` at the ``origin`` date, with the group's daily
    ``slope`` and ``rmse``. The slope is computed from counts centred within each weekday, so all groups
    are fitted at once, in window partitions no larger than the training period.
    """
    group_window = Window.partitionBy(group_col)
    weekday_window = Window.partitionBy(group_col, "weekday")
    day_number = datediff("date", lit(start_date))
    count = col("count")
    x = col("x")
    y = col("y")
    slope = col("slope")
    return (
        _fill_missing_days(counts, group_col, start_date, end_date)
        .repartition(group_col)
        .withColumns(
            {
                "x": day_number - avg(day_number).over(weekday_window),
                "y": count - avg(count).over(weekday_window),
            }
        )
        .withColumn(
            "slope",
            zeroifnull(
                try_divide(
                    F.sum(x * y).over(group_window), F.sum(x * x).over(group_window)
                )
            ),
        )
        .withColumn("rmse", sqrt(avg((y - slope * x) ** 2).over(group_window)))
        .groupBy(group_col, "weekday", lit(start_date).alias("origin"), "slope", "rmse")
        .agg(avg(count - slope * day_number).alias("level"))
    )


def flag_unusual_days(
    counts: DataFrame,
    coefficients: DataFrame,
    group_col: str,
    start_date: date,
    end_date: date,
    rmse_factor: float = 3,
) -> DataFrame:
    """Return each group's days in the range, flagged ``unusual`` if off by more than ``rmse_factor`` times the RMSE."""
    expected = F.round(col("level") + col("slope") * datediff("date", "origin"), 6)
    rmse = F.round("rmse", 6)
    return null_safe_join(
        _fill_missing_days(counts, group_col, start_date, end_date),
        coefficients,
        [group_col, "weekday"],
    ).select(
        group_col,
        "date",
        col("count").alias("actual_count"),
        expected.alias("expected_count"),
        rmse.alias("rmse"),
        (F.abs(col("count") - expected) > rmse_factor * rmse).alias("unusual"),
    )


def _fill_missing_days(
    counts: DataFrame, group_col: str, start_date: date, end_date: date
) -> DataFrame:
    date_spine = (
        counts.select(group_col)
        .distinct()
        .withColumn("date", explode(sequence(lit(start_date), lit(end_date))))
    )
    in_period = counts.filter(col("date").between(start_date, end_date))
    filled = in_period.unionByName(date_spine, allowMissingColumns=True)
    return filled.groupBy(group_col, "date", weekday("date").alias("weekday")).agg(
        sum_or_zero("count").alias("count")
    )
