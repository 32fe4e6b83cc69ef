"""Daily feed monitors for volume anomalies, arrival lag and distribution drift.

Each monitor first aggregates the feed to a few rows per day, so its window functions scale
with the number of days rather than with data volume.
"""

from datetime import date
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    get,
    greatest,
    lead,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    to_date,
    when,
)

from quayside.functions.columns import nan_to_null
from quayside.functions.dates import month_start
from quayside.operators.ordering import exact_quantiles

_MIN_BIN_SHARE = 0.0001


def daily_volume(
    df: DataFrame,
    date_column: str,
    updated_at_column: str,
    baseline_days: int = 14,
    spike_ratio: float = 1.75,
    drop_ratio: float = 0.5,
) -> DataFrame:
    """Compare each calendar day's row count with the median of the preceding ``baseline_days``.

    The ``verdict`` is missing, unknown (no full baseline yet), spike, drop or ok.
    ``newest_update`` is the feed's freshness: the latest update timestamp delivered up to that day.
    """
    date_window = Window.orderBy(date_column)
    daily_counts = df.groupBy(date_column).agg(
        count("*").alias("rows"), F.max(updated_at_column).alias("newest")
    )
    gap_end = coalesce(
        date_sub(lead(date_column).over(date_window), 1), col(date_column)
    )
    date_spine = daily_counts.withColumn("gap_end", gap_end).select(
        "rows",
        "newest",
        posexplode(sequence(date_column, "gap_end")).alias("days_since", date_column),
    )
    row_count = col("row_count")
    baseline = col("baseline")
    baseline_window = date_window.rowsBetween(-baseline_days, -1)
    status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count > baseline * spike_ratio, "spike")
        .when(row_count < baseline * drop_ratio, "drop")
        .otherwise("ok")
    )
    return (
        date_spine.withColumn(
            "row_count", when(col("days_since") == 0, col("rows")).otherwise(0)
        )
        .withColumn(
            "earlier", sort_array(collect_list(row_count).over(baseline_window))
        )
        .withColumn(
            "median",
            (
                get("earlier", (baseline_days - 1) // 2)
                + get("earlier", baseline_days // 2)
            )
            / 2,
        )
        .withColumn("baseline", when(size("earlier") == baseline_days, col("median")))
        .select(
            date_column,
            row_count,
            baseline,
            status.alias("verdict"),
            F.max("newest").over(date_window).alias("newest_update"),
        )
    )


def arrival_lags(
    df: DataFrame, key_column: str, version_column: str, date_column: str
) -> DataFrame:
    """Count record versions by month and first-arrival lag in days, with the cumulative share per month."""
    first_arrivals = (
        df.dropna(subset=[key_column, version_column])
        .groupBy(key_column, version_column)
        .agg(F.min(date_column).alias(date_column))
    )
    lags = first_arrivals.groupBy(
        month_start(version_column).alias("month_start"),
        datediff(date_column, to_date(version_column)).alias("lag_days"),
    ).agg(count("*").alias("version_count"))
    month_window = Window.partitionBy("month_start")
    version_total = F.sum("version_count")
    return lags.withColumn(
        "cumulative_share",
        version_total.over(month_window.orderBy("lag_days"))
        / version_total.over(month_window),
    )


def detect_distribution_drift(
    df: DataFrame,
    column: str,
    date_column: str,
    baseline_end: date,
    num_bins: int = 10,
    threshold: float = 0.2,
) -> DataFrame:
    """Compute the population stability index (PSI) of each day from ``baseline_end`` on, against the days before it.

    Bin edges are the baseline's exact quantiles. Returns no rows if the baseline is empty.
    """
    values = df.select(date_column, nan_to_null(df, column).alias("value")).dropna()
    probabilities = [Fraction(index, num_bins) for index in range(1, num_bins)]
    edges = exact_quantiles(
        values.filter(col(date_column) < baseline_end), "value", probabilities
    )
    value_count = count("*")
    cumulative_counts = [
        lit(0),
        *[count_if(col("value") <= lit(edge.value)) for edge in edges],
        value_count,
    ]
    baseline_cdf = [
        0,
        *[Fraction(edge.at_or_below, edge.value_count) for edge in edges],
        1,
    ]
    psi = lit(0.0)
    for (lower_count, upper_count), (lower_cdf, upper_cdf) in zip(
        pairwise(cumulative_counts), pairwise(baseline_cdf), strict=True
    ):
        actual = greatest(
            (upper_count - lower_count) / value_count, lit(_MIN_BIN_SHARE)
        )
        expected = max(float(upper_cdf - lower_cdf), _MIN_BIN_SHARE)
        psi += (actual - expected) * log(actual / expected)
    return (
        values.filter((col(date_column) >= baseline_end) & lit(bool(edges)))
        .groupBy(date_column)
        .agg(value_count.alias("value_count"), psi.alias("psi"))
        .withColumn("drifted", col("psi") > threshold)
    )
