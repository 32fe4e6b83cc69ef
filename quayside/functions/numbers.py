"""Monetary and rate calculations, using decimal arithmetic so results are independent of row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_mod, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
_COUNT_TYPE = "decimal(19,0)"


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(column), lit(0))


def sum_money(column: Column | str) -> Column:
    """Sum monetary amounts, returning 0 if there are no values."""
    return sum_or_zero(column).cast(TOTAL_TYPE)


def unrounded_mean(column: Column | str) -> Column:
    """Return the unrounded mean. Spark's built-in decimal average keeps only four extra decimal places."""
    return try_divide(F.sum(column).cast("double"), count(column))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite floating-point values with null."""
    return when(F.abs(value) < float("inf"), value)


def pass_rate(failed: Column, total: Column) -> Column:
    """Return the fraction that passed, rounded half up to four decimal places, or 1 if ``total`` is 0."""
    rate = try_divide((total - failed).cast(_COUNT_TYPE), total.cast(_COUNT_TYPE))
    return when(total == 0, 1.0).otherwise(F.round(rate, 4).cast("double"))


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for non-negative inputs, rounded half up to four decimal places.

    Returns 0 if ``part`` is 0, and null if only ``total`` is 0. Division of high-precision decimals
    keeps only six decimal places, so the remainder is subtracted before dividing.
    """
    numerator = part * lit(Decimal(2_000_000)) + total
    denominator = total * 2
    scaled_percentage = try_divide(
        numerator - try_mod(numerator, denominator), denominator
    )
    return when(part == 0, 0.0).otherwise(
        F.round(scaled_percentage).cast("double") / 10_000
    )
