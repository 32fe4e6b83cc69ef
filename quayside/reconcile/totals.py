"""Aggregate reconciliation: compare row counts, sums and checksums between source and target.

Both sides are unioned and aggregated together, which avoids a join and shuffles only partial aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    lit,
    md5,
    replace,
    struct,
    substring,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.columns import named, nan_to_null
from quayside.functions.dates import epoch_microseconds
from quayside.functions.numbers import percentage, sum_or_zero

# Relative tolerance: sums match if they differ by less than this fraction of the source sum.
SUM_TOLERANCE = Decimal("0.001")


def compare_totals(
    source: DataFrame,
    target: DataFrame,
    sum_columns: Sequence[str] = (),
    by: Sequence[str] = (),
    tolerance: Decimal = SUM_TOLERANCE,
) -> DataFrame:
    """Compare counts and sums, returning a ``checks`` array and an ``overall_status``.

    The result has one row per group, or a single row if ``by`` is empty. The first check,
    ``record_count``, requires an exact match. It is followed by ``aggregate_sum_COLUMN`` for each
    of ``sum_columns``. A source sum of zero only matches a target sum of zero.
    """
    sum_measures = {
        f"aggregate_sum_{name}": partial(_widen_for_sum, name=name)
        for name in sum_columns
    }
    totals = _aggregate_totals(
        source, target, {"record_count": lambda _: lit(1)} | sum_measures, by
    )
    checks = [
        _build_total_check("record_count"),
        *[_build_total_check(name, tolerance) for name in sum_measures],
    ]
    status = when(forall("checks", lambda check: check["is_match"]), "PASS").otherwise(
        "FAIL"
    )
    return totals.select(*by, array(*checks).alias("checks")).withColumn(
        "overall_status", status
    )


def compare_checksums(
    source: DataFrame, target: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compare table contents using the exact sum of 60-bit row hashes.

    A sum is independent of row order and, unlike XOR, does not cancel out duplicate rows.
    """
    totals = _aggregate_totals(
        source, target, {"checksum": partial(row_hash, columns=columns)}, by
    )
    return totals.withColumn(
        "is_match", col("source_checksum") == col("target_checksum")
    )


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the first 15 hex digits of the MD5 of the pipe-delimited columns, as a decimal.

    Decimals are serialized as unscaled integers, timestamps as epoch microseconds and nulls as empty
    strings, so any database can reproduce the hash. Strings are quoted to avoid ambiguity.
    """
    serialized_row = concat_ws(
        "|", *[coalesce(_to_canonical_string(df, name), lit("")) for name in columns]
    )
    return conv(substring(md5(serialized_row), 1, 15), 16, 10).cast("decimal(28,0)")


def _build_total_check(name: str, tolerance: Decimal | None = None) -> Column:
    """Compare one pair of totals. Without a tolerance, they must be equal and ``difference_pct`` is null."""
    source_value = named(f"source_{name}")
    target_value = named(f"target_{name}")
    difference = F.abs(source_value - target_value)
    abs_source = F.abs(source_value)
    is_match = difference == 0
    difference_pct = lit(None).cast("double")
    if tolerance is not None:
        is_match = is_match | (difference < abs_source * lit(tolerance))
        difference_pct = percentage(difference, abs_source)
    return struct(
        lit(name).alias("check_name"),
        source_value.alias("source_value"),
        target_value.alias("target_value"),
        difference.alias("difference"),
        difference_pct.alias("difference_pct"),
        is_match.alias("is_match"),
    )


def _to_canonical_string(df: DataFrame, name: str) -> Column:
    value = nan_to_null(df, name)
    match df.schema[name].dataType:
        case DecimalType(scale=scale):
            value = (value * lit(Decimal(10**scale))).cast("decimal(38,0)")
        case TimestampNTZType():
            value = epoch_microseconds(value)
        case TimestampType():
            value = unix_micros(value)
        case StringType():
            value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return value.cast("string")


def _widen_for_sum(df: DataFrame, name: str) -> Column:
    """Cast bigint columns to decimal so their sum does not overflow; otherwise replace NaN with null."""
    return (
        named(name).cast("decimal(28,0)")
        if isinstance(df.schema[name].dataType, LongType)
        else nan_to_null(df, name)
    )


def _aggregate_totals(
    source: DataFrame,
    target: DataFrame,
    measures: Mapping[str, Callable[[DataFrame], Column]],
    by: Sequence[str],
) -> DataFrame:
    """Sum each measure per side into ``source_NAME`` and ``target_NAME``."""
    measure_dfs = [
        df.select(
            *by,
            *[
                measure(df).alias(f"{side}_{name}")
                for name, measure in measures.items()
            ],
        )
        for side, df in (("source", source), ("target", target))
    ]
    combined = measure_dfs[0].unionByName(measure_dfs[1], allowMissingColumns=True)
    sum_exprs = [
        sum_or_zero(named(name)).alias(name)
        for name in combined.columns
        if name not in by
    ]
    return combined.groupBy(*by).agg(*sum_exprs)
