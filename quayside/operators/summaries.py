"""Compact, mergeable sketches and bitmaps for tables too large to compare or count in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftright,
    when,
)

from quayside.functions.columns import named
from quayside.operators.lookup import null_safe_join
from quayside.storage.scratch import materialize, materialize_and_measure

_DOUBLE_PRECISION_DIGITS = 15


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch of at most 16 KB, with 0.8% standard error."""
    return hll_sketch_agg(column, 14)


def distinct_estimate(sketches: Column | str) -> Column:
    """Merge HyperLogLog sketches and estimate their combined distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def approximate_percentiles(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate a decimal column's percentiles, returning ``value`` and ``value_count`` per group and ``percentile``.

    The relative rank error is at most ``1 / accuracy``. The sketch stores doubles, so values
    that exceed double precision are recovered from the input in a second pass.
    """
    values_df = df.select(*group_cols, named(column).alias("exact")).filter(
        col("exact").isNotNull()
    )
    percentile_values = percentile_approx(
        "exact", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates_df = (
        values_df.groupBy(*group_cols)
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), percentile_values).alias("found"),
        )
        .select(
            *group_cols, "value_count", explode("found").alias("percentile", "value")
        )
    )
    exceeds_precision = F.abs("value") >= 10 ** (
        _DOUBLE_PRECISION_DIGITS - df.schema[column].dataType.scale
    )
    estimates_df, needs_second_pass = materialize_and_measure(
        estimates_df, "percentiles", bool_or(exceeds_precision)
    )
    if not needs_second_pass:
        return estimates_df
    equal_as_double = col("exact").cast("double") == col("value").cast("double")
    matched_df = null_safe_join(
        values_df, estimates_df, group_cols, "inner", also=equal_as_double
    )
    return matched_df.groupBy(*group_cols, "value_count", "percentile").agg(
        F.min("exact").alias("value")
    )


def find_unmatched_keys(
    source_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return the non-null integer keys present in only one table, with ``direction`` and ``row_count``.

    Both tables are reduced to bitmaps of 64 consecutive keys per word before the shuffle, which
    for sequential keys is 1/64 of the rows. Only words that differ are joined back to the
    input. Unlike a Bloom filter, this needs no sizing and is exact.
    """
    keys_df = (
        source_df.select(key, lit(True).alias("in_source"))
        .unionByName(target_df.select(key, lit(False).alias("in_source")))
        .filter(col(key).isNotNull())
        .withColumn("word", shiftright(key, 6))
    )
    in_source = col("in_source")
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), col(key).bitwiseAND(63).cast("int")
    )
    source_bits, target_bits = (
        bit_or(when(side, mask).otherwise(0)) for side in (in_source, ~in_source)
    )
    bitmap_df = keys_df.groupBy("word").agg(
        source_bits.bitwiseXOR(target_bits).alias("one_sided")
    )
    diff_df = materialize(bitmap_df.filter(col("one_sided") != 0), "key-bitmaps")
    direction = when(in_source, "missing_in_target").otherwise("missing_in_source")
    return (
        null_safe_join(
            keys_df,
            diff_df,
            ["word"],
            "left_semi",
            also=col("one_sided").bitwiseAND(mask) != 0,
        )
        .groupBy(direction.alias("direction"), key)
        .agg(count("*").alias("row_count"))
    )
