"""Row-level reconciliation: compare source and target rows, audit loads and track rows across stages."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_date,
    when,
)

from quayside.functions.columns import changed_fields
from quayside.functions.numbers import TOTAL_TYPE, sum_money
from quayside.operators.lookup import lookup


def compare_rows(
    source: DataFrame, target: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the non-null keys that differ between tables. The source must have one row per key.

    ``problem`` is the first applicable value of missing_in_target, missing_in_source,
    repeated_in_target and changed. The target is aggregated to one row per key before the join,
    so heavily duplicated keys do not skew it.
    """
    has_key = col(key).isNotNull()
    source_row = struct(*columns)
    expected = col("_expected")
    loaded = col("_loaded")
    # Values are only compared for keys with a single row, where max() returns that row's value.
    target_row = struct(*[F.max(name).alias(name) for name in columns])
    target_by_key = (
        target.filter(has_key)
        .groupBy(key)
        .agg(count("*").alias("target_rows"), target_row.alias("_loaded"))
    )
    problem = (
        when(loaded.isNull(), "missing_in_target")
        .when(expected.isNull(), "missing_in_source")
        .when(col("target_rows") > 1, "repeated_in_target")
        .when(expected != loaded, "changed")
    )
    return (
        source.filter(has_key)
        .select(key, source_row.alias("_expected"))
        .join(target_by_key, key, "full")
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .select(
            key,
            "problem",
            coalesce("target_rows", lit(0)).alias("target_rows"),
            when(
                col("problem") == "changed", changed_fields(expected, loaded, columns)
            ).alias("changed_columns"),
        )
    )


def audit_loads(
    versions: DataFrame,
    target: DataFrame,
    key: str,
    columns: Sequence[str],
    loaded_at: str,
) -> DataFrame:
    """Audit the rows appended to ``target`` on each load date against all source ``versions``.

    A row counts as ``repeated`` if it duplicates a previously loaded row. Otherwise it is ``faithful``
    if it matches a source version, ``altered`` if only its key matches, and ``unknown`` if neither does.
    """
    row_columns = [key, *columns]
    load_date = col("load_date")
    duplicate_window = Window.partitionBy(*row_columns)
    loads = (
        target.select(*row_columns, to_date(loaded_at).alias("load_date"))
        .unionByName(versions.select(*row_columns), allowMissingColumns=True)
        .groupBy(*row_columns, load_date)
        .count()
        .withColumn("was_sent", bool_or(load_date.isNull()).over(duplicate_window))
        .withColumn("is_first", load_date == F.min(load_date).over(duplicate_window))
        .filter(load_date.isNotNull())
    )
    source_keys = versions.select(key).distinct().withColumn("is_known", lit(True))
    match_status = (
        when(col("was_sent"), "faithful")
        .when(col("is_known"), "altered")
        .otherwise("unknown")
    )
    first_load_status = when(col("is_first"), match_status)
    return (
        lookup(loads, source_keys, key, skewed_like=target)
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("loaded_rows"),
            (F.sum("count") - count_if("is_first")).alias("repeated_rows"),
            *[
                count_if(first_load_status == name).alias(f"{name}_rows")
                for name in ("faithful", "altered", "unknown")
            ],
        )
    )


def totals_by_stage(
    stages: Sequence[tuple[DataFrame, Column]],
    stage_names: Sequence[str],
    by: str,
    amount_column: str,
) -> DataFrame:
    """Return ``NAME_rows`` and ``NAME_amount`` for each pipeline stage, grouped by ``by``.

    ``stages`` pairs each DataFrame with an expression that labels its rows with one of ``stage_names``.
    """
    combined = reduce(
        DataFrame.unionByName,
        [df.select(by, amount_column, stage.alias("stage")) for df, stage in stages],
    )
    in_stage = {name: col("stage") == name for name in stage_names}
    return combined.groupBy(by).agg(
        *[count_if(in_stage[name]).alias(f"{name}_rows") for name in stage_names],
        *[
            sum_money(when(in_stage[name], col(amount_column))).alias(f"{name}_amount")
            for name in stage_names
        ],
    )


def join_fanout(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    revenue: Column,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Measure how much left joins to ``dimensions``, keyed by join key, would inflate rows and revenue.

    Each fact's fan-out factor is computed from key counts, so the inflated join is never run.
    """
    for key, dimension in dimensions.items():
        key_counts = dimension.groupBy(key).agg(count("*").alias(f"_rows_of_{key}"))
        facts = lookup(facts, key_counts, key, skewed_like=skewed_like)
    fanout_factor = reduce(
        mul, [coalesce(f"_rows_of_{key}", lit(1)) for key in dimensions]
    )
    return (
        facts.groupBy(fanout_factor.alias("factor"))
        .agg(
            count("*").alias("transaction_rows"),
            sum_money(revenue).alias("true_revenue"),
        )
        .withColumn("joined_rows", col("transaction_rows") * col("factor"))
        .withColumn(
            "inflated_revenue", (col("true_revenue") * col("factor")).cast(TOTAL_TYPE)
        )
    )
