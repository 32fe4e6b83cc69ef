"""Infer validation rules from historical data and evaluate them on later data."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from quayside.operators.ordering import exact_quantiles
from quayside.quality.rules import WARNING, InRange, NotNull
from quayside.quality.stored_rules import RULE_TABLE_SCHEMA
from quayside.quality.validation import validate
from quayside.session import to_struct_type, run_concurrently


def suggest_rules(
    history_df: DataFrame,
    test_df: DataFrame,
    numeric_columns: Sequence[str],
    max_missing_rate: Fraction = Fraction(1, 100),
    tail_fraction: Fraction = Fraction(1, 200),
    max_failure_rate: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Infer rules from ``history_df`` alone and report their failure counts on it and on ``test_df``.

    Columns with at most ``max_missing_rate`` of their values missing get a not-null rule, and the
    ``numeric_columns`` get a range rule that excludes ``tail_fraction`` at each end. ``holds`` is true
    if at most ``max_failure_rate`` of the test rows violate the rule.
    """
    quantile_tasks = [
        partial(exact_quantiles, history_df, name, [tail_fraction, 1 - tail_fraction])
        for name in numeric_columns
    ]
    bounds = zip(
        numeric_columns,
        run_concurrently(history_df.sparkSession, quantile_tasks),
        strict=True,
    )
    range_rules = [
        InRange(name, quantiles[0].value, quantiles[1].value)
        for name, quantiles in bounds
        if quantiles
    ]
    rules = [*range_rules, *map(NotNull, history_df.columns)]

    def get_rule_value(values: list) -> Column:
        return get(lit(values), col("rule_no"))

    def is_within_rate(
        failed_column: str, total_column: str, max_rate: Fraction
    ) -> Column:
        return (
            col(failed_column) * max_rate.denominator
            <= col(total_column) * max_rate.numerator
        )

    def count_failures(df: DataFrame, prefix: str) -> DataFrame:
        results = validate(df, rules).select("rule_no", "failed_count", "total_count")
        return results.toDF("rule_no", f"{prefix}_failed", f"{prefix}_count")

    is_range = col("rule_no") < len(range_rules)
    return (
        count_failures(history_df, "history")
        .join(count_failures(test_df, "test"), "rule_no")
        .filter(
            (col("history_count") > 0)
            & (
                is_range
                | is_within_rate("history_failed", "history_count", max_missing_rate)
            )
        )
        .select(
            get_rule_value([rule.column for rule in rules]).alias("column_name"),
            when(is_range, "range").otherwise("not_null").alias("rule_type"),
            get_rule_value([rule.low for rule in range_rules]).alias("min_val"),
            get_rule_value([rule.high for rule in range_rules]).alias("max_val"),
            "history_failed",
            "test_failed",
            "test_count",
            is_within_rate("test_failed", "test_count", max_failure_rate).alias(
                "holds"
            ),
        )
    )


def to_rule_table(suggestions: DataFrame, dataset: str) -> DataFrame:
    """Convert suggestions to the rule table schema, with WARNING severity and deterministic ids."""
    rules_df = suggestions.select(
        shiftrightunsigned(xxhash64(lit(dataset), "rule_type", "column_name"), 1).alias(
            "rule_id"
        ),
        lit(dataset).alias("dataset"),
        concat_ws("_", lit("suggested"), "rule_type", "column_name").alias("rule_name"),
        "column_name",
        "rule_type",
        struct("min_val", "max_val").alias("params"),
        lit(WARNING).alias("severity"),
    )
    return rules_df.to(to_struct_type(RULE_TABLE_SCHEMA))
