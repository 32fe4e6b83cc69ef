"""Rule suites defined in a table rather than in code.

Manually maintained rules go stale. A rule that cannot run is reported as skipped, with the reason,
and never blocks the others.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.patterns import (
    anchor_at_start,
    compile_non_recursive,
    to_java_pattern,
    may_recurse,
)
from quayside.quality.rules import (
    ERROR,
    Bound,
    HasParent,
    InRange,
    Matches,
    NotNull,
    Rule,
    Unique,
)
from quayside.quality.validation import validate
from quayside.session import create_literal_df
from quayside.storage.scratch import materialize

log = logging.getLogger(__name__)

RULE_TABLE_SCHEMA = (
    "rule_id bigint, dataset string, rule_name string, column_name string, rule_type string,"
    " params struct<min_val: double, max_val: double, regex_pattern: string, ref_dataset: string, ref_column: string>,"
    " severity string"
)

_COMPARABLE_TYPE_FAMILIES = (
    NumericType,
    StringType,
    (DateType, TimestampType, TimestampNTZType),
)


class InvalidRuleError(ValueError):
    """Raised when a stored rule cannot be applied to the datasets."""


def run_stored_rules(
    rule_table: DataFrame, datasets: Mapping[str, DataFrame], chunk_size: int = 400
) -> DataFrame:
    """Evaluate the stored rules and return one result per rule, with an ``outcome`` of PASS, FAIL or SKIPPED.

    For a skipped rule, ``details`` gives the reason and the counts are null. To support any number of rules,
    they are read and evaluated ``chunk_size`` at a time. Within a chunk, rules on the same dataset share a scan.
    """
    spark = rule_table.sparkSession
    chunks = batched(
        rule_table.sortWithinPartitions("dataset", "column_name").toLocalIterator(),
        chunk_size,
    )
    first_results = _run_chunk(spark, next(chunks, ()), datasets)
    remaining_results = (
        materialize(_run_chunk(spark, chunk, datasets), "rule-results")
        for chunk in chunks
    )
    return reduce(DataFrame.unionByName, remaining_results, first_results)


def _run_chunk(
    spark: SparkSession, rows: Sequence[Row], datasets: Mapping[str, DataFrame]
) -> DataFrame:
    suites, skipped_rows = defaultdict(dict), []
    for row in rows:
        severity = ERROR if row.severity is None else row.severity
        try:
            rule = parse_rule(row, datasets, severity)
        except InvalidRuleError as error:
            log.warning("rule %s is skipped: %s", row.rule_id, error)
            skipped_rows.append(
                (row.rule_id, row.dataset, row.rule_name, severity, str(error))
            )
        else:
            suites[row.dataset][row.rule_id] = rule
    schema = "rule_id bigint, dataset string, rule_name string, severity string, details string"
    metric_types = {
        "passed": "boolean",
        "failed_count": "bigint",
        "total_count": "bigint",
        "pass_rate": "double",
    }
    skipped_results = create_literal_df(spark, skipped_rows, schema)
    skipped_results = skipped_results.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in metric_types.items()}
    )
    suite_results = [
        validate(datasets[name], list(rules.values()))
        .withColumns(
            {"dataset": lit(name), "rule_id": lit(list(rules))[col("rule_no")]}
        )
        .drop("rule_no")
        for name, rules in suites.items()
    ]
    outcome = (
        when(col("passed"), "PASS").when(~col("passed"), "FAIL").otherwise("SKIPPED")
    )
    return reduce(DataFrame.unionByName, suite_results, skipped_results).withColumn(
        "outcome", outcome
    )


def parse_rule(
    row: Row, datasets: Mapping[str, DataFrame], severity: str = ERROR
) -> Rule:
    """Parse a row of the rule table into a :class:`Rule`. Names are case-sensitive."""
    column = row.column_name
    common_kwargs = {"label": row.rule_name, "severity": severity}
    params = row.params.asDict() if row.params else {}
    data_type = _get_column_type(datasets, row.dataset, column)
    match row.rule_type:
        case "not_null":
            return NotNull(column, **common_kwargs)
        case "unique":
            return Unique(column, **common_kwargs)
        case "range":
            if not isinstance(data_type, NumericType):
                raise InvalidRuleError(f"column '{column}' is not numeric")
            return InRange(
                column,
                _parse_bound(params.get("min_val")),
                _parse_bound(params.get("max_val")),
                **common_kwargs,
            )
        case "regex":
            return Matches(
                column,
                _validate_pattern(datasets[row.dataset], params.get("regex_pattern")),
                **common_kwargs,
            )
        case "referential":
            parent = params.get("ref_dataset")
            parent_column = params.get("ref_column")
            if not _are_comparable(
                data_type, _get_column_type(datasets, parent, parent_column)
            ):
                raise InvalidRuleError(
                    f"column '{column}' cannot be compared with {parent}.{parent_column}"
                )
            return HasParent(column, datasets[parent], parent_column, **common_kwargs)
    raise InvalidRuleError(f"unknown rule type '{row.rule_type}'")


def _get_column_type(
    datasets: Mapping[str, DataFrame], dataset: str | None, column: str | None
) -> DataType:
    if dataset not in datasets:
        raise InvalidRuleError(f"unknown dataset '{dataset}'")
    if column not in datasets[dataset].columns:
        raise InvalidRuleError(f"{dataset} has no column '{column}'")
    return datasets[dataset].schema[column].dataType


def _are_comparable(left: DataType, right: DataType) -> bool:
    return left == right or any(
        isinstance(left, family) and isinstance(right, family)
        for family in _COMPARABLE_TYPE_FAMILIES
    )


def _parse_bound(value: float | None) -> Bound:
    """Parse a range bound, converting whole numbers to integers so that 64-bit columns are compared exactly."""
    if value is None or math.isnan(value):
        return None
    return int(value) if value.is_integer() and abs(value) < 2**63 else value


def _validate_pattern(df: DataFrame, pattern: str | None) -> str:
    if pattern is None:
        raise InvalidRuleError("the pattern is missing")
    compile_pattern = getattr(df.sparkSession._jvm, "java.util.regex.Pattern").compile
    try:
        compile_pattern(to_java_pattern(pattern))
        compile_pattern(anchor_at_start(pattern))
        if may_recurse(pattern):
            compile_non_recursive(pattern)
    except (IllegalArgumentException, regex.error):
        raise InvalidRuleError(f"'{pattern}' is not a valid pattern") from None
    return pattern
