"""Data quality checks for the source feeds and the warehouse table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from quayside.plans.verify import validate_dataset, validate_suites
from quayside.quality.history import QualityHistory
from quayside.quality.rules import (
    WARNING,
    HasParent,
    InRange,
    Matches,
    NotNull,
    Rule,
    Satisfies,
    Unique,
)
from quayside.quality.stored_rules import run_stored_rules
from quayside.quality.validation import validate, validate_sample
from quayside.queries.common import landed_transactions, create_scratch_run
from quayside.retail.model import AMOUNT_RANGE_RULE, QUALITY_GATE_RULES, current_sales
from quayside.retail.tables import read_table
from quayside.sinks.parquet import write_parquet

_FEED_TABLES = ("landed_transactions", "landed_customers", "landed_products")

BUSINESS_RULES = (
    Satisfies("updated_after_sale", "updated_at >= transaction_date"),
    Satisfies("revenue_within_limit", "transaction_amount * quantity <= 1000000"),
    Satisfies(
        "negative_only_if_refunded",
        "transaction_amount >= 0 OR status = 'refunded'",
        severity=WARNING,
    ),
)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Check every column of the three feeds for nulls."""
    tables = _load_datasets(spark, folder)
    return _run_rule_suites(
        tables,
        {
            name: [NotNull(column) for column in tables[name].columns]
            for name in _FEED_TABLES
        },
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Check that IDs and emails are unique across all landing dates."""
    suites = {
        "landed_transactions": [Unique("transaction_id")],
        "warehouse_transactions": [Unique("transaction_id")],
        "landed_customers": [Unique("email")],
        "landed_products": [Unique("product_id")],
    }
    return _run_rule_suites(_load_datasets(spark, folder), suites)


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Check that amounts, quantities and list prices are within their allowed ranges."""
    suites = {
        "landed_transactions": [AMOUNT_RANGE_RULE, InRange("quantity", 1, 1000)],
        "landed_products": [InRange("list_price", 0, 9999)],
    }
    return _run_rule_suites(_load_datasets(spark, folder), suites)


def check_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Check that emails, statuses and transaction IDs match their expected patterns."""
    suites = {
        "landed_customers": [Matches("email", r"^[\w\.-]+@[\w\.-]+\.\w+$")],
        "landed_transactions": [
            Matches("status", "completed|pending|cancelled|refunded"),
            Matches("transaction_id", "[0-9]{10,}$"),
        ],
    }
    return _run_rule_suites(_load_datasets(spark, folder), suites)


def check_referential(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity from sales to customers and products, and from the warehouse to the feed."""
    tables = _load_datasets(spark, folder)
    suites = {
        "landed_transactions": [
            HasParent("customer_id", tables["landed_customers"]),
            HasParent("product_id", tables["landed_products"]),
        ],
        "warehouse_transactions": [
            HasParent("transaction_id", tables["landed_transactions"])
        ],
    }
    return _run_rule_suites(tables, suites)


def rule_custom(
    spark: SparkSession, folder: str, rules: Sequence[Satisfies] = BUSINESS_RULES
) -> DataFrame:
    """Validate landed transactions against cross-column business rules."""
    return validate(landed_transactions(spark, folder), rules).drop(
        "rule_no", "details"
    )


def rule_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stored rules and return their outcomes. The saved report also includes skip reasons."""
    results = run_stored_rules(
        read_table(spark, folder, "validation_rules"), _load_datasets(spark, folder)
    )
    report = write_parquet(results, create_scratch_run(spark).path("reports", "rules"))
    return report.select(
        "rule_id",
        "dataset",
        "severity",
        "outcome",
        "failed_count",
        "total_count",
        "pass_rate",
    )


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stored rules' results per dataset and flag loads that must halt."""
    rules = read_table(spark, folder, "validation_rules")
    return validate_suites(
        create_scratch_run(spark), rules, _load_datasets(spark, folder)
    ).drop("timestamp", "results")


def validate_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current sales, run the quality gate, and return each rule's result with the suite summary."""
    run = create_scratch_run(spark)
    sales_df = write_parquet(
        current_sales(landed_transactions(spark, folder)),
        run.path("curated", "transactions"),
    )
    summary = validate_dataset(run, "transactions", sales_df, QUALITY_GATE_RULES)
    summary_columns = (
        "critical_errors",
        col("pass_rate").alias("suite_pass_rate"),
        "halt",
    )
    return summary.select(inline("results"), *summary_columns).drop(
        "rule_no", "details"
    )


def quality_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Record pass rates per landing date in the quality history, flagging those below the accuracy target."""
    product_fk_rule = HasParent(
        "product_id", read_table(spark, folder, "landed_products")
    )
    rules = [
        NotNull("customer_id"),
        Unique("transaction_id"),
        AMOUNT_RANGE_RULE,
        product_fk_rule,
    ]
    history = QualityHistory(
        spark, create_scratch_run(spark).path("reports", "quality_history")
    )
    history.record(landed_transactions(spark, folder), rules)
    return history.read().select(
        "landed_on",
        "rule_name",
        "failed_count",
        "total_count",
        "pass_rate",
        "below_target",
    )


def sampled_validation(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate rule failure rates from a reproducible random sample of landed transactions."""
    rules = [NotNull("customer_id"), NotNull("status"), AMOUNT_RANGE_RULE]
    return validate_sample(landed_transactions(spark, folder), rules, fraction, seed)


def _load_datasets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, folder, name)
        for name in (*_FEED_TABLES, "warehouse_transactions")
    }


def _run_rule_suites(
    tables: Mapping[str, DataFrame], suites: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    results = [
        validate(tables[name], rules).select(lit(name).alias("dataset"), "*")
        for name, rules in suites.items()
    ]
    return reduce(DataFrame.unionByName, results).drop("rule_no")
