"""Tests for data quality rules, rule suites, summaries and the quality gate."""

import math
import re
from collections import Counter
from datetime import date

import pytest

from quayside.functions.patterns import may_recurse
from quayside.quality.history import QualityHistory
from quayside.quality.rules import WARNING, NotNull, Unique
from quayside.quality.stored_rules import RULE_TABLE_SCHEMA, run_stored_rules
from quayside.quality.suggestions import to_rule_table, suggest_rules
from quayside.queries import checks
from quayside.session import session_settings
from tests.support import assert_rows, run_sql

NAN = float("nan")


def test_invalid_stored_rules_are_skipped_with_reason(table):
    def make_rule(rule_id, column, rule_type, dataset="sales", **params):
        return rule_id, dataset, None, column, rule_type, params or None, None

    rules_df = table(
        RULE_TABLE_SCHEMA,
        make_rule(1, "id", "range", min_val=NAN, max_val=float(2**53)),
        make_rule(2, "ID", "not_null"),
        make_rule(3, "id", "not_null", dataset="other"),
        make_rule(4, "id", "Unique"),
        make_rule(5, "name", "range"),
        make_rule(6, "name", "regex"),
        make_rule(7, "name", "regex", regex_pattern="a)(b"),
        make_rule(8, "name", "referential", ref_dataset="sales", ref_column="id"),
        make_rule(9, "name", "referential"),
    )
    results_df = run_stored_rules(
        rules_df,
        {"sales": table("id bigint, name string", (2**53 + 1, "a"), (-5, "b"))},
    )
    assert_rows(
        results_df.select("rule_id", "outcome", "failed_count", "details"),
        [
            (1, "FAIL", 1, f"1 values outside [None, {2**53}] in 'id'"),
            (2, "SKIPPED", None, "sales has no column 'ID'"),
            (3, "SKIPPED", None, "unknown dataset 'other'"),
            (4, "SKIPPED", None, "unknown rule type 'Unique'"),
            (5, "SKIPPED", None, "column 'name' is not numeric"),
            (6, "SKIPPED", None, "the pattern is missing"),
            (7, "SKIPPED", None, "'a)(b' is not a valid pattern"),
            (8, "SKIPPED", None, "column 'name' cannot be compared with sales.id"),
            (9, "SKIPPED", None, "unknown dataset 'None'"),
        ],
    )


def test_rule_suite_and_quality_gate_match_reference_implementation(spark, folder):
    known_columns = set(
        run_sql(
            "SELECT table_name, column_name FROM information_schema.columns", folder
        )
    )

    def read_column(dataset, column):
        return [
            value if value == value else None
            for (value,) in run_sql(f"SELECT {column} FROM {dataset}", folder)
        ]

    def count_failures(values, rule_type, params):
        non_null = [value for value in values if value is not None]
        if rule_type == "range":
            low, high = params["min_val"], params["max_val"]
            return sum(
                (low is not None and value < low) or (high is not None and value > high)
                for value in non_null
            )
        if rule_type == "regex" and params["regex_pattern"]:
            return len(values) - sum(
                bool(re.match(params["regex_pattern"], value)) for value in non_null
            )
        if rule_type == "referential":
            parent_keys = set(read_column(params["ref_dataset"], params["ref_column"]))
            return len(values) - sum(value in parent_keys for value in non_null)
        return {
            "not_null": len(values) - len(non_null),
            "unique": len(values) - len(set(non_null)),
        }.get(rule_type)

    expected, counter = [], Counter()
    for rule_id, dataset, _, column, rule_type, params, severity in run_sql(
        "FROM validation_rules", folder
    ):
        failed_count = (
            count_failures(read_column(dataset, column), rule_type, params)
            if (dataset, column) in known_columns
            else None
        )
        outcome = (
            "SKIPPED" if failed_count is None else "FAIL" if failed_count else "PASS"
        )
        expected.append((rule_id, dataset, severity or "ERROR", outcome, failed_count))
        counter.update(
            {
                (dataset, outcome): 1,
                (dataset, "critical"): outcome == "FAIL" and severity != "WARNING",
            }
        )
    assert_rows(
        checks.rule_suite(spark, folder).drop("total_count", "pass_rate"), expected
    )
    dataset_counts = {
        name: [
            counter[name, metric] for metric in ("PASS", "FAIL", "SKIPPED", "critical")
        ]
        for name, _ in counter
    }
    summaries = [
        (name, *counts, counts[-1] > 0) for name, counts in dataset_counts.items()
    ]
    assert_rows(
        checks.quality_gate(spark, folder).drop("total_rules", "pass_rate"), summaries
    )


def test_revalidating_a_day_overwrites_only_its_results(spark, table, tmp_path):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    history = QualityHistory(spark, str(tmp_path))
    history.record(
        table("id int, landed_on date", (None, monday), (None, tuesday)),
        [NotNull("id")],
    )
    history.record(table("id int, landed_on date", (1, tuesday)), [Unique("id")])
    assert_rows(
        history.read().select("landed_on", "rule_name", "below_target"),
        [(monday, "not_null_id", True), (tuesday, "unique_id", False)],
    )


def test_suggested_rules_run_as_a_stored_suite(table):
    history_df = table("n int, rare string", (1, None), (5, "x"))
    holdout_df = table("n int, rare string", (9, None))
    rules_df = to_rule_table(suggest_rules(history_df, holdout_df, ["n"]), "later")
    assert_rows(
        run_stored_rules(rules_df, {"later": holdout_df}).select(
            "rule_name", "outcome"
        ),
        [("suggested_not_null_n", "PASS"), ("suggested_range_n", "FAIL")],
    )


def test_sampling_is_unbiased_with_duplicates_and_independent_of_file_splits(
    spark, folder
):
    results = sorted(checks.sampled_validation(spark, folder).collect())
    ((total, *true_rates),) = run_sql(
        """SELECT count(*), 1 - count(customer_id) / count(*), 1 - count(status) / count(*),
                  count_if(transaction_amount NOT BETWEEN 0 AND 1000000) / count(*) FROM landed_transactions""",
        folder,
    )
    for result, rate in zip(results, true_rates, strict=True):
        sample_size = result.sample_count
        assert result.total_count == total and abs(
            sample_size - total / 10
        ) <= 2 * math.sqrt(total)
        assert (
            abs(result.estimated_fail_rate - rate)
            <= 5 * math.sqrt(rate * (1 - rate) / sample_size) + 3 / sample_size
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert sorted(checks.sampled_validation(spark, folder).collect()) == results
    assert sorted(checks.sampled_validation(spark, folder, seed=1).collect()) != results


def test_regex_with_repeated_group_handles_long_text_without_aborting_suite(table):
    patterns = [r"(.|\n)*$", r"(?:a|\Q.\E|\n)+\z", r"(\p{Lower}|[\s&&[^ ]])*!", "a"]
    rules = [
        (n, "sales", None, "note", "regex", {"regex_pattern": regex}, None)
        for n, regex in enumerate(patterns)
    ]
    notes_df = table(
        "note string", ("a\n" * 200_000,), ("a\n" * 200_000 + "!",), ("",), (None,)
    )
    results_df = run_stored_rules(table(RULE_TABLE_SCHEMA, *rules), {"sales": notes_df})
    assert_rows(results_df.select("rule_id", "failed_count"), enumerate([1, 3, 3, 2]))


def test_may_recurse_flags_only_patterns_that_risk_jvm_stack_overflow():
    assert all(
        map(
            may_recurse,
            [
                "(a|b)*",
                "(a|b)+?",
                "(ab?){2,}",
                "(a|b){1,5000}",
                "((a|b){9}){9}",
                r"\R+",
                r"(\\)*",
            ],
        )
    )
    assert not any(
        map(
            may_recurse,
            [
                r"^[\w.-]+@\w+\.\w+$",
                "(a|b)?",
                "(a|b)*+",
                r"(\d+\.){3}",
                r"\)*",
                "web|app",
            ],
        )
    )


def test_chunked_suite_returns_one_row_per_rule(table):
    rules = [
        (n, "sales", None, "id", "range", {"max_val": float(n)}, None) for n in range(7)
    ]
    rules.append((7, "unknown", None, "id", "unique", None, None))
    results_df = run_stored_rules(
        table(RULE_TABLE_SCHEMA, *rules),
        {"sales": table("id int", (2,), (5,))},
        chunk_size=3,
    )
    assert_rows(
        results_df.select("rule_id", "failed_count"),
        enumerate([2, 2, 1, 1, 1, 0, 0, None]),
    )
