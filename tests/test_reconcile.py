"""Tests for source-to-target reconciliation."""

from decimal import Decimal

from pyspark.sql.functions import col

from quayside.reconcile.totals import compare_checksums, compare_totals
from tests.support import assert_rows


def test_identical_data_passes_and_missing_row_fails(table):
    df = table(
        "amount double, big bigint",
        (100.5, 2**63 - 1),
        (float("nan"), 2**63 - 1),
        (None, 0),
    )
    assert compare_totals(df, df, ["amount", "big"]).first().overall_status == "PASS"
    report = compare_totals(df, df.filter("big > 0"), ["amount"]).first()
    assert report.overall_status == "FAIL"
    assert report.checks == [
        ("record_count", 3, 2, 1, None, False),
        ("aggregate_sum_amount", 100.5, 100.5, 0, 0, True),
    ]


def test_sums_match_only_strictly_within_relative_tolerance(table):
    cases = {
        ("1000", "1001"): (0.1, False),
        ("1000000", "1000999.99"): (0.1, True),
        ("0", "0"): (0.0, True),
        ("0", "50"): (None, False),
        ("-100", "100"): (200.0, False),
        ("20000", "20000.01"): (0.0001, True),
        ("20000.01", "20000.02"): (0.0, True),
    }
    source_df, target_df = (
        table(
            "example int, amount decimal(18,2)",
            *[(n, Decimal(sums[side])) for n, sums in enumerate(cases)]
        )
        for side in (0, 1)
    )
    sum_check = col("checks")[1]
    result_df = compare_totals(source_df, target_df, ["amount"], by=["example"])
    assert_rows(
        result_df.select("example", sum_check["difference_pct"], sum_check["is_match"]),
        [(case_id, *expected) for case_id, expected in enumerate(cases.values())],
    )


def test_checksums_ignore_row_order_but_detect_duplicates_and_shifted_delimiters(table):
    def checksums_match(source_rows, target_rows):
        dfs = [
            table("a string, b string", *rows) for rows in (source_rows, target_rows)
        ]
        return compare_checksums(*dfs, ["a", "b"]).first().is_match

    assert checksums_match([("x", "y"), ("z", None)], [("z", None), ("x", "y")])
    assert not checksums_match([("x", "y")], [("x", "y")] * 3)
    assert not checksums_match([("x|", "y")], [("x", "|y")])
    assert not checksums_match([("x", "")], [("x", None)])
