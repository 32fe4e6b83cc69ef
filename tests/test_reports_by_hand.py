"""Test reports on small synthetic datasets against hand-computed results, including exact boundary values."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.queries import (
    customers,
    dimensions,
    monitoring,
    reconciliation,
    revenue,
    streams,
)
from quayside.retail.tables import SCHEMAS
from quayside.session import to_struct_type
from tests.support import assert_rows


def day(day_number):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(day_number - 1)


def noon(day_number):
    return datetime(2024, 1, 1, 12) + timedelta(day_number - 1)


def make_sale(transaction_id, amount="10", sold=1, landed=2, version=1, **overrides):
    amount = amount and Decimal(amount)
    time_fields = {
        "transaction_date": sold and noon(sold),
        "updated_at": version and noon(version),
        "landed_on": day(landed),
    }
    row = {
        "transaction_id": transaction_id,
        "customer_id": 1,
        "product_id": 1,
        "transaction_amount": amount,
        "quantity": 1,
    }
    return row | time_fields | overrides


def product(product_id, landed=1, **overrides):
    return {
        "product_id": product_id,
        "product_name": "Lamp",
        "category": "Home",
        "landed_on": day(landed),
    } | overrides


def customer(customer_id, landed=1, **overrides):
    return {
        "customer_id": customer_id,
        "region": "North",
        "landed_on": day(landed),
    } | overrides


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on tables given as lists of dicts. By default there is one customer and one product."""

    def run_query(query, **tables):
        tables = {
            "landed_customers": [customer(1)],
            "landed_products": [product(1)],
        } | tables
        for name, rows in tables.items():
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(to_struct_type(SCHEMAS[name]))
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_cube_distinguishes_null_region_from_all_regions_subtotal(report):
    sales = [
        make_sale(1, "10"),
        make_sale(2, "5", quantity=2),
        make_sale(3, None, customer_id=None),
    ]
    measures_by_region = {"North": (20, 2, 1), None: (None, 1, 0)}
    levels = {
        0: (day(1), "Home"),
        1: (day(1), None),
        4: (None, "Home"),
        5: (None, None),
    }
    expected = [
        (level + 2, month, None, category, 20, 3, 1)
        for level, (month, category) in levels.items()
    ]
    for region, measures in measures_by_region.items():
        expected += [
            (level, month, region, category, *measures)
            for level, (month, category) in levels.items()
        ]
    assert_rows(report(revenue.revenue_cube, landed_transactions=sales), expected)


def test_rolling_window_spans_seven_days_across_month_boundary(report):
    sales = [
        make_sale(1, "10", sold=25),
        make_sale(2, "4", sold=32),
        make_sale(3, "99", sold=None),
    ]
    series = {
        row.date: row[2:]
        for row in report(revenue.revenue_trend, landed_transactions=sales).collect()
    }
    assert sorted(series) == [day(day_number) for day_number in range(1, 61)]
    expected = {
        24: (0, 0, 0, 0),
        25: (10, 10, 10, 10),
        31: (0, 10, 10, 0),
        32: (4, 4, 4, -6),
        39: (0, 0, 4, -4),
    }
    assert {day_number: series[day(day_number)] for day_number in expected} == expected


def test_sale_date_change_restates_both_dates_and_stale_version_is_ignored(report):
    sales = [
        make_sale(1, "10"),
        make_sale(1, "7", sold=2, landed=3, version=3),
        make_sale(1, "99", landed=4, version=2),
    ]
    assert_rows(
        report(revenue.revenue_restatements, landed_transactions=sales),
        [
            (day(2), day(1), 1, 10, 1, 10),
            (day(3), day(1), 0, 0, -1, -10),
            (day(3), day(2), 1, 7, 1, 7),
        ],
    )


def test_amount_on_bin_edge_falls_into_lower_bin(report):
    sales = [
        make_sale(1, str(amount), landed=landing_day)
        for amount in range(1, 11)
        for landing_day in (0, 1)
    ]
    sales += [make_sale(1, "1"), make_sale(1, "0.5"), make_sale(1, None)]
    single_bin_psi = 0.9 * math.log(10) + 9 * (0.0001 - 0.1) * math.log(0.001)
    drift_df = report(monitoring.amount_drift, landed_transactions=sales)
    assert_rows(drift_df, [(day(1), 10, 0.0, False), (day(2), 2, single_bin_psi, True)])


def test_daily_volume_exactly_at_thresholds_is_not_flagged(report):
    counts = [4] * 14 + [7, 8, 2, 0, 1]
    sales = [
        make_sale(1, landed=day_number)
        for day_number, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    results = sorted(
        report(monitoring.landing_volume_monitor, landed_transactions=sales).collect()
    )
    assert [row.verdict for row in results] == ["unknown"] * 14 + [
        "ok",
        "spike",
        "ok",
        "missing",
        "drop",
    ]
    assert [row.baseline for row in results] == [None] * 14 + [4.0] * 5


def test_column_profile_counts_code_points_and_treats_only_spaces_as_padding(report):
    notes = [" a", " a", "\ta", "\N{GRINNING FACE}" * 3, None]
    sales = [make_sale(-index, note=note) for index, note in enumerate(notes)]
    profile = {
        row[0]: row[1:]
        for row in report(
            monitoring.column_profile, landed_transactions=sales
        ).collect()
    }
    assert profile["note"] == (5, 1, 3, 2, None, None, None, None, 3, 2)
    assert profile["transaction_id"] == (5, 0, 5, 1, -4, 0, None, None, None, None)
    assert profile["status"] == (5, 5, 0, 0, None, None, None, None, None, 0)
    assert profile["landed_on"][6:8] == (datetime(2024, 1, 2), datetime(2024, 1, 2))


def test_row_diff_reports_first_discrepancy_per_id(report):
    source_rows = [
        make_sale(1),
        make_sale(3),
        make_sale(4),
        make_sale(5, None),
        make_sale(None),
    ]
    target_rows = [
        make_sale(2),
        make_sale(2),
        make_sale(3),
        make_sale(3, "1"),
        make_sale(4, "10.01", customer_id=None),
        make_sale(5, None),
    ]
    assert_rows(
        report(
            reconciliation.reconcile_row_diff,
            landed_transactions=source_rows,
            warehouse_transactions=target_rows,
        ),
        [
            (1, "missing_in_target", 0, None),
            (2, "missing_in_source", 2, None),
            (3, "repeated_in_target", 2, None),
            (4, "changed", 1, "customer_id,transaction_amount"),
        ],
    )


def test_snapshot_diff_reports_gap_as_removed_then_added_and_treats_nan_as_null(report):
    snapshots = [
        product(1),
        product(1, 3),
        product(2, list_price=math.nan),
        product(2, 2),
        product(2, 3, category=""),
    ]
    assert_rows(
        report(dimensions.product_snapshot_diff, landed_products=snapshots).drop(
            "product_name", "list_price"
        ),
        [
            (day(1), 1, "added", "Home", None),
            (day(2), 1, "removed", None, None),
            (day(3), 1, "added", "Home", None),
            (day(1), 2, "added", "Home", None),
            (day(3), 2, "changed", "", "category"),
        ],
    )


def test_change_feed_excludes_unchanged_and_stale_versions(report):
    unchanged = make_sale(1, landed=3, version=2, status="paid")
    stale = make_sale(1, "1", landed=4)
    tied = make_sale(1, "5", 1, 5, 2)
    feed_df = report(
        dimensions.transaction_change_feed,
        landed_transactions=[make_sale(1), unchanged, stale, tied, make_sale(None)],
    )
    changes_df = feed_df.select(
        "landed_on", "change_no", "action", "transaction_amount"
    )
    assert_rows(changes_df, [(day(2), 1, "insert", 10), (day(5), 2, "update", 5)])


def test_load_at_exactly_48_hours_is_late(report):
    deadline = datetime(2024, 1, 4)
    source_rows = [
        make_sale(1),
        make_sale(2),
        make_sale(2, landed=9),
        make_sale(3),
        make_sale(4, version=None),
    ]
    target_rows = [
        make_sale(1, loaded_at=deadline - timedelta(microseconds=1)),
        *(make_sale(n, loaded_at=deadline) for n in (2, 9)),
    ]
    outcomes_df = report(
        streams.stream_load_confirmation,
        landed_transactions=source_rows,
        warehouse_transactions=target_rows,
    )
    assert_rows(
        outcomes_df.select("transaction_id", "outcome"),
        [(1, "on_time"), (2, "late"), (3, "not_loaded")],
    )


def test_duplicate_is_attributed_to_later_load(report):
    target_rows = [
        make_sale(1, loaded_at=noon(2)),
        *(
            row | {"loaded_at": noon(3)}
            for row in (make_sale(1), make_sale(1, "9"), make_sale(7))
        ),
    ]
    audit_df = report(
        reconciliation.warehouse_load_audit,
        landed_transactions=[make_sale(1)],
        warehouse_transactions=target_rows,
    )
    assert_rows(audit_df, [(day(2), 1, 0, 1, 0, 0), (day(3), 3, 1, 0, 1, 1)])


def test_sale_exactly_at_price_deviation_thresholds_is_not_flagged(report):
    sales = [
        make_sale(key, amount)
        for key, amount in enumerate(("0.69", "0.70", "70.00", "70.01"))
    ]
    products = [product(1, list_price=7.0), product(1, 2, list_price=7000.0)]
    outliers_df = report(
        reconciliation.list_price_deviations,
        landed_transactions=sales,
        landed_products=products,
    )
    assert_rows(outliers_df.select("transaction_id"), [(0,), (3,)])


def test_golden_record_uses_latest_non_null_value_per_attribute(report):
    accounts = [
        customer(1, customer_name="Ada", email="ADA@shop.test", phone="5550100"),
        customer(2, landed=2, customer_name="Ada L", email="ada@shop.test"),
        customer(3, customer_name="Bo"),
    ]
    golden_df = report(
        customers.golden_customer_records, landed_customers=accounts
    ).drop("region")
    assert_rows(
        golden_df,
        [(1, 2, "Ada L", "ada@shop.test", "5550100"), (3, 1, "Bo", None, None)],
    )
