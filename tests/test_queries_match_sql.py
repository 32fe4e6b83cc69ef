"""Test that each query with a reference SQL statement matches its rows, columns and types exactly."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.queries import (
    checks,
    cleansing,
    customers,
    dimensions,
    ingestion,
    learning,
    monitoring,
    reconciliation,
    revenue,
    streams,
)
from quayside.queries.statements import load_statement
from tests.support import assert_matches_sql, get_physical_plan

QUERY_SQL_CASES = [
    (ingestion.ingest_customers_api, "landed_api_customers"),
    (ingestion.ingest_manifest, "manifest_entries"),
    (ingestion.landing_range_scan, "transactions_in_range"),
    (ingestion.incremental_extract, "incrementally_extracted_rows"),
    (cleansing.cleanse_transactions, "cleansed_transactions"),
    (cleansing.dedup_latest, "latest_transactions"),
    (cleansing.dedup_latest_composite, "last_purchases"),
    (cleansing.cast_to_schema, "converted_uploads"),
    (cleansing.fill_defaults, "products_with_defaults"),
    (cleansing.filter_invalid_rows, "screened_transactions"),
    (cleansing.cleanse_text_feed, "clean_uploads"),
    (checks.check_not_null, "missing_values"),
    (checks.check_unique, "duplicate_values"),
    (checks.check_range, "values_out_of_range"),
    (checks.check_regex, "pattern_mismatches"),
    (checks.check_referential, "orphaned_keys"),
    (checks.rule_custom, "business_rule_results"),
    (checks.validate_fact_transactions, "gate_rule_results"),
    (checks.quality_by_landing_day, "daily_rule_results"),
    (monitoring.column_profile, "transaction_profile"),
    (monitoring.duplicate_key_report, "repeated_ids"),
    (monitoring.landing_volume_monitor, "daily_volume_verdicts"),
    (monitoring.late_arrival_curve, "arrival_lags"),
    (monitoring.amount_drift, "amount_stability"),
    (monitoring.api_schema_drift, "api_field_changes"),
    (monitoring.api_page_gaps, "unanswered_pages"),
    (reconciliation.reconcile_report, "total_comparisons"),
    (reconciliation.reconcile_by_day, "daily_comparisons"),
    (reconciliation.reconcile_checksum, "daily_checksums"),
    (reconciliation.reconcile_row_diff, "row_differences"),
    (reconciliation.warehouse_load_audit, "load_verdicts"),
    (reconciliation.reconcile_stage_totals, "stage_totals"),
    (reconciliation.approx_referential_screen, "unmatched_ids"),
    (reconciliation.join_fanout_audit, "join_fanout"),
    (reconciliation.list_price_deviations, "sales_far_from_list_price"),
    (dimensions.dimension_lookup, "transactions_with_newest_customers"),
    (dimensions.late_dimension_release, "sales_awaiting_dimensions"),
    (dimensions.point_in_time_fact, "attributes_at_time_of_sale"),
    (dimensions.build_customer_dimension, "keyed_customers"),
    (dimensions.customer_history, "customer_versions"),
    (dimensions.product_snapshot_diff, "product_changes"),
    (dimensions.transaction_change_feed, "transaction_changes"),
    (customers.standardize_customers, "standardized_customers"),
    (customers.customer_duplicate_clusters, "contact_clusters"),
    (customers.golden_customer_records, "golden_records"),
    (customers.resolve_merged_customers, "surviving_accounts"),
    (revenue.star_fact, "sales_facts"),
    (revenue.daily_revenue, "daily_revenue"),
    (revenue.revenue_cube, "revenue_subtotals"),
    (revenue.revenue_trend, "revenue_series"),
    (revenue.top_products_by_region, "best_sellers"),
    (revenue.rolling_unique_customers, "active_customers"),
    (revenue.customer_revenue_ranking, "customers_by_revenue"),
    (revenue.revenue_restatements, "restated_revenue"),
    (revenue.order_lines_daily_revenue, "order_line_revenue"),
    (learning.suggest_validation_rules, "suggested_rules"),
    (streams.stream_file_landing, "landed_day_totals"),
    (streams.stream_cleanse, "distinct_records"),
    (streams.stream_fact_upsert, "sales_facts"),
    (streams.stream_daily_revenue, "daily_revenue"),
    (streams.stream_customer_upsert, "latest_api_customers"),
    (streams.stream_quality_windows, "quality_periods"),
    (streams.stream_load_confirmation, "load_outcomes"),
]


@pytest.fixture(scope="module")
def comparisons(spark, folder, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query, sql_name):
        result_df = query(spark, folder)
        assert_matches_sql(result_df, load_statement(sql_name), folder)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case["query"]: pool.submit(compare, **case) for case in selected_cases}


@pytest.mark.parametrize(
    ("query", "sql_name"),
    QUERY_SQL_CASES,
    ids=[query.__name__ for query, _ in QUERY_SQL_CASES],
)
def test_query_matches_reference_sql(comparisons, query, sql_name):
    comparisons[query].result()
