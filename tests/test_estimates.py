"""Tests that sketches stay within their error bounds and models match brute-force results or held-out labels."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from quayside.models.anomalies import AnomalyModel
from quayside.models.outliers import sigma_clipped_ranges
from quayside.models.text_labels import TextLabelModel
from quayside.operators.sizing import find_hot_keys
from quayside.queries import learning, monitoring, revenue
from quayside.queries.statements import with_shared_views
from quayside.retail.model import build_current_facts, build_dimensions
from quayside.retail.tables import Feeds
from quayside.storage.scratch import materialize
from tests.brute_force import sigma_clip_stats
from tests.support import assert_rows, run_sql


def run_sql_with_shared_views(sql, folder):
    return run_sql(with_shared_views(sql), folder)


def test_distinct_customers_are_estimated_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    exact_counts = run_sql_with_shared_views(
        """SELECT region, period, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest([strftime(transaction_date, '%Y-%m'), 'all']) AS period FROM facts)
           WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL""",
        folder,
    )
    estimates = {
        row[:2]: row for row in revenue.approx_unique_customers(spark, folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for region, period, row_count, customer_count in exact_counts:
        assert estimates[region, period].fact_rows == row_count
        assert estimates[region, period].approx_customers == pytest.approx(
            customer_count, rel=0.05, abs=2
        )


def test_approx_percentiles_are_input_values_within_rank_error(spark, folder):
    sql = "SELECT category, list_sort(list(total_revenue)) FROM facts WHERE total_revenue IS NOT NULL GROUP BY 1"
    values = dict(run_sql_with_shared_views(sql, folder))
    actual = revenue.approx_order_value_quantiles(spark, folder).collect()
    assert_rows(
        [row[:3] for row in actual],
        [(name, p, len(values[name])) for name in values for p in (50, 90, 99)],
    )
    for category, percentile, count, value in actual:
        lower = math.floor((percentile / 100 - 0.001) * count)
        upper = math.ceil((percentile / 100 + 0.001) * count)
        assert value in values[category][max(lower, 1) - 1 : upper]


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id < 100000 THEN NULL WHEN id < 103000 THEN -1 WHEN id < 104400 THEN -2 ELSE id END AS key"
    (hot_key,) = find_hot_keys(
        spark.range(300_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert (hot_key.key_value, hot_key.total_rows) == (-1, 300_000)
    assert hot_key.estimated_rows == pytest.approx(3000, abs=150)


def test_hot_customer_and_product_keys_are_reported(spark, folder):
    hot_keys = {
        row[:2]: row for row in monitoring.approx_hot_keys(spark, folder).collect()
    }
    ((total,),) = run_sql("SELECT count(*) FROM landed_transactions", folder)
    count_sql = "SELECT name, id, count(*) FROM landed_transactions UNPIVOT (id FOR name IN (customer_id, product_id))"
    exact_counts = {
        row[:2]: row[2] for row in run_sql(f"{count_sql} GROUP BY ALL", folder)
    }
    assert {
        key for key, row_count in exact_counts.items() if row_count >= total / 100
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert (
            exact_counts[key] >= total / 200
            and abs(row.estimated_rows - exact_counts[key]) <= total / 400
        )


def test_sigma_clipped_ranges_match_exact_arithmetic(spark, folder):
    sql = "SELECT category, list(transaction_amount) FROM facts WHERE transaction_amount IS NOT NULL GROUP BY ALL"
    expected = [
        (category, *sigma_clip_stats(amounts))
        for category, amounts in run_sql_with_shared_views(sql, folder)
    ]
    assert_rows(learning.clipped_range_bounds(spark, folder), expected)


def test_sigma_clipping_keeps_boundary_values_and_stops_after_ten_iterations(table):
    groups = {
        "on the limit": [Decimal("0.10")] * 9 + [Decimal("0.70")],
        "endless": [Decimal(0)] * 20 + [Decimal(10) ** power for power in range(16)],
        None: [Decimal("9999999999999999.99")] * 300,
    }
    df = table(
        "name string, amount decimal(18,2)",
        *[(name, value) for name in groups for value in groups[name]],
    )
    assert_rows(
        sigma_clipped_ranges(df, "amount", "name"),
        [(name, *sigma_clip_stats(values)) for name, values in groups.items()],
    )


def test_volume_model_matches_least_squares_fit(spark, folder):
    daily = run_sql_with_shared_views(
        "SELECT region, transaction_date::DATE, count(*) FROM facts GROUP BY ALL",
        folder,
    )
    counts = {row[:2]: row[2] for row in daily}
    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(122)]
    design_matrix = np.array(
        [[offset, *np.eye(7)[day.weekday()]] for offset, day in enumerate(days)]
    )
    results = {
        row[:2]: row[2:] for row in learning.daily_volume_model(spark, folder).collect()
    }
    regions = {region for region, _ in counts}
    assert len(results) == 31 * len(regions)
    for region in regions:
        actual = np.array([counts.get((region, day), 0) for day in days])
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:91], actual[:91])[0]
        rmse = np.sqrt(np.mean((actual - fitted)[:91] ** 2))
        for day, count, expected in list(zip(days, actual, fitted, strict=True))[91:]:
            assert results[region, day][:3] == pytest.approx(
                (count, expected, rmse), abs=5.1e-7, rel=0
            )
            assert results[region, day][3] == (
                abs(count - round(expected, 6)) > 3 * round(rmse, 6)
            )


def test_category_imputation_meets_holdout_accuracy_threshold(spark, data_dir):
    predictions = learning.impute_product_category(spark, f"{data_dir}/sf0.1").collect()
    held_out = [row for row in predictions if row.split == "test"]
    assert all(row.predicted_label for row in predictions) and len(held_out) < len(
        predictions
    )
    assert sum(row.label == row.predicted_label for row in held_out) >= 0.8 * len(
        held_out
    )


def test_unseen_text_gets_most_frequent_label_or_null_without_training_data(
    spark, table, tmp_path
):
    model = TextLabelModel(spark, str(tmp_path))
    schema = "name string, label string"
    texts = table("name string", (" RED Kite",), ("mystery",), (None,))
    model.train(
        table(schema, ("red lamp", "home"), (None, "home"), ("kite", "toys")),
        "name",
        "label",
    )
    assert_rows(
        model.predict(texts, "name"),
        [(" RED Kite", "toys"), ("mystery", "home"), (None, "home")],
    )
    model.train(table(schema), "name", "label")
    assert_rows(model.predict(texts, "name").select("predicted_label"), [(None,)] * 3)


def test_token_shared_by_many_labels_still_affects_prediction(spark, table, tmp_path):
    examples = [("lamp", f"light-{index}") for index in range(250)] + [
        ("kite", "toys")
    ] * 2
    model = TextLabelModel(spark, str(tmp_path))
    model.train(table("name string, label string", *examples), "name", "label")
    assert (
        model.predict(table("name string", ("lamp",)), "name").first().predicted_label
        == "light-0"
    )


def test_new_customers_are_scored_against_regional_spend_and_hour_baselines(
    spark, table, tmp_path
):
    def make_sale(customer_id, region, revenue, hour):
        sold_at = datetime(2024, 1, 1, hour)
        return (
            customer_id,
            region,
            None,
            None,
            None,
            None,
            revenue,
            sold_at,
            sold_at,
            sold_at.date(),
        )

    schema = (
        "customer_id long, region string, product_id long, category string, transaction_amount double, quantity int,"
        " total_revenue double, transaction_date timestamp_ntz, updated_at timestamp_ntz, landed_on date"
    )
    baseline = [make_sale(n, "Village", 5.0, 20) for n in range(10)] + [
        make_sale(n, "Port", 90_000.0, 3) for n in range(10, 20)
    ]
    model = AnomalyModel(spark, str(tmp_path))
    model.train(table(schema, *baseline))
    new_sales = table(
        schema,
        make_sale(21, "Port", 90_000.0, 3),
        make_sale(22, "Village", 90_000.0, 20),
        make_sale(23, "Village", 5.0, 3),
    )
    anomalies = model.score(new_sales).filter("is_anomaly")
    assert_rows(
        anomalies.select("customer_id", "main_signal"), [(22, "spend"), (23, "hour")]
    )


def test_injected_anomalies_are_detected_with_low_false_positive_rate(
    spark, data_dir, tmp_path
):
    feeds = Feeds.in_folder(spark, f"{data_dir}/sf0.01")
    sales = materialize(
        build_current_facts(feeds.transactions, build_dimensions(feeds)), "sales"
    )
    model = AnomalyModel(spark, str(tmp_path))
    model.train(sales.filter("landed_on < DATE '2024-02-01'"))
    held_out = sales.filter(
        "month(landed_on) = 2 AND transaction_amount > 0 AND quantity > 0"
    ).dropna()
    errors = {
        "none": {},
        "amount": {"transaction_amount": col("transaction_amount") * 100},
        "quantity": {"quantity": col("quantity") + 500},
        "timing": {"transaction_date": expr("transaction_date - INTERVAL 1 YEAR")},
    }
    injected_dfs = [
        held_out.withColumns(overrides | {"error": lit(name)})
        for name, overrides in errors.items()
    ]
    scored = model.score(reduce(DataFrame.unionByName, injected_dfs))
    is_flagged = col("is_anomaly") & (
        (col("error") == "none") | (col("error") == col("main_signal"))
    )
    rates = dict(scored.groupBy("error").agg(avg(is_flagged.cast("int"))).collect())
    assert rates.pop("none") < 0.02 and min(rates.values()) > 0.95


def test_every_current_sale_gets_an_anomaly_score(spark, folder):
    scores = learning.transaction_anomaly_scores(spark, folder).filter(
        "anomaly_score >= 0"
    )
    assert_rows(
        scores.select("transaction_id"),
        run_sql_with_shared_views("SELECT transaction_id FROM facts", folder),
    )
