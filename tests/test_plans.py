"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from quayside.operators.lookup import lookup
from quayside.operators.ordering import exact_quantiles, running_totals
from quayside.queries import cleansing, dimensions, revenue
from quayside.queries.statements import load_statement
from quayside.session import session_settings
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

# Make Spark plan queries on the small test tables as if they were large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


@pytest.mark.parametrize(
    "query",
    [
        revenue.daily_revenue,
        revenue.rolling_unique_customers,
        dimensions.point_in_time_fact,
    ],
)
def test_large_dimensions_use_skew_join_instead_of_broadcast(spark, folder, query):
    with session_settings(spark, LARGE_DATA_CONF):
        result = query(spark, folder)
        result.collect()
    joins = re.findall(r"\w+Join\S*", get_physical_plan(result))
    assert joins and set(joins) == {"SortMergeJoin(skew=true)"}


def test_hot_and_null_keys_are_salted_across_partitions(spark):
    facts = spark.range(9000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN -1 WHEN id >= 6000 THEN id END AS key"
    )
    dimension = spark.range(-1, 8000).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS name"
    )
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        salted = (
            lookup(facts, dimension, "key", skewed_like=facts)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_rows(
        [row[:3] for row in salted],
        facts.join(dimension, "key", "left").select("id", "key", "name").collect(),
    )
    assert max(Counter(row.task for row in salted).values()) < len(salted) / 5


@pytest.mark.parametrize(
    ("query", "sql_name"),
    [
        (revenue.star_fact, "sales_facts"),
        (dimensions.point_in_time_fact, "attributes_at_time_of_sale"),
    ],
)
def test_results_match_reference_sql_with_large_dimensions(
    spark, folder, query, sql_name
):
    with session_settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(query(spark, folder), load_statement(sql_name), folder)


@pytest.mark.parametrize(
    "query", [revenue.star_fact, revenue.order_lines_daily_revenue]
)
def test_single_scan_detects_hot_keys_for_all_large_dimensions(
    spark, folder, query, monkeypatch
):
    scan_counts, df_class = [], type(spark.range(0))
    collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: scan_counts.append(get_physical_plan(df).count("FileScan"))
        or collect(df),
    )
    with session_settings(spark, LARGE_DATA_CONF):
        query(spark, folder)
    assert scan_counts == [1]


def test_deduplication_partially_aggregates_before_single_shuffle(spark, folder):
    post_shuffle, pre_shuffle = get_physical_plan(
        cleansing.dedup_latest(spark, folder)
    ).split("Exchange")
    assert "partial_max" in pre_shuffle and "Window" not in post_shuffle


def test_fact_query_prunes_free_text_and_contact_columns(spark, folder):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        columns_read = " ".join(
            re.findall(
                r"ReadSchema: \S+", get_physical_plan(revenue.star_fact(spark, folder))
            )
        )
    assert "quantity" in columns_read and not re.search(
        "note|status|email|list_price", columns_read
    )


def test_top_products_applies_window_group_limit_before_shuffle(spark, folder):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(revenue.top_products_by_region(spark, folder)),
    )


def test_running_totals_and_quantiles_are_correct_across_range_partitions(spark):
    df = spark.range(1000)
    with session_settings(spark, LARGE_DATA_CONF):
        totals = running_totals(df, [desc("id")], {"rank": lit(1), "total": col("id")})
        quantiles = exact_quantiles(
            df, "id", [Fraction(1, 200), Fraction(1, 3), Fraction(1)]
        )
    descending_ids = range(999, -1, -1)
    assert len(totals.inputFiles()) == 8
    expected = zip(
        descending_ids, range(1, 1001), accumulate(descending_ids), strict=True
    )
    assert_rows(totals.select("id", "rank", "total"), expected)
    assert quantiles == [(4, 5, 1000), (333, 334, 1000), (999, 1000, 1000)]
