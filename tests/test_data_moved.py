"""Tests that fact table builds and updates limit the count and width of shuffled rows. All data is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    to_date,
    when,
)

from quayside.operators.star import Dimension
from quayside.plans.curate import curate_fact
from quayside.plans.refresh import get_daily_revenue_store, get_fact_store
from quayside.retail.model import SALES, build_dimensions, sales_facts
from quayside.retail.tables import Feeds
from quayside.session import session_settings
from quayside.storage.scratch import materialize
from tests.shop import make_feeds, sale
from tests.support import assert_rows

SALE_COUNT = 6000
# Both dimensions exceed the broadcast threshold, but a partition of each fits in a task.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1000"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def feeds(spark):
    """Build three days of skewed sales: a third share one customer, and some have a null or unknown customer."""

    def replicate_row(row_df, count, **columns):
        df = row_df.crossJoin(spark.range(count)).withColumns(
            {name: expr(sql) for name, sql in columns.items()}
        )
        return materialize(df.drop("id").coalesce(1), "feed")

    base = make_feeds(spark, sale(1))
    transactions = replicate_row(
        base.transactions,
        SALE_COUNT,
        transaction_id="nullif(id, 0)",
        customer_id="CASE WHEN id % 3 = 0 THEN 1 WHEN id % 11 > 0 THEN id % 311 END",
        product_id="nullif(id % 307, 5)",
        transaction_amount="cast(nullif(id % 97, 0) AS decimal(18,2))",
        transaction_date="transaction_date + make_dt_interval(0, 0, 0, id * 43)",
    )
    customers = replicate_row(
        base.customers, 300, customer_id="id", customer_name="'Customer ' || id"
    )
    return Feeds(
        transactions,
        customers,
        replicate_row(
            base.products, 300, product_id="id", product_name="'Lamp ' || id"
        ),
    )


@pytest.fixture
def shuffled_by(monkeypatch):
    """Return a function that runs an action and sums :func:`count_shuffled_rows` over its Parquet writes."""

    def measure(action, column):
        counts = []
        original_write = DataFrameWriter.parquet

        def write_and_count(writer, *args, **kwargs):
            original_write(writer, *args, **kwargs)
            counts.append(count_shuffled_rows(writer._df, column))

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_and_count)
            action()
        return sum(counts)

    return measure


def make_corrections(feeds):
    """Return updated versions of every hundredth sale and the sale with a null ID. Half move to another day."""
    shifted = {
        name: col(name) + expr("INTERVAL 12 HOURS")
        for name in ("updated_at", "transaction_date")
    }
    return feeds.transactions.filter(
        "coalesce(transaction_id, 0) % 100 = 0"
    ).withColumns(shifted)


def build_corrected_facts(feeds):
    return sales_facts(
        feeds._replace(transactions=feeds.transactions.union(make_corrections(feeds)))
    )


def count_shuffled_rows(df, column=""):
    """Execute ``df`` and count the rows written by shuffles whose schema string contains ``column``."""

    def count_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        is_matching_shuffle = (
            node.nodeName() == "Exchange" and column in node.schema().catalogString()
        )
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_shuffle
            else 0
        )
        return row_count + sum(
            count_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


def test_two_large_dimension_joins_share_one_balanced_shuffle(spark, feeds):
    dimensions = build_dimensions(feeds)
    expected = SALES.facts(feeds.transactions, dimensions).collect()
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        facts = SALES.facts(feeds.transactions, dimensions, source=feeds.transactions)
        assert count_shuffled_rows(facts, "transaction_amount") == SALE_COUNT
        assert_rows(facts, expected)
        rows_per_partition = Counter(facts.select(spark_partition_id()).collect())
    assert max(rows_per_partition.values()) < 1.5 * SALE_COUNT / len(rows_per_partition)


def test_large_dimension_matches_join_keys_of_wider_type(spark, feeds):
    customers, products = build_dimensions(feeds)
    int_key_dim = Dimension(
        products.table.withColumn("product_id", col("product_id").cast("int")),
        "product_id",
    )
    expected = SALES.facts(feeds.transactions, [customers, products]).collect()
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_rows(
            SALES.facts(
                feeds.transactions, [customers, int_key_dim], source=feeds.transactions
            ),
            expected,
        )


def test_curated_fact_uses_zstd_and_distinct_count_shuffles_few_rows(
    run, feeds, monkeypatch
):
    monkeypatch.setattr("quayside.operators.star._SHARE_BYTES", 10_000)
    facts = curate_fact(run, feeds)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in facts.inputFiles()
    } == {"ZSTD"}
    expected = (
        sales_facts(feeds)
        .groupBy(to_date("transaction_date"), "region", "category")
        .agg(
            F.sum("total_revenue"),
            F.count("transaction_id"),
            count_distinct("customer_id"),
            avg(col("transaction_amount").cast("double")),
            F.max("total_revenue"),
        )
    )
    daily_revenue = SALES.daily_revenue(facts)
    assert count_shuffled_rows(daily_revenue) < 200
    assert_rows(daily_revenue, expected.collect())


def test_incremental_revenue_refresh_does_not_shuffle_unchanged_facts(
    run, feeds, shuffled_by
):
    store = get_daily_revenue_store(run, feeds)
    assert (
        shuffled_by(lambda: store.apply(feeds.transactions, "history"), "product_name")
        == 0
    )
    assert (
        shuffled_by(
            lambda: store.apply(make_corrections(feeds), "batch"), "product_name"
        )
        < 200
    )
    assert_rows(
        store.read(), SALES.daily_revenue(build_corrected_facts(feeds)).collect()
    )


def test_layers_without_is_new_flag_are_fully_deduplicated(spark, run):
    def apply_batch(label, *sales):
        store.apply(make_feeds(spark, *sales).transactions, label)

    store = get_fact_store(run, make_feeds(spark))
    apply_batch("first", sale(1))
    apply_batch("second", sale(1, "20", version=1))
    unflagged_df = store.table.read().drop("is_new")
    store.table.write(unflagged_df.filter("update_no = 0"), "first-unmarked")
    store.table.append(unflagged_df.filter("update_no = 1"), "second-unmarked")
    assert_rows(store.read().select("transaction_id", "total_revenue"), [(1, 40)])
    apply_batch("third", sale(2))
    assert_rows(
        store.read().select("transaction_id", "total_revenue"), [(1, 40), (2, 20)]
    )


def test_dimension_updates_shuffle_only_affected_facts(spark, run, feeds, shuffled_by):
    initial_feeds = feeds._replace(products=feeds.products.filter("product_id != 9"))
    get_daily_revenue_store(run, initial_feeds).apply(feeds.transactions, "history")
    updated_customers = feeds.customers.withColumn(
        "region", when(col("customer_id") != 7, col("region"))
    )
    updated_feeds = feeds._replace(
        customers=updated_customers.filter("customer_id != 8")
    )
    store = get_daily_revenue_store(run, updated_feeds)
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            shuffled_by(lambda: store.apply_dimensions("later"), "transaction_id") < 500
        )
    assert_rows(store.facts.read(), sales_facts(updated_feeds).collect())
    assert_rows(store.read(), SALES.daily_revenue(sales_facts(updated_feeds)).collect())


def test_upsert_without_broadcast_shuffles_only_matching_keys(
    spark, run, feeds, shuffled_by
):
    store = get_fact_store(run, feeds)
    store.apply(feeds.transactions, "history")
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            shuffled_by(
                lambda: store.apply(make_corrections(feeds), "batch"), "transaction_id"
            )
            < 500
        )
        assert count_shuffled_rows(store.read(), "transaction_id") < 200
    assert_rows(store.read(), build_corrected_facts(feeds).collect())


def test_key_filter_false_positives_do_not_change_facts(run, feeds, monkeypatch):
    monkeypatch.setattr("quayside.operators.lookup._FILTER_WORDS", 1)
    store = get_fact_store(run, feeds)
    store.apply(feeds.transactions, "history")
    store.apply(make_corrections(feeds), "batch")
    assert (
        store.table.read().filter("update_no > 0 AND NOT is_gone").count()
        == SALE_COUNT // 100
    )
    assert_rows(store.read(), build_corrected_facts(feeds).collect())


def test_retracting_a_day_shuffles_only_versions_it_superseded(
    spark, run, feeds, shuffled_by
):
    store = get_daily_revenue_store(run, feeds)
    store.apply(
        feeds.transactions.union(
            make_corrections(feeds).withColumn("landed_on", lit(run.day))
        ),
        "history",
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            shuffled_by(
                lambda: store.apply_days(feeds.transactions, [run.day], "gone"),
                "transaction_id",
            )
            < 1000
        )
    assert_rows(store.facts.read(), sales_facts(feeds).collect())
    assert_rows(store.read(), SALES.daily_revenue(sales_facts(feeds)).collect())
