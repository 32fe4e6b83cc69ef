"""Build the current dimensions and sales fact table from landed feeds, and define data quality rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from quayside.functions.dates import timestamp_ntz_literal
from quayside.functions.text import null_if_empty
from quayside.operators.cleansing import trim_strings
from quayside.operators.star import Dimension, StarModel
from quayside.operators.versions import keep_latest
from quayside.quality.rules import InRange, NotNull, Unique
from quayside.retail.tables import SALE_COLUMNS, SALE_CONTENT_COLUMNS, Feeds

FACT_TABLE = "fact_transactions"
DAILY_REVENUE_TABLE = "agg_daily_revenue"

SALES = StarModel(
    sale_id="transaction_id",
    customer="customer_id",
    sold_at="transaction_date",
    unit_amount="transaction_amount",
    quantity="quantity",
)

# Fact table columns, in the order downstream consumers expect.
FACT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "customer_name",
    "product_name",
    "category",
    "transaction_amount",
    "quantity",
    "transaction_date",
    "region",
    "total_revenue",
)

# Pick the latest version by update time, then landing date; the sale's content breaks any remaining tie.
VERSION_ORDER = ("updated_at", "landed_on")

ID_NOT_NULL_RULE = NotNull("transaction_id")
AMOUNT_RANGE_RULE = InRange("transaction_amount", 0, 1_000_000)
QUARANTINE_RULES = (ID_NOT_NULL_RULE, AMOUNT_RANGE_RULE)
QUALITY_GATE_RULES = (ID_NOT_NULL_RULE, Unique("transaction_id"), AMOUNT_RANGE_RULE)


def select_sale_versions(transactions: DataFrame) -> DataFrame:
    """Select all landed versions without the free-text columns.

    Those columns come last in tie-breaking, so they never affect the selected sale values.
    """
    return transactions.select(*SALE_COLUMNS, "landed_on")


def current_sales(transactions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, regardless of status. Null IDs are treated as one key."""
    return keep_latest(
        select_sale_versions(transactions), ["transaction_id"], VERSION_ORDER
    )


def get_current_rows(
    snapshots: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest snapshot of each non-null key."""
    return keep_latest(
        _prune_trailing_columns(snapshots, key, columns), [key], ["landed_on"]
    ).select(key, *columns)


def deduplicate_snapshots(
    snapshots: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate each snapshot to one row per non-null key and select ``columns``."""
    pruned = _prune_trailing_columns(snapshots, key, columns)
    return keep_latest(pruned, [key, "landed_on"], []).select(
        key, "landed_on", *columns
    )


def build_customer_dimension(customers: DataFrame) -> Dimension:
    """Build a dimension of current customer names and regions. Joining raw snapshots would fan out the facts."""
    current = get_current_rows(customers, "customer_id", ["customer_name", "region"])
    return Dimension(
        current.withColumn("region", null_if_empty(col("region"))), "customer_id"
    )


def build_product_dimension(products: DataFrame) -> Dimension:
    """Build a dimension of current product names and categories."""
    return Dimension(
        get_current_rows(products, "product_id", ["product_name", "category"]),
        "product_id",
    )


def build_dimensions(feeds: Feeds) -> list[Dimension]:
    """Build the customer and product dimensions."""
    return [
        build_customer_dimension(feeds.customers),
        build_product_dimension(feeds.products),
    ]


def build_current_facts(
    transactions: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Enrich the latest version of each transaction with revenue and attributes from ``dimensions``."""
    return SALES.facts(current_sales(transactions), dimensions, source=transactions)


def sales_facts(feeds: Feeds) -> DataFrame:
    """Build one fact row per transaction from its latest version, with strings trimmed.

    Exact duplicates need no separate shuffle: they share an ID, so keeping the latest version
    also removes them.
    """
    return build_current_facts(
        trim_strings(feeds.transactions), build_dimensions(feeds)
    ).select(*FACT_COLUMNS)


def build_curated_fact(feeds: Feeds, run_time: datetime) -> DataFrame:
    """Build the curated fact table, with ``run_time`` as the ingestion timestamp."""
    return sales_facts(feeds).withColumn(
        "_ingestion_ts", timestamp_ntz_literal(run_time)
    )


def build_curated_daily_revenue(facts: DataFrame, run_time: datetime) -> DataFrame:
    """Build curated daily revenue by region and category, with ``run_time`` as the processing timestamp."""
    return SALES.daily_revenue(facts).withColumn(
        "_processed_ts", timestamp_ntz_literal(run_time)
    )


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fact table snapshots, returning every ID with its ``after`` columns and an ``action``.

    The action is ``inserted``, ``deleted``, ``updated`` (the sale's content changed) or ``kept``.
    """
    old, new = col("old"), col("new")
    old_rows = before.select(
        col("transaction_id").alias("old_id"),
        struct(*SALE_CONTENT_COLUMNS).alias("old"),
    )
    new_rows = after.withColumn("new", struct(*SALE_CONTENT_COLUMNS))
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    return (
        new_rows.join(old_rows, col("transaction_id").eqNullSafe(col("old_id")), "full")
        .withColumns(
            {
                "transaction_id": coalesce("transaction_id", "old_id"),
                "action": action.otherwise("kept"),
            }
        )
        .drop("old_id", "old", "new")
    )


def _prune_trailing_columns(
    snapshots: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Filter out null keys and drop the attributes after the last requested column.

    Ties are broken in schema order, so the trailing attributes do not need to be read.
    """
    attributes = [name for name in snapshots.columns if name not in (key, "landed_on")]
    required_columns = attributes[
        : max(
            position
            for position, name in enumerate(attributes, start=1)
            if name in columns
        )
    ]
    return snapshots.filter(col(key).isNotNull()).select(
        key, *required_columns, "landed_on"
    )
