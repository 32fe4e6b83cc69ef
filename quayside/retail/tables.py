"""Schemas and readers for the raw retail tables. Explicit schemas skip inference and expose schema drift."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from quayside.quality.stored_rules import RULE_TABLE_SCHEMA
from quayside.sinks.landing import LandingZone
from quayside.sources.json_responses import JsonField

SALE_SCHEMA = (
    "transaction_id bigint, customer_id bigint, product_id bigint, transaction_amount decimal(18,2), quantity int,"
    " transaction_date timestamp_ntz, updated_at timestamp_ntz"
)
TRANSACTION_SCHEMA = f"{SALE_SCHEMA}, status string, channel string, note string"
CUSTOMER_SCHEMA = "customer_id bigint, customer_name string, region string, email string, phone string, merged_into bigint"
PRODUCT_SCHEMA = (
    "product_id bigint, product_name string, category string, list_price double"
)

SCHEMAS = {
    "landed_transactions": f"{TRANSACTION_SCHEMA}, landed_on date",
    "landed_customers": f"{CUSTOMER_SCHEMA}, landed_on date",
    "landed_products": f"{PRODUCT_SCHEMA}, landed_on date",
    "warehouse_transactions": f"{SALE_SCHEMA}, loaded_at timestamp_ntz",
    "transaction_text_rows": (
        "row_id bigint, transaction_id string, customer_id string, product_id string, transaction_amount string,"
        " quantity string, transaction_date string, updated_at string, landed_on date"
    ),
    "customer_api_responses": (
        "response_id bigint, endpoint string, page_no int, fetched_at timestamp_ntz, http_status int, payload string"
    ),
    "product_csv_files": "file_id bigint, file_path string, delivered_at timestamp_ntz, csv_text string",
    "validation_rules": RULE_TABLE_SCHEMA,
}

# A sale's business columns, in schema order; a new version may change any of them.
SALE_CONTENT_COLUMNS = (
    "customer_id",
    "product_id",
    "transaction_amount",
    "quantity",
    "transaction_date",
)
SALE_COLUMNS = ("transaction_id", *SALE_CONTENT_COLUMNS, "updated_at")

CUSTOMER_API_FIELDS = (
    JsonField("customer_id", LongType()),
    JsonField("customer_name"),
    JsonField("region"),
    JsonField("email"),
    JsonField("phone"),
    JsonField("merged_into", LongType()),
    JsonField("address_city", path="$.address.city"),
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from ``base_dir``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{base_dir}/{name}.parquet")


class Feeds(NamedTuple):
    """The full history of the three raw feeds, including all landing dates, versions and duplicates."""

    transactions: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, base_dir: str) -> "Feeds":
        """Read each feed from ``landed_FEED.parquet`` in ``base_dir``."""
        return cls(
            *(read_table(spark, base_dir, f"landed_{feed}") for feed in cls._fields)
        )

    @classmethod
    def in_zone(cls, zone: LandingZone) -> "Feeds":
        """Read the feeds from a landing zone. Raise if any is missing, to avoid publishing an empty fact table."""
        if missing := [feed for feed in cls._fields if not zone.has_landed(feed)]:
            raise FileNotFoundError(
                f"nothing has landed in {zone.root} for {', '.join(missing)}"
            )
        return cls(
            *(zone.read(feed, schema=SCHEMAS[f"landed_{feed}"]) for feed in cls._fields)
        )
