"""Ingestion of CSV files, API responses and extracts, and audits of the landing zone."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_array_length, lit, when

from quayside.plans.ingest import ingest_csv, ingest_responses, land_all
from quayside.plans.run import RunContext
from quayside.queries.common import (
    build_feed_deliveries,
    landed_transactions,
    create_scratch_run,
)
from quayside.retail.tables import (
    CUSTOMER_API_FIELDS,
    PRODUCT_SCHEMA,
    SALE_COLUMNS,
    TRANSACTION_SCHEMA,
    Feeds,
    read_table,
)
from quayside.sinks.parquet import write_parquet
from quayside.sources.csv_files import infer_file_schemas, write_csv_files
from quayside.sources.delivery import Delivery
from quayside.sources.extracts import IncrementalExtract
from quayside.sources.json_responses import flatten_objects, pivot_leaves


def unpack_product_files(run: RunContext, folder: str) -> str:
    """Write the product CSV payloads as files in the run's inbox and return its path."""
    inbox_path = run.path("inbox", "products")
    write_csv_files(read_table(run.spark, folder, "product_csv_files"), inbox_path)
    return inbox_path


def ingest_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest product CSV files by landing date and read back the accepted records."""
    run = create_scratch_run(spark)
    ingest_csv(run, unpack_product_files(run, folder), "products", PRODUCT_SCHEMA)
    return run.landing.read("products", schema=PRODUCT_SCHEMA)


def ingest_customers_api(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest customer API records by landing date and read back their main fields."""
    run = create_scratch_run(spark)
    responses = read_table(spark, folder, "customer_api_responses")
    ingest_responses(
        run, responses, "customer_api_responses", "customers", CUSTOMER_API_FIELDS
    )
    read_schema = "response_id bigint, customer_id bigint, customer_name string, region string, email string, address_city string"
    return run.landing.read("customers", schema=read_schema)


def json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the API's JSON objects to one row per leaf. Also write them in wide format."""
    leaves = flatten_objects(read_table(spark, folder, "customer_api_responses"))
    write_parquet(
        pivot_leaves(leaves),
        create_scratch_run(spark).path("curated", "customer_lookups"),
    )
    json_type = col("kind")
    raw_value = col("text")
    return leaves.select(
        "response_id",
        "path",
        json_type,
        when(json_type.isin("string", "boolean"), raw_value).alias("text_value"),
        when(json_type == "number", raw_value.try_cast("double")).alias("number_value"),
        when(json_type == "array", json_array_length(raw_value)).alias("array_length"),
    )


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV file's column types to help detect schema drift between files."""
    return infer_file_schemas(
        read_table(spark, folder, "product_csv_files"), "file_id", "csv_text"
    )


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a landing zone with the three feeds and return its manifest."""
    manifests = land_all(
        create_scratch_run(spark), build_feed_deliveries(Feeds.in_folder(spark, folder))
    )
    entries = reduce(DataFrame.unionByName, manifests)
    return entries.select(
        "feed", "landed_on", "source", "target", "record_count", "status"
    )


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a landing zone with the three feeds and return its coverage and size per month."""
    run = create_scratch_run(spark)
    land_all(run, build_feed_deliveries(Feeds.in_folder(spark, folder)))
    return run.landing.inventory()


def landing_range_scan(
    spark: SparkSession,
    folder: str,
    first: date = date(2023, 12, 28),
    last: date = date(2024, 2, 3),
) -> DataFrame:
    """Ingest all transactions, then read back a date range without scanning other partitions."""
    run = create_scratch_run(spark)
    run.landing.land(
        "transactions",
        Delivery("database", landed_transactions(spark, folder)),
        run.time,
    )
    range_df = run.landing.read_range("transactions", first, last, TRANSACTION_SCHEMA)
    return range_df.select(
        "transaction_id", "customer_id", "transaction_amount", "updated_at", "landed_on"
    )


def incremental_extract(
    spark: SparkSession, folder: str, first_run_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Run an incremental extract on rows landed before ``first_run_date``, then on the full source. Return both outputs."""
    source = landed_transactions(spark, folder)
    path = create_scratch_run(spark).path("extracts", "transactions")
    extracts = [
        IncrementalExtract(spark, path)
        .run(df, f"run-{run_number}")
        .withColumn("run_no", lit(run_number))
        for run_number, df in (
            (1, source.filter(col("landed_on") < first_run_date)),
            (2, source),
        )
    ]
    return reduce(DataFrame.unionByName, extracts).select(
        "run_no", *SALE_COLUMNS, "mark_used"
    )
