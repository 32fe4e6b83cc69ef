"""Daily API health monitoring: schema drift in records, and failed or missing pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lead,
    max_by,
    posexplode_outer,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)

from quayside.functions.json_values import is_object, json_type, object_members
from quayside.functions.numbers import sum_or_zero
from quayside.sources.json_responses import page_elements, with_documents
from quayside.storage.scratch import materialize


def detect_field_drift(responses: DataFrame) -> DataFrame:
    """Report which top-level fields of paginated records were added, kept or removed each day, by JSON type."""
    field_counts = materialize(_count_fields(responses), "fields")
    field_keys = ["field_name", "kind"]
    record_count = col("records")
    date_window = Window.orderBy("fetch_date")
    daily_totals = (
        field_counts.groupBy("fetch_date")
        .agg(F.sum("records_begun").alias("total_records"))
        .withColumn("next_day", lead("fetch_date").over(date_window))
        .withColumn("is_first_day", row_number().over(date_window) == 1)
    )
    observed = field_counts.filter(col("kind") != "null")
    expected = observed.join(broadcast(daily_totals), "fetch_date").select(
        col("next_day").alias("fetch_date"), *field_keys
    )
    change_type = (
        when(col("is_first_day"), "baseline")
        .when(record_count == 0, "removed")
        .when(col("was_expected"), "kept")
        .otherwise("added")
    )
    return (
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy("fetch_date", *field_keys)
        .agg(
            sum_or_zero(record_count).alias("records"),
            bool_or(record_count.isNull()).alias("was_expected"),
        )
        .join(broadcast(daily_totals), "fetch_date")
        .select(
            "fetch_date",
            *field_keys,
            record_count.alias("record_count"),
            "total_records",
            change_type.alias("change")
        )
    )


def find_pages_with_failures(responses: DataFrame) -> DataFrame:
    """Return pages with a failed attempt, per day and ``endpoint``; ``is_missing`` is true if none succeeded."""
    failure_order = when(col("reason").isNotNull(), struct("fetched_at", "response_id"))
    return (
        with_documents(responses)
        .groupBy(to_date("fetched_at").alias("fetch_date"), "endpoint", "page_no")
        .agg(
            count("*").alias("attempts"),
            count("reason").alias("failures"),
            max_by("reason", failure_order).alias("last_reason"),
        )
        .filter(col("failures") > 0)
        .withColumn("is_missing", col("failures") == col("attempts"))
    )


def _count_fields(responses: DataFrame) -> DataFrame:
    """Count records per day, field and JSON type. ``records_begun`` counts each once, at its first field if any."""
    element = col("element")
    return (
        with_documents(responses)
        .withColumn("element", explode(page_elements()))
        .filter(is_object(element))
        .select(
            "fetched_at",
            posexplode_outer(object_members(element)).alias(
                "position", "field_name", "value"
            ),
        )
        .groupBy(
            to_date("fetched_at").alias("fetch_date"),
            "field_name",
            json_type(col("value")).alias("kind"),
        )
        .agg(
            count("*").alias("records"),
            count_if(zeroifnull("position") == 0).alias("records_begun"),
        )
    )
