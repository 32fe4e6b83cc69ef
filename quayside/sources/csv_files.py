"""Ingestion of CSV deliveries in which each file has its own header."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    get,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    regexp_replace,
    size,
    struct,
    to_date,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from quayside.functions.csv_text import parse_record
from quayside.functions.parsing import common_type, narrowest_type, parse_as
from quayside.operators.fields import expand_fields, typed_text
from quayside.operators.sizing import ensure_parallelism
from quayside.session import to_struct_type
from quayside.sources.csv_records import read_records, split_records
from quayside.sources.delivery import Delivery
from quayside.storage.day_folders import DAY_PARTITION_COLUMNS, LANDED_ON
from quayside.storage.scratch import materialize_and_measure


def write_csv_files(df: DataFrame, output_dir: str) -> None:
    """Write each ``csv_text`` value to its own file in a ``delivered_on=DAY`` partition."""
    without_trailing_newline = regexp_replace("csv_text", r"\n\z", "")
    files = df.select(
        to_date("delivered_at").alias("delivered_on"), without_trailing_newline
    )
    ensure_parallelism(files).write.partitionBy("delivered_on").option(
        "maxRecordsPerFile", 1
    ).text(output_dir)


def read_csv_delivery(
    spark: SparkSession,
    path: str,
    default_day: date,
    schema: StructType | str | None = None,
) -> Delivery:
    """Read the CSV files at ``path``, dated by their ``delivered_on=DAY`` partition or else ``default_day``.

    Columns in ``schema`` are resolved by name against each file's header and parsed strictly. All
    other columns are kept with inferred types. A record is rejected if it has more fields
    than its header or a value that cannot be parsed as its declared type.
    """
    records = read_records(spark, path)
    landed_on = (
        col("delivered_on").cast("date")
        if "delivered_on" in records.columns
        else lit(default_day)
    )
    validated_df, days = validate_records(
        records.withColumn(LANDED_ON, landed_on), schema, ["file", LANDED_ON]
    )
    return build_delivery(validated_df, path, days)


def validate_records(
    records: DataFrame, schema: StructType | str | None, lineage_columns: Sequence[str]
) -> tuple[DataFrame, list[date]]:
    """Materialize each record's lineage and typed ``row`` or reject ``reason``; also return the landing dates."""
    validated_df = _parse_records(
        records, to_struct_type(schema or StructType())
    ).select(*lineage_columns, "reason", "record", "row")
    return materialize_and_measure(validated_df, "csv-rows", collect_set(LANDED_ON))


def build_delivery(
    validated_df: DataFrame, source: str, days: Sequence[date]
) -> Delivery:
    """Build a delivery by splitting the output of :func:`validate_records` into accepted and rejected rows."""
    accepted_df = validated_df.filter(col("row").isNotNull()).select("row.*", LANDED_ON)
    rejected_df = validated_df.filter(col("reason").isNotNull()).select(
        "file", "record", "reason", LANDED_ON
    )
    return Delivery(
        source,
        expand_fields(accepted_df, "_undeclared", DAY_PARTITION_COLUMNS),
        days,
        rejected_df,
    )


def infer_file_schemas(files: DataFrame, file_key: str, text_column: str) -> DataFrame:
    """Infer the narrowest type of each column in each file, and count its non-null and null values.

    Records with more fields than their header are excluded, as they would be on ingestion.
    """
    records = ensure_parallelism(
        split_records(files.select(file_key, text_column), text_column)
    )
    is_well_formed = col("record").isNotNull() & (size("values") <= size("header"))
    return (
        records.withColumn("values", parse_record(col("record")))
        .select(
            file_key,
            is_well_formed.alias("fits"),
            "values",
            posexplode("header").alias("at", "column_name"),
        )
        .withColumn("type", narrowest_type(when(col("fits"), get("values", col("at")))))
        .groupBy(file_key, (col("at") + 1).alias("column_no"), "column_name")
        .agg(
            common_type(col("type")).alias("inferred_type"),
            count("type").alias("value_count"),
            count_if(col("fits") & col("type").isNull()).alias("null_count"),
        )
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record into a typed ``row``, or set its rejection ``reason``."""
    header, values = col("header"), col("values")
    raw_fields = {
        field.name: get(values, array_position(header, field.name).cast("int") - 1)
        for field in schema
    }
    typed_fields = [
        parse_as(raw_fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    malformed_reason = when(
        size(array_distinct(header)) < size(header), "the header repeats a name"
    ).when(size(values) > size(header), "more fields than the header")
    cast_errors = [
        when(
            raw_fields[field.name].isNotNull() & col("row")[field.name].isNull(),
            f"{field.name} is not a valid {field.dataType.simpleString()}",
        )
        for field in schema
    ]
    is_record = col("record").isNotNull()
    is_rejected = col("reason").isNotNull()
    row = struct(
        *typed_fields, _undeclared(header, values, schema.names).alias("_undeclared")
    )
    return (
        records.withColumn("values", parse_record(col("record")))
        .withColumn("reason", when(is_record, malformed_reason))
        .withColumn("row", when(is_record & ~is_rejected, row))
        .withColumn("reason", coalesce("reason", *cast_errors))
        .withColumns(
            {
                "record": when(is_rejected, col("record")),
                "row": when(~is_rejected, col("row")),
            }
        )
    )


def _undeclared(header: Column, values: Column, declared_names: list[str]) -> Column:
    padded_values = concat(
        values, array_repeat(lit(None).cast("string"), size(header) - size(values))
    )
    undeclared_fields = map_filter(
        map_from_arrays(header, padded_values),
        lambda name, _: ~name.isin(declared_names),
    )
    has_undeclared = exists(header, lambda name: ~name.isin(declared_names))
    return when(
        has_undeclared,
        transform_values(
            undeclared_fields, lambda _, text: typed_text(text, narrowest_type(text))
        ),
    )
