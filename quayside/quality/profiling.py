"""Data profiling, as a basis for writing validation rules and diagnosing their failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.columns import nan_to_null
from quayside.functions.numbers import TOTAL_TYPE, sum_or_zero
from quayside.session import create_literal_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts and min/max values for every column in one scan. NaN counts as null.

    The data is unpivoted into one value column per data type and counted per distinct value. All
    statistics derive from those counts, so a skewed value is a single row after the first aggregation.
    """
    value_columns = {
        data_type: f"slot_{n}"
        for n, data_type in enumerate(dict.fromkeys(f.dataType for f in df.schema))
    }

    def build_cell_struct(index: int, field: StructField) -> Column:
        values = [
            (
                nan_to_null(df, field.name)
                if data_type == field.dataType
                else lit(None).cast(data_type)
            ).alias(name)
            for data_type, name in value_columns.items()
        ]
        return struct(lit(index).alias("column_no"), *values)

    def cast_value(type_family: type | tuple[type, ...], target_type: str) -> Column:
        casts = [
            col(name).try_cast(target_type)
            for data_type, name in value_columns.items()
            if isinstance(data_type, type_family)
        ]
        return coalesce(*casts, lit(None).cast(target_type))

    unpivoted = df.select(
        inline(
            array(
                *[
                    build_cell_struct(index, field)
                    for index, field in enumerate(df.schema)
                ]
            )
        )
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        [(n, 0) for n in range(len(df.schema))],
        "column_no int, count bigint",
    )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )

    frequency = col("count")
    column_no = col("column_no")
    has_value = array_contains(
        array(*[col(name).isNotNull() for name in value_columns.values()]), True
    )
    numeric_value = cast_value(NumericType, TOTAL_TYPE)
    timestamp_value = cast_value(
        (DateType, TimestampType, TimestampNTZType), "timestamp_ntz"
    )
    string_value = cast_value(StringType, "string")
    is_string = lit([isinstance(field.dataType, StringType) for field in df.schema])[
        column_no
    ]
    is_padded = string_value.startswith(" ") | string_value.endswith(" ")
    profile = value_counts.groupBy(column_no).agg(
        lit(df.columns)[column_no].alias("column_name"),
        F.sum(frequency).alias("row_count"),
        sum_or_zero(when(~has_value, frequency)).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        F.max(when(has_value, frequency).otherwise(0)).alias("top_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min(timestamp_value).alias("min_time"),
        F.max(timestamp_value).alias("max_time"),
        F.max(length(string_value)).alias("max_length"),
        when(is_string, sum_or_zero(when(is_padded, frequency))).alias("padded_count"),
    )
    return profile.drop("column_no")


def classify_duplicate_keys(
    df: DataFrame,
    key_column: str,
    version_column: str,
    content_columns: Sequence[str],
    date_column: str,
) -> DataFrame:
    """Classify each duplicated non-null key by cause.

    ``kind`` is ``repeat`` if all rows have the same version and content, ``conflict`` if rows with
    the same version differ in content, and ``versions`` otherwise.
    """
    version_count = col("version_count")
    content_count = col("content_count")
    return (
        df.filter(col(key_column).isNotNull())
        .groupBy(key_column)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(version_column)).alias("version_count"),
            count_distinct(struct(version_column, *content_columns)).alias(
                "content_count"
            ),
            count_distinct(date_column).alias("day_count"),
        )
        .filter(col("row_count") > 1)
        .withColumn(
            "kind",
            when(content_count == 1, "repeat")
            .when(content_count > version_count, "conflict")
            .otherwise("versions"),
        )
    )
