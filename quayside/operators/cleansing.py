"""Row-level cleansing: trim, cast, fill defaults, deduplicate and add audit columns."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from quayside.functions.columns import (
    is_missing,
    concat_matching_labels,
    named,
    nan_to_null,
)
from quayside.functions.dates import timestamp_ntz_literal
from quayside.functions.parsing import parse_as
from quayside.session import to_struct_type


def cleanse(df: DataFrame, run_time: datetime, environment: str = "dev") -> DataFrame:
    """Trim, deduplicate and add audit columns. Trimming first makes rows that differ only in padding duplicates."""
    without_audit_cols = df.drop("_ingestion_ts", "_source_env")
    return add_audit_columns(
        drop_duplicate_rows(trim_strings(without_audit_cols)), run_time, environment
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces, but no other whitespace, from every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: trim(named(name)) for name in string_cols})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal.

    Spark cannot group by maps or variants, so those are compared by keys derived from their content.
    """
    comparable_exprs = {
        field.name: _to_comparable(named(field.name), field.dataType)
        for field in df.schema
        if _is_ungroupable(field.dataType)
    }
    content_keys = {
        f"_content_{index}": value
        for index, value in enumerate(comparable_exprs.values())
    }
    groupable_cols = [name for name in df.columns if name not in comparable_exprs]
    return (
        df.withColumns(content_keys)
        .dropDuplicates([*groupable_cols, *content_keys])
        .drop(*content_keys)
    )


def add_audit_columns(
    df: DataFrame, run_time: datetime, environment: str = "dev"
) -> DataFrame:
    """Add the run's timestamp and environment as literals, so retried tasks write the same values."""
    return df.withColumns(
        {
            "_ingestion_ts": timestamp_ntz_literal(run_time),
            "_source_env": lit(environment),
        }
    )


def cast_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Trim the string columns named in ``schema`` and cast them to their target types.

    Invalid values become null and are named in ``failed_columns``. Blank strings become null but are not failures.
    """
    cast_inputs = {
        field.name: (trim(named(field.name)), field.dataType)
        for field in to_struct_type(schema)
    }
    parsed = {
        name: parse_as(text, data_type)
        for name, (text, data_type) in cast_inputs.items()
    }
    failed_columns = concat_matching_labels(
        (name, (text != "") & parsed[name].isNull())
        for name, (text, _) in cast_inputs.items()
    )
    return df.withColumns(parsed | {"failed_columns": failed_columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls and NaN with a value or a column, and count them per row in ``filled_count``."""
    filled = {
        name: coalesce(
            nan_to_null(df, name), lit(default).cast(df.schema[name].dataType)
        )
        for name, default in defaults.items()
    }
    filled_count = sum((is_missing(df, name).cast("int") for name in defaults), lit(0))
    return df.withColumns(filled | {"filled_count": filled_count})


def _is_ungroupable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_ungroupable(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_is_ungroupable(field.dataType) for field in data_type)
    return isinstance(data_type, (MapType, VariantType))


def _to_comparable(value: Column, data_type: DataType) -> Column:
    if not _is_ungroupable(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: _to_comparable(item, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _to_comparable(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return to_json(value)
