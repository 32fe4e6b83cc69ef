"""Expand dynamic fields into columns, inferring the schema from the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, struct
from pyspark.sql.types import ByteType

from quayside.functions.columns import named
from quayside.functions.parsing import common_type

# Metadata key marking a column whose type was inferred and may change in the next batch.
INFERRED = "inferred"
# Placeholder for all-null columns, which have no Parquet type. It is never inferred for anything else.
EMPTY_COLUMN_TYPE = ByteType()


def typed_text(text: Column, type_name: Column) -> Column:
    """Build the struct :func:`expand_fields` expects: a field's raw text and its inferred type name."""
    return struct(text.alias("text"), type_name.alias("type"))


def expand_fields(
    df: DataFrame, map_col: str, reserved: Sequence[str] = ()
) -> DataFrame:
    """Replace a map of :func:`typed_text` values with one column per key, cast to a type that fits all rows.

    The most frequent keys come first. Spark column names are case-insensitive, so colliding names get a
    numeric suffix. ``df`` is scanned twice and should be materialized.
    """
    field_stats = (
        df.select(posexplode(map_col))
        .groupBy("key")
        .agg(
            count("*").alias("rows"),
            F.min("pos").alias("pos"),
            common_type(col("value.type")).alias("type"),
        )
        .collect()
    )
    passthrough_cols = [name for name in df.columns if name != map_col]
    used_names = {
        name.lower() for name in (*passthrough_cols, *reserved, "_metadata", "")
    }
    expanded_cols = [
        col(map_col)[field.key]["text"]
        .try_cast(field.type or EMPTY_COLUMN_TYPE)
        .alias(_reserve_unique_name(field.key, used_names), metadata={INFERRED: True})
        for field in sorted(
            field_stats, key=lambda field: (-field.rows, field.pos, field.key)
        )
    ]
    return df.select(*map(named, passthrough_cols), *expanded_cols)


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name
