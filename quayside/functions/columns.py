"""Helpers for referencing, comparing and labelling columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or backticks."""
    return col(quoted(name))


def is_floating(df: DataFrame, name: str) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null so that aggregates and comparisons skip both."""
    column = named(name)
    return when(~isnan(column), column) if is_floating(df, name) else column


def is_missing(df: DataFrame, name: str) -> Column:
    """Return true where the column is null or NaN. Empty strings do not count as missing."""
    return nan_to_null(df, name).isNull()


def concat_matching_labels(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the comma-separated labels whose condition is true, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, lit(label)) for label, condition in conditions]
    )


def changed_fields(before: Column, after: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, using null-safe equality."""
    return concat_matching_labels(
        (name, ~before[name].eqNullSafe(after[name])) for name in fields
    )
