"""Strict parsing of strings into typed values.

Spark's casts are lenient: they accept ``1e2`` as an amount and ``2024-2`` as a date. Here a string
must first match the exact format of its type. Invalid input becomes null and never fails the job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import count, every, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

INTEGER = r"[+-]?[0-9]++"
PLAIN_DECIMAL = r"[+-]?[0-9]++(?:\.[0-9]++)?"
ANY_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
BOOLEAN = r"(?i:true|false)"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = DATE + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"

_PATTERNS_BY_TYPE = (
    (IntegralType, INTEGER),
    (FractionalType, PLAIN_DECIMAL),
    (BooleanType, BOOLEAN),
    (DateType, DATE),
    ((TimestampNTZType, TimestampType), TIME),
)


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed, invalid or out of range.

    Decimals round half away from zero, and a timestamp without a time defaults to midnight.
    """
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _PATTERNS_BY_TYPE:
        if isinstance(data_type, type_class):
            return when(matches_fully(text, pattern), text.try_cast(data_type))
    raise TypeError(f"text cannot be converted to {data_type.simpleString()}")


def narrowest_type(text: Column) -> Column:
    """Infer the type of ``text``, trying bigint, double, boolean and string in order. Null input returns null."""
    return (
        when(parse_as(text, LongType()).isNotNull(), "bigint")
        .when(matches_fully(text, ANY_NUMBER), "double")
        .when(matches_fully(text, BOOLEAN), "boolean")
        .when(text.isNotNull(), "string")
    )


def common_type(type_name: Column) -> Column:
    """Aggregate type names from :func:`narrowest_type` into their narrowest common type."""
    return (
        when(every(type_name == "bigint"), "bigint")
        .when(every(type_name.isin("bigint", "double")), "double")
        .when(every(type_name == "boolean"), "boolean")
        .when(count(type_name) > 0, "string")
    )
