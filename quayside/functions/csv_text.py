"""Column expressions for splitting CSV text into records and fields.

Spark's CSV reader applies one header to all files and cannot distinguish missing fields from empty
ones. These expressions preserve every source field, so each file can be parsed with its own header.
All quantifiers are possessive, which keeps matching linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

# Tokens treated as null when they match an entire field.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
_UNQUOTED_FIELD = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED_FIELD})?+{_UNQUOTED_FIELD}"
_RECORD = rf"(?:\r?\n)*+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def records_of(text: Column) -> Column:
    """Split ``text`` into CSV records, skipping empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field. An opening quote only counts at the start of a field."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    has_unclosed_quote = text.rlike(
        rf'\A(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
    )
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)


def has_closing_quote(line: Column) -> Column:
    """Return whether the line would close a quoted field continued from the previous line."""
    return line.contains('"') & ~line.rlike(rf"\A{_QUOTED_CONTENT}\z")


def fields_of(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    return when(
        record.contains('"'), transform(_split_raw_fields(record), _unquote)
    ).otherwise(split(record, ","))


def parse_record(record: Column) -> Column:
    """Parse a data record into field values, replacing null tokens with null."""
    return transform(
        fields_of(record), lambda value: when(~value.isin(*NULL_TOKENS), value)
    )


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
