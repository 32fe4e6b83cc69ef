"""Text normalization helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive spaces, tabs, line breaks and non-breaking spaces into one space, then trim."""
    return trim(regexp_replace(text, r"[ \t\r\n\xA0]+", " "))


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def tokenize_words(text: Column) -> Column:
    """Split ``text`` into case-normalized tokens of Unicode letters and digits."""
    return regexp_extract_all(upper(lower(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
