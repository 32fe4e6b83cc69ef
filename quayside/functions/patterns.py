"""Stack-safe matching of user-supplied regular expressions on text of any length.

Java's regex engine recurses on every repetition of a group, so a pattern such as ``(.|\\n)*`` overflows
the stack on long text and crashes the executor. Such patterns fall back to an engine that keeps its
state on the heap. The choice of engine depends only on the pattern.
"""

import re

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_MAX_SAFE_REPETITIONS = 16
_REPEATED_GROUP = re.compile(
    r"(?:\)|\\[RX])\s*(?:[*+]|\{(?P<counts>[\d,]+)\})(?!\+)|\\.", re.DOTALL
)
_ESCAPE = re.compile(
    r"\\Q(?P<quoted>.*?)(?:\\E|\Z)|\\x\{(?P<code>\w+)\}|\\.", re.DOTALL
)
# Python equivalents of Java escapes that Python lacks or interprets differently.
_PYTHON_ESCAPES = {r"\z": r"\Z", r"\Z": r"(?=\n?\Z)", r"\e": r"\x1b"}


def matches_from_start(text: Column, pattern: str) -> Column:
    """Return whether the Java regex ``pattern`` matches at the start of ``text``. Null input returns null."""
    if not may_recurse(pattern):
        return text.rlike(anchor_at_start(pattern))
    compiled = compile_non_recursive(pattern)

    def match_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).dictionary_encode()
        matches = [
            bool(compiled.match(value.decode(errors="replace")))
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(matches, pa.bool_()).take(encoded.indices)

    return arrow_udf(match_batch, "boolean")(text)


def may_recurse(pattern: str) -> bool:
    """Return whether non-possessive group repetitions could exceed ``_MAX_SAFE_REPETITIONS``."""
    repetitions = 1
    for match in _REPEATED_GROUP.finditer(pattern):
        if match[0].startswith(")") or len(match[0]) > 2:
            upper_bound = (match["counts"] or "").rpartition(",")[2]
            if not upper_bound:
                return True
            repetitions *= max(int(upper_bound), 1)
    return repetitions > _MAX_SAFE_REPETITIONS


def compile_non_recursive(pattern: str) -> regex.Pattern:
    """Compile a Java pattern for the non-recursive engine. Raises ``regex.error`` if compilation fails."""

    def translate_escape(match: re.Match) -> str:
        if match["quoted"] is not None:
            return regex.escape(match["quoted"])
        return (
            rf"\U{match['code']:0>8}"
            if match["code"]
            else _PYTHON_ESCAPES.get(match[0], match[0])
        )

    # VERSION1 supports Java's nested and intersected character classes; (?-f) keeps Java's simple case folding.
    return regex.compile(
        f"(?-f:{_ESCAPE.sub(translate_escape, pattern)})", regex.VERSION1
    )


def to_java_pattern(pattern: str) -> str:
    """Strip Python-style group names, which Java does not accept, from ``pattern``."""
    return re.sub(r"(?<!\\)\(\?P<\w+>", "(", pattern)


def anchor_at_start(pattern: str) -> str:
    """Build a Java pattern anchored at the start of the input but not at the end.

    Character classes such as ``\\w`` are Unicode-aware, and line feed is the only line terminator.
    """
    return rf"(?Ud)\A(?:{to_java_pattern(pattern)})"
