"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

import csv
import io
import json
import re
from collections.abc import Iterator
from fractions import Fraction

from quayside.functions.csv_text import NULL_TOKENS
from tests.support import run_sql


def parse_csv_records(text: str) -> tuple[list[str], list[dict]]:
    """Return the header and records, skipping records with extra fields and omitting null-token values."""
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return header, [
        {
            name: value
            for name, value in zip(header, record, strict=False)
            if value not in NULL_TOKENS
        }
        for record in records
        if len(record) <= len(header)
    ]


def is_bigint(text: str) -> bool:
    """Return whether ``text`` is a valid signed 64-bit integer."""
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def delivered_products(folder: str) -> Iterator[tuple]:
    """Yield the valid records from the product CSV files."""
    for text, day in run_sql(
        "SELECT csv_text, delivered_at::DATE FROM product_csv_files", folder
    ):
        for record in parse_csv_records(text)[1]:
            key = record.get("product_id")
            price = record.get("list_price")
            if (key is None or is_bigint(key)) and (
                price is None or re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", price)
            ):
                yield key and int(key), record.get("product_name"), record.get(
                    "category"
                ), price and float(price), day


def json_leaves(payload: str) -> Iterator[tuple]:
    """Yield the path, type, text, number and array length of each leaf, if the payload is a JSON object."""

    def walk(path: list[str], value) -> Iterator[tuple]:
        dotted_path = ".".join(path)
        match value:
            case dict():
                for key, child in value.items():
                    yield from walk([*path, key], child)
            case list():
                yield dotted_path, "array", None, None, len(value)
            case bool():
                yield dotted_path, "boolean", str(value).lower(), None, None
            case str():
                yield dotted_path, "string", value, None, None
            case None:
                yield dotted_path, "null", None, None, None
            case _:
                yield dotted_path, "number", None, float(value), None

    try:
        document = json.loads(payload)
    except ValueError:
        return
    if isinstance(document, dict):
        yield from walk([], document)


def edit_distance_within_one(left: str, right: str) -> int | None:
    """Return the Levenshtein distance if it is 0 or 1, otherwise ``None``."""
    short, long = sorted((left, right), key=len)
    if len(short) == len(long):
        differences = sum(a != b for a, b in zip(short, long, strict=True))
        return differences if differences < 2 else None
    is_one_longer = len(long) == len(short) + 1
    return (
        1
        if is_one_longer
        and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
        else None
    )


def sigma_clip_stats(amounts: list) -> tuple:
    """Return the iteration count, inlier count, outlier count, min, max and mean after 3-sigma clipping."""
    remaining, iterations = amounts, 0
    while iterations < 10:
        mean = sum(map(Fraction, remaining)) / len(remaining)
        variance = sum((Fraction(value) - mean) ** 2 for value in remaining) / len(
            remaining
        )
        inliers = [
            value
            for value in remaining
            if (Fraction(value) - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            break
        remaining, iterations = inliers, iterations + 1
    mean = sum(map(Fraction, remaining)) / len(remaining)
    return (
        iterations,
        len(remaining),
        len(amounts) - len(remaining),
        min(remaining),
        max(remaining),
        float(mean),
    )
