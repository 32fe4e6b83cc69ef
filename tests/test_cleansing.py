"""Tests for trimming, type casting, null filling, deduplication and record versioning."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, create_map, lit

from quayside.operators.cleansing import (
    cast_to_schema,
    cleanse,
    drop_duplicate_rows,
    fill_defaults,
)
from quayside.operators.snapshots import merge_scd2_history, build_scd2_history
from quayside.operators.versions import keep_latest, upsert
from quayside.retail.customers import standardize
from tests.support import assert_rows

NOON = datetime(2024, 5, 1, 12)


def test_cleanse_trims_spaces_but_not_tabs_and_is_idempotent(table):
    cleansed_df = cleanse(
        table("`a.b` string", (" a ",), ("a",), ("\ta",), ("  ",), (None,), (None,)),
        NOON,
        "prod",
    )
    expected = [(text, NOON, "prod") for text in ("a", "\ta", "", None)]
    assert_rows(cleansed_df, expected)
    assert_rows(cleanse(cleansed_df, NOON, "prod"), expected)


def test_timezone_aware_run_time_is_converted_to_utc(table):
    local_time = NOON.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
    assert_rows(cleanse(table("id int", (1,)), local_time), [(1, NOON, "dev")])


def test_deduplication_compares_maps_and_variants_by_value(spark):
    df = spark.sql("""
        SELECT array(struct(tags)) AS nested, parse_json(json) AS document FROM VALUES
        (map('a', 1, 'b', 2), '{"x": 1, "y": 2}'), (map('b', 2, 'a', 1), '{"y":2,"x":1}'),
        (map('a', 1), '{"x": 1, "y": 2}'), (map('a', 1), '{}') AS t(tags, json)
    """)
    assert drop_duplicate_rows(df).count() == 3


def test_cast_is_strict_and_reports_failed_columns(table):
    raw_df = table(
        "n string, amount string, flag string, day string",
        (" +07 ", "-1.005", "TRUE", "2024-02-29"),
        ("7.0", "1e2", "yes", "2024-02-30"),
        ("128", "100", "", None),
    )
    assert_rows(
        cast_to_schema(
            raw_df, "n tinyint, amount decimal(4,2), flag boolean, day date"
        ),
        [
            (7, Decimal("-1.01"), True, date(2024, 2, 29), ""),
            (None, None, None, None, "n,amount,flag,day"),
            (None, None, None, None, "n,amount"),
        ],
    )


def test_cast_to_unsupported_type_raises(table):
    with pytest.raises(TypeError, match="array<int>"):
        cast_to_schema(table("n string"), "n array<int>")


def test_defaults_fill_nulls_and_nan_but_not_empty_strings(table):
    df = table(
        "name string, price double", ("", float("nan")), (None, None), ("x", -1.0)
    )
    assert_rows(
        fill_defaults(df, {"name": "?", "price": 0}),
        [("", 0.0, 1), ("?", 0.0, 2), ("x", -1.0, 0)],
    )


def test_keep_latest_is_independent_of_input_order(table):
    rows = [
        (1, None, "z"),
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 2, None),
        (2, None, None),
        (None, 1, "x"),
        (None, 3, "y"),
    ]
    for input_rows in (rows, rows[::-1]):
        latest_df = keep_latest(
            table("id int, version int, note string", *input_rows), ["id"], ["version"]
        )
        assert_rows(latest_df, [(1, 2, "b"), (2, None, None), (None, 3, "y")])


def test_keep_latest_preserves_non_orderable_columns(table):
    df = table("id int, version int", (1, 1), (1, 2)).withColumn(
        "tags", create_map(lit("v"), "version")
    )
    assert keep_latest(df, ["id"], ["version"], tie_breakers=[]).first() == (
        1,
        2,
        {"v": 2},
    )


def test_upsert_ignores_stale_and_unchanged_rows_and_is_idempotent(table):
    schema = "id int, version int, note string"
    target_df = table(
        schema, (1, 5, "new"), (2, 5, None), (3, None, "a"), (4, 5, "a"), (5, 5, "a")
    )
    updates_df = table(
        schema, (1, 4, "old"), (2, 5, None), (3, None, "b"), (4, None, "b"), (6, 1, "a")
    )
    merged_df = upsert(target_df, updates_df, "id", "version", ["version", "note"])
    changed_df = merged_df.filter("action != 'kept'")
    assert_rows(changed_df, [(3, None, "b", "updated"), (6, 1, "a", "inserted")])
    rerun_df = upsert(
        merged_df.drop("action"), updates_df, "id", "version", ["version", "note"]
    )
    assert_rows(rerun_df.groupBy("action").count(), [("kept", 6)])


def test_scd2_merge_is_idempotent(table):
    days = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    snapshots_df = table(
        "id int, day date, city string",
        *zip([1] * 4, days, ["a", "b", "b", "a"], strict=True)
    )
    scd2_args = ("id", "day", ["city"])
    history_df = merge_scd2_history(
        build_scd2_history(snapshots_df.filter(col("day") < days[2]), *scd2_args),
        snapshots_df,
        *scd2_args
    )
    expected = [
        (1, 1, "a", *days[:2], False),
        (1, 2, "b", days[1], days[3], False),
        (1, 3, "a", days[3], None, True),
    ]
    assert_rows(history_df, expected)
    assert_rows(
        merge_scd2_history(
            table(history_df.schema, *expected), snapshots_df, *scd2_args
        ),
        expected,
    )


def test_standardize_follows_unicode_case_rules_and_is_idempotent(table):
    # Synthetic customer record.
    row = (
        "A\r\n b\N{NO-BREAK SPACE}",
        "stra\N{LATIN SMALL LETTER SHARP S}e",
        " I@MAIL.TEST",
        "n/a",
    )
    standardized_df = standardize(
        table("customer_name string, region string, email string, phone string", row)
    )
    assert (
        standardized_df.first()
        == standardize(standardized_df).first()
        == ("A b", "STRASSE", "i@mail.test", None)
    )
