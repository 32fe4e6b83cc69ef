"""Tests for CSV parsing and ingestion."""

import csv
import io
import random
import re
from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from quayside.functions.csv_text import fields_of, records_of
from quayside.queries import ingestion
from quayside.session import session_settings, create_literal_df
from quayside.sources.csv_records import read_records
from quayside.sources.remote_csv import fetch_csv_delivery
from tests.brute_force import parse_csv_records, delivered_products, is_bigint
from tests.support import assert_rows, run_sql

_REQUEST_SCHEMA = "file_id bigint, address string, landed_on date"
_RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a,"\r\n \N{SNOWMAN}', max_size=4), min_size=1, max_size=3),
    max_size=4,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(_RECORDS_STRATEGY, min_size=25, max_size=25))
def test_csv_writer_output_round_trips(spark, files):
    def to_csv_row(records):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(records)
        return (buffer.getvalue(),)

    csv_df = create_literal_df(spark, map(to_csv_row, files), "text string")
    assert [
        row[0]
        for row in csv_df.select(
            transform(records_of(col("text")), fields_of)
        ).collect()
    ] == files


def test_block_reads_match_whole_file_reads(spark, tmp_path):
    records = [
        f'{n},"a\r\n\r\n{"b" * n}\n""c"""' if n % 3 else f'{n},"d,e"' for n in range(60)
    ]
    (tmp_path / "one.csv").write_bytes(
        "\r\n".join(["\N{BYTE ORDER MARK}", 'id,"no\nte"', *records]).encode()
    )
    (tmp_path / "two.csv").write_text("header,only\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        block_rows, whole_file_rows = (
            read_records(spark, str(tmp_path), limit).collect() for limit in (0, 10_000)
        )
    assert_rows(
        [row for row in block_rows if row.record],
        [row for row in whole_file_rows if row.record],
    )
    assert {row.record for row in block_rows} == {None, *records} and len(
        {row.file for row in block_rows}
    ) == 2


def test_block_reads_match_whole_file_reads_with_malformed_quotes(spark, tmp_path):
    # Deliberately malformed CSV with stray and unclosed quotes.
    texts = [
        'id,name\n1,27" monitor\n2,"two\nlines"\n3,c\n',
        'id,name\n1,"never closed\n2,""\n3,c',
        '"a\nb",c\n1,2',
    ]
    rng = random.Random(0)
    texts += [
        "h" + "".join(rng.choices(['"', '"', ",", "a", "\n", "\r\n"], k=70))
        for _ in range(14)
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "25"}):
        block_rows, whole_file_rows = (
            read_records(spark, str(tmp_path), limit).collect() for limit in (0, 10_000)
        )
    assert_rows(
        [row for row in block_rows if row.record],
        [row for row in whole_file_rows if row.record],
    )
    inch_mark_records = {
        row.record for row in block_rows if row.file.endswith("/0.csv") and row.record
    }
    assert inch_mark_records == {'1,27" monitor', '2,"two\nlines"', "3,c"}


@pytest.mark.parametrize("block_bytes", [8, 1 << 20])
def test_download_returns_parsed_rows_rejects_and_file_stats(
    spark, run, table, block_bytes
):
    # The URLs are fake, and no network connection is opened.
    text = '\N{BYTE ORDER MARK}id,name\r\n1,"a\nlong\n\nname"\nx,b\n2,5" \N{SNOWMAN}'
    bodies = {1: text.encode(), 2: b"", 3: b"id\n"}
    requests = table(
        _REQUEST_SCHEMA,
        *[
            (key, f"https://files.test/{key}.csv?sig=made-up", run.day)
            for key in bodies
        ],
    )
    delivery = fetch_csv_delivery(
        requests,
        "site",
        "id bigint",
        lambda request, _: io.BytesIO(bodies[request["file_id"]]),
        2,
        block_bytes,
    )
    assert_rows(
        delivery.rows.select("id", "name"),
        [(1, "a\nlong\n\nname"), (2, '5" \N{SNOWMAN}')],
    )
    assert_rows(
        delivery.rejects.select("file", "record"), [("https://files.test/1.csv", "x,b")]
    )
    assert_rows(
        delivery.files.drop("source", "landed_on"),
        [(1, len(bodies[1]), 2, 1), (2, 0, 0, 0), (3, 3, 0, 0)],
    )


def test_ingested_products_match_reference_parser(spark, folder):
    assert_rows(
        ingestion.ingest_products_csv(spark, folder), delivered_products(folder)
    )


def test_inferred_schemas_match_reference_parser(spark, folder):
    type_checks = {
        "bigint": is_bigint,
        "double": re.compile(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII
        ).fullmatch,
        "boolean": lambda text: text.lower() in ("true", "false"),
        "string": lambda text: True,
    }
    expected = []
    for file_id, text in run_sql(
        "SELECT file_id, csv_text FROM product_csv_files", folder
    ):
        header, records = parse_csv_records(text)
        for position, name in enumerate(header, start=1):
            values = [record[name] for record in records if name in record]
            inferred = (
                next(
                    dtype
                    for dtype, check in type_checks.items()
                    if all(map(check, values))
                )
                if values
                else None
            )
            expected.append(
                (
                    file_id,
                    position,
                    name,
                    inferred,
                    len(values),
                    len(records) - len(values),
                )
            )
    assert_rows(ingestion.csv_schema_inference(spark, folder), expected)
