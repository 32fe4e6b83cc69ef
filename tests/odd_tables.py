"""Edge-case rows to append to the test tables. All data is synthetic, including the corrupted text."""

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
BIGGEST, SMALLEST = 2**63 - 1, -(2**63)
# DST transitions in the test session's time zone: the first timestamp is nonexistent and the second is ambiguous.
SKIPPED = datetime(2024, 3, 10, 2, 30)
REPEATED = datetime(2023, 11, 5, 1, 30, 0, 250)
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999999)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
FETCHED_AT = datetime(2024, 4, 3, 23, 59, 59)
ONE = Decimal("1.00")
DEAREST = Decimal("9999999999999999.99")

API_RESPONSES = [
    (200, '[{"customer_id": 1}] trailing'),
    (200, '{"customer_id": 1},{"customer_id": 2}'),
    (200, '"[{}]"'),
    (199, '{"customer_id": 1}'),
    (
        399,
        ' [{}, 3, [{"customer_id": 1}], {"customer_id": 7.0}, {"customer_id": "-7"}, {"customer_id": -7}] ',
    ),
    (
        200,
        '[{"customer_id": "0090", "Region": "x", "day": 1}, {"customer_id": 90, "region": "\\u00e9\\n"}]',
    ),
    (
        200,
        '[{"customer_id": 9223372036854775808, "address": "none", "response_id": 5, "": true}]',
    ),
    (
        200,
        '[{"_metadata": 1, "landed_on": 2, "address_city": 3, "a b,;{}()=`": 4, "customer_id": true}]',
    ),
    (
        200,
        '{"a.b": 1, "a": {"b": "two", "empty": {}}, "A": null, "": {"": [1, [2, 3]]}, "response_id": 1e3}',
    ),
    (200, '{"l": ' * 11 + "false" + "}" * 11),
    (200, "{}"),
]

CSV_TEXTS = [
    "",
    '\N{BYTE ORDER MARK}\r\n\nproduct_id\r\n\r\n+5\n \n7.0\n""\n9223372036854775808',
    'list_price,Product_ID,a.b,product_name\n-4.95,x,1e3,"two\r\n\r\nlines, ""quoted"""\n1e3\n"NA",,.5\n,,,,\n',
    "product_id,product_name,category,day,\n90," + "long " * 20_000 + ", Home ,TRUE\n",
]

EDGE_CASE_ROWS = {
    "landed_transactions": [
        (None, None, None, None, None, None, None, None, None, None, MARCH),
        (0, 0, 0, ONE, 1, SKIPPED, SKIPPED, "", " ", "\t", date(2024, 3, 10)),
        (
            -1,
            -1,
            -1,
            Decimal("-0.01"),
            -3,
            BEFORE_1970,
            REPEATED,
            "refunded",
            "web",
            "\N{GRINNING FACE} ",
            JANUARY,
        ),
        (
            BIGGEST,
            BIGGEST,
            90,
            DEAREST,
            2**31 - 1,
            SKIPPED,
            None,
            "pending\n",
            None,
            None,
            MARCH,
        ),
        (SMALLEST, 90, 91, ONE, 2, REPEATED, None, None, None, None, JANUARY),
        (SMALLEST, 91, 91, ONE, 2, None, None, None, None, None, date(2024, 3, 30)),
        (7, 92, 92, ONE, 5, None, REPEATED, None, None, None, JANUARY),
        (
            7,
            92,
            92,
            ONE,
            5,
            datetime(2025, 6, 1),
            SKIPPED,
            None,
            None,
            None,
            date(2024, 3, 29),
        ),
        (
            7,
            92,
            92,
            ONE,
            9,
            datetime(2025, 7, 1),
            REPEATED,
            None,
            None,
            None,
            date(2024, 3, 31),
        ),
        *[
            (
                8,
                1,
                1,
                ONE,
                1,
                SKIPPED,
                SKIPPED,
                "completed",
                "store",
                None,
                date(2024, 3, 11),
            )
        ]
        * 1200,
    ],
    "landed_customers": [
        (None, None, None, None, None, None, APRIL),
        (0, "Zero Person", "007", "zero@mail.test\n", "000-0000", 0, JANUARY),
        (
            BIGGEST,
            "\N{NO-BREAK SPACE}Zero\tPersons ",
            "a=b%2F:c",
            " ZERO@MAIL.TEST\n",
            None,
            0,
            MARCH,
        ),
        (
            90,
            "Zero Pers\N{GRINNING FACE}n",
            " ",
            "\N{GREEK SMALL LETTER ALPHA}@mail.test",
            "0000000",
            404,
            JANUARY,
        ),
        (91, "\N{GRINNING FACE}", "North", "", "", 90, JANUARY),
        (91, "\N{REPLACEMENT CHARACTER}", "South", "", "", 90, JANUARY),
        (92, None, None, None, None, None, JANUARY),
        (92, "Back Again", "", None, None, None, MARCH),
        (92, None, None, None, None, None, APRIL),
    ],
    "landed_products": [
        (None, None, None, None, date(2024, 3, 15)),
        (0, "", "", INF, JANUARY),
        (90, None, "Priceless", -INF, JANUARY),
        (91, "twin", "Home", NAN, JANUARY),
        (91, "twin", "Home", 1.0, JANUARY),
        (92, None, None, NAN, date(2024, 2, 1)),
        (92, None, None, None, MARCH),
    ],
    "warehouse_transactions": [
        (None, None, None, None, None, None, None, SKIPPED),
        (0, 0, 0, ONE, 1, SKIPPED, SKIPPED, datetime(2024, 3, 12)),
        (-1, None, -1, Decimal("-0.01"), -3, BEFORE_1970, REPEATED, REPEATED),
        (-64, 1, 1, Decimal("0.00"), 1, datetime(2030, 1, 1), None, SKIPPED),
        (SMALLEST, 90, 91, ONE, 2, datetime(2031, 1, 1), None, SKIPPED),
    ],
    "transaction_text_rows": [
        (
            -1,
            "007",
            "+7",
            "-0",
            "1.005",
            "2147483648",
            "2024-03-10T02:30:00",
            "2024-02-30",
            MARCH,
        ),
        (
            -2,
            "7",
            "9223372036854775808",
            "7\n",
            "-1.005",
            "\t1",
            "2024-03-10 24:00:00",
            "2024-3-10",
            MARCH,
        ),
        (
            -3,
            " 7 ",
            "\N{ARABIC-INDIC DIGIT SEVEN}",
            "1e2",
            "9999999999999999.995",
            "",
            "2024-02-29",
            " ",
            MARCH,
        ),
        (
            -4,
            "+07",
            None,
            None,
            "1000000.004",
            None,
            "2024-03-10 02:30:00",
            "2024-03-10 23:59:60",
            MARCH,
        ),
    ],
    "customer_api_responses": [
        (-index, "https://api.test/customers", None, FETCHED_AT, *response)
        for index, response in enumerate(API_RESPONSES, 1)
    ],
    "product_csv_files": [
        (-index, "../same/path.csv", FETCHED_AT, text)
        for index, text in enumerate(CSV_TEXTS, 1)
    ],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    for file in Path(source_dir).glob("*.parquet"):
        if file.stem not in EDGE_CASE_ROWS:
            shutil.copyfile(file, target_dir / file.name)
            continue
        table = pq.read_table(file)
        extra_rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS[file.stem]
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            target_dir / file.name,
        )
