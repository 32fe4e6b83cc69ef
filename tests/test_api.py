"""Tests for fetching and flattening JSON. All endpoints and responses are mocked, so no sockets are opened."""

import io
import json
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from quayside.quality.api_health import find_pages_with_failures
from quayside.queries import ingestion
from quayside.retail.tables import SCHEMAS
from quayside.sources import http_pages
from quayside.sources.http_pages import (
    FetchError,
    fetch_pages,
    build_page_requests,
    with_retries,
)
from quayside.sources.json_responses import flatten_objects, pivot_leaves
from tests.brute_force import json_leaves
from tests.support import assert_rows, run_sql

RESPONSE_SCHEMA = (
    "response_id bigint, fetched_at timestamp_ntz, http_status int, payload string"
)


def test_flattened_leaves_match_reference_parser(spark, folder):
    responses_sql = "SELECT response_id, payload FROM customer_api_responses WHERE http_status BETWEEN 200 AND 399"
    expected = [
        (response_id, *leaf)
        for response_id, payload in run_sql(responses_sql, folder)
        for leaf in json_leaves(payload or "")
    ]
    assert_rows(ingestion.json_flatten(spark, folder), expected)


def test_pivot_creates_one_typed_column_per_path(table, run):
    payloads = [
        '{"a": {"n": 1, "ok": true}, "name": "x"}',
        '{"a": {"n": 2.5}, "Name": "y", "tags": [1]}',
    ]
    responses_df = table(
        RESPONSE_SCHEMA,
        *[
            (response_id, run.time, 200, payload)
            for response_id, payload in enumerate(payloads)
        ],
    )
    assert [
        row.asDict()
        for row in sorted(pivot_leaves(flatten_objects(responses_df)).collect())
    ] == [
        {
            "response_id": 0,
            "a.n": 1.0,
            "a.ok": True,
            "Name": None,
            "name_2": "x",
            "tags": None,
        },
        {
            "response_id": 1,
            "a.n": 2.5,
            "a.ok": None,
            "Name": "y",
            "name_2": None,
            "tags": "[1]",
        },
    ]


def test_page_is_missing_only_if_every_attempt_failed(table, run):
    attempts = [
        (1, 429, "{}"),
        (1, 200, "[]"),
        (2, None, None),
        (2, 200, "[{"),
        (3, 200, "[]"),
    ]
    rows = [
        (response_id, "crm", page, run.time, *response)
        for response_id, (page, *response) in enumerate(attempts)
    ]
    assert_rows(
        find_pages_with_failures(table(SCHEMAS["customer_api_responses"], *rows)).drop(
            "fetch_date", "endpoint"
        ),
        [
            (1, 2, 1, "refused with status 429", False),
            (2, 2, 2, "not valid JSON", True),
        ],
    )


def test_failed_fetch_raises_and_retry_requests_only_failed_pages(spark, run, tmp_path):
    call_log = tmp_path / "calls.log"

    def make_transport(is_healthy):
        def get(request, timeout):
            with call_log.open("a") as log:
                log.write(f"{request['url']} {timeout}\n")
            if not is_healthy and request["request_id"] == 3:
                raise TimeoutError
            return (
                (200, "[]")
                if is_healthy or request["request_id"] == 1
                else (500, "down")
            )

        return get

    requests_df = build_page_requests(
        spark, "https://api.test/v1?k=1", {"q": "a&b c"}, pages=3
    )
    path = run.path("raw")
    with pytest.raises(FetchError, match=r"500 \(1\), no answer \(1\)"):
        fetch_pages(requests_df, path, run.time, make_transport(False), connections=2)
    responses_df = fetch_pages(
        requests_df, path, run.time, make_transport(True), connections=2
    )
    assert_rows(
        responses_df.select("response_id", "http_status", "payload"),
        [(page, 200, "[]") for page in (1, 2, 3)],
    )
    expected_calls = [
        f"https://api.test/v1?k=1&page={page}&q=a%26b+c 30" for page in (1, 2, 2, 3, 3)
    ]
    assert sorted(call_log.read_text().splitlines()) == expected_calls


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [([TimeoutError(), 429, 200], 200), ([500, 502, 503, 200], 503), ([404, 200], 404)],
)
def test_only_transient_errors_are_retried(outcomes, expected):
    remaining = iter(outcomes)

    def get(request, timeout):
        outcome = next(remaining)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome, ""

    assert with_retries(get, pause_seconds=0)({}, 30)[0] == expected


def test_http_transport_sends_headers_and_returns_error_bodies(monkeypatch):
    def fake_urlopen(request, timeout):
        assert not request.headers, "these would follow a redirect to another host"
        body = io.BytesIO(
            f"{request.get_header('Accept')} {timeout} \N{SNOWMAN}".encode()
        )
        if request.full_url.endswith("missing"):
            raise HTTPError(request.full_url, 404, "Not Found", Message(), body)
        return addinfourl(body, Message(), request.full_url, 200)

    monkeypatch.setattr(http_pages, "urlopen", fake_urlopen)
    get = http_pages.http_transport({"Accept": "application/json"})
    assert get({"url": "https://api.test/found"}, 30) == (
        200,
        "application/json 30 \N{SNOWMAN}",
    )
    assert get({"url": "https://api.test/missing"}, 5) == (
        404,
        "application/json 5 \N{SNOWMAN}",
    )
