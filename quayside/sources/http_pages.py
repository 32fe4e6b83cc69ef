"""Fetch API pages on the executors and persist every raw response.

Responses are stored before parsing, because a lazy plan that fetched on demand would call
the API again for every action.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    map_entries,
    nullif,
    sort_array,
    transform,
    url_encode,
    when,
)

from quayside.functions.dates import timestamp_ntz_literal
from quayside.sources.json_responses import is_http_success
from quayside.storage.versioned import VersionedTable

TIMEOUT_SECONDS = 30
_RESPONSES_PER_BATCH = 32

# Takes a request row and a timeout. Returns the status and body, or raises OSError if there is no response.
type Transport = Callable[[Mapping[str, Any], float], tuple[int, str | None]]


class FetchError(RuntimeError):
    """Raised when requests get an error status or no response. ``responses`` holds all stored responses."""

    def __init__(self, message: str, responses: DataFrame):
        super().__init__(message)
        self.responses = responses


def http_transport(headers: Mapping[str, str] | None = None) -> Transport:
    """Return an HTTP GET transport with fixed headers, which are not forwarded on redirects.

    Pass credentials in the headers, since URLs are stored with the responses.
    """

    def get(request: Mapping[str, Any], timeout: float) -> tuple[int, str]:
        http_request = Request(request["url"])
        for name, value in (headers or {}).items():
            http_request.add_unredirected_header(name, value)
        try:
            response = urlopen(http_request, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )

    return get


def with_retries(
    transport: Transport, max_attempts: int = 3, pause_seconds: float = 1.0
) -> Transport:
    """Wrap ``transport`` to retry connection failures, rate limits and server errors with exponential backoff."""

    def get(request: Mapping[str, Any], timeout: float) -> tuple[int, str | None]:
        for attempt in range(max_attempts - 1):
            with suppress(OSError, HTTPException):
                status, body = transport(request, timeout)
                if status != 429 and status < 500:
                    return status, body
            time.sleep(pause_seconds * 2**attempt)
        return transport(request, timeout)

    return get


def redact_url(url: str) -> str:
    """Strip the user info, query and fragment from ``url`` for use in manifests and logs."""
    parts = urlsplit(url)
    return parts._replace(
        netloc=parts.netloc.rpartition("@")[2], query="", fragment=""
    ).geturl()


def build_page_requests(
    spark: SparkSession,
    endpoint: str,
    params: Mapping[str, str] | None = None,
    pages: int | None = None,
) -> DataFrame:
    """Build a single request or, if ``pages`` is given, one per page with a 1-based ``page`` query parameter."""
    pairs = [lit(str(item)) for pair in (params or {}).items() for item in pair]
    if pages is not None:
        pairs += [lit("page"), col("id").cast("string")]
    return spark.range(1, (1 if pages is None else pages) + 1).select(
        col("id").alias("request_id"),
        lit(endpoint).alias("endpoint"),
        create_map(*pairs).cast("map<string,string>").alias("params"),
    )


def build_request_url(endpoint: Column, params: Column) -> Column:
    """Append the ``params`` map to ``endpoint`` as a sorted, URL-encoded query string, omitting null values."""
    entries = sort_array(map_entries(params))
    pairs = transform(
        entries,
        lambda p: concat(url_encode(p["key"]), lit("="), url_encode(p["value"])),
    )
    separator = when(endpoint.contains("?"), "&").otherwise("?")
    return coalesce(
        concat(endpoint, separator, nullif(array_join(pairs, "&"), lit(""))), endpoint
    )


def fetch_pages(
    requests: DataFrame,
    path: str,
    fetched_at: datetime,
    transport: Transport | None = None,
    connections: int = 8,
    timeout: float = TIMEOUT_SECONDS,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Fetch ``requests`` into the table at ``path`` and return it, with one response per request.

    Each request has a unique ``request_id``, which becomes the ``response_id``, an ``endpoint`` and
    a ``params`` map. If any request fails, :class:`FetchError` is raised after all responses are
    stored, and a rerun retries only the requests that have not succeeded.

    ``connections`` sets the number of tasks, which limits the number of concurrent API requests.
    ``passthrough_columns`` lists request columns to store with the responses.
    """
    transport = transport or with_retries(http_transport())
    stored_columns = ["request_id", "url", *passthrough_columns]

    def send_request(request: Mapping[str, Any]) -> tuple[int | None, str | None]:
        try:
            return transport(request, timeout)
        except (OSError, HTTPException):
            return None, None

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                request_batch = batch.slice(start, _RESPONSES_PER_BATCH)
                statuses, bodies = zip(
                    *map(
                        send_request, request_batch.to_pylist(maps_as_pydicts="strict")
                    ),
                    strict=True,
                )
                response_batch = request_batch.select(stored_columns).append_column(
                    "http_status", pa.array(statuses, pa.int32())
                )
                yield response_batch.append_column(
                    "payload", pa.array(bodies, pa.string())
                )

    attempt = f"attempt-{len(VersionedTable(requests.sparkSession, path).labels()) + 1}"
    has_succeeded = is_http_success(col("http_status"))
    partition = when(has_succeeded, attempt).otherwise("failed")
    # Responses are nondeterministic on retry, so there must be no shuffle between the fetch and the write.
    response_table = VersionedTable(
        requests.sparkSession, path, partition, rebalance=False
    )
    if response_table.labels():
        succeeded_ids = (
            response_table.read()
            .filter(has_succeeded)
            .select(col("response_id").alias("request_id"))
        )
        requests = requests.join(succeeded_ids, "request_id", "left_anti")
    requests = requests.withColumn(
        "url", build_request_url(col("endpoint"), col("params"))
    )
    responses = (
        requests.repartition(connections, "request_id")
        .mapInArrow(
            fetch,
            f"{requests.select(stored_columns).schema.toDDL()}, http_status int, payload string",
        )
        .withColumnRenamed("request_id", "response_id")
        .withColumn("fetched_at", timestamp_ntz_literal(fetched_at))
    )
    response_table.write(responses, attempt, partitions=[attempt, "failed"])
    return _raise_on_failed_responses(response_table.read())


def _raise_on_failed_responses(responses: DataFrame) -> DataFrame:
    status = col("http_status")
    failures = (
        responses.filter(~is_http_success(status)).groupBy(status).count().collect()
    )
    if failures:
        summary = ", ".join(
            sorted(f"{code or 'no answer'} ({count})" for code, count in failures)
        )
        raise FetchError(f"requests failed: {summary}", responses)
    return responses
