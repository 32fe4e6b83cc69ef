"""Download and read CSV files from HTTP(S) URLs.

Executors stream each response body to shared storage in line-aligned blocks, so no file has to fit in
memory and nothing is downloaded twice. The blocks are then parsed the same way as a local file.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from http.client import HTTPException, IncompleteRead
from itertools import count
from typing import Any, BinaryIO
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.csv_files import validate_records, build_delivery
from quayside.sources.csv_records import (
    MAX_WHOLE_FILE_BYTES,
    extract_records_from_blocks,
)
from quayside.sources.delivery import Delivery
from quayside.sources.http_pages import TIMEOUT_SECONDS, FetchError, redact_url
from quayside.storage.day_folders import LANDED_ON
from quayside.storage.scratch import materialize_and_measure
from quayside.workers import ship_package

# Takes a request row and a timeout. Returns the response body as a stream, or raises OSError.
type Opener = Callable[[Mapping[str, Any], float], BinaryIO]

_ORIGIN_COLUMNS = ["file_id", "source", LANDED_ON]
_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "source": pa.string(),
        LANDED_ON: pa.date32(),
        "block": pa.int64(),
        "is_last": pa.bool_(),
        "content": pa.binary(),
        "failure": pa.string(),
    }
)


def open_address(request: Mapping[str, Any], timeout: float) -> BinaryIO:
    """Send an HTTP GET to the request's ``address``, raising on an error status."""
    return urlopen(request["address"], timeout=timeout)


def fetch_csv_delivery(
    requests_df: DataFrame,
    source: str,
    schema: StructType | str | None = None,
    opener: Opener = open_address,
    max_connections: int = 8,
    block_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> Delivery:
    """Download and parse CSV files. Each request has a unique ``file_id``, an ``address`` and ``landed_on``.

    If any download fails, :class:`FetchError` is raised and no delivery is produced. The delivery's
    ``files`` reports ``downloaded_bytes``, ``record_count`` and ``rejected_count`` per file. URLs
    are stored without their query string, which may contain a signature.
    """
    blocks_df, has_multi_block_files = _download(
        requests_df, opener, max_connections, block_bytes
    )
    text_df = blocks_df.select(
        *_ORIGIN_COLUMNS,
        "block",
        "is_last",
        col("content").cast("string").alias("value"),
    )
    records_df = extract_records_from_blocks(
        text_df.withColumn("file", col("file_id")), has_multi_block_files
    )
    validated_df, days = validate_records(
        records_df.withColumn("file", col("source")), schema, ["file", *_ORIGIN_COLUMNS]
    )
    outcomes_df = validated_df.select(
        *_ORIGIN_COLUMNS, col("row").isNotNull().alias("landed"), "reason"
    )
    sizes_df = blocks_df.select(*_ORIGIN_COLUMNS, length("content").alias("size"))
    grouped_by_file = outcomes_df.unionByName(
        sizes_df, allowMissingColumns=True
    ).groupBy(_ORIGIN_COLUMNS)
    file_stats_df = grouped_by_file.agg(
        F.sum("size").alias("downloaded_bytes"),
        count_if("landed").alias("record_count"),
        F.count("reason").alias("rejected_count"),
    )
    return replace(build_delivery(validated_df, source, days), files=file_stats_df)


def _download(
    requests_df: DataFrame, opener: Opener, max_connections: int, block_bytes: int
) -> tuple[DataFrame, bool]:
    """Download all files and return the materialized blocks and whether any file has more than one."""

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for request in (request for batch in batches for request in batch.to_pylist()):
            for block in _download_blocks(request, opener, block_bytes):
                buffer.append(
                    request | {"source": redact_url(request["address"])} | block
                )
                buffered_bytes += len(block["content"])
                if buffered_bytes >= block_bytes:
                    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)

    ship_package(requests_df.sparkSession)
    blocks_df = requests_df.repartition(max_connections, "file_id").mapInArrow(
        download_partition, from_arrow_schema(_BLOCK_SCHEMA)
    )
    metrics = struct(F.min(concat("source", lit(": "), "failure")), F.max("block") > 0)
    blocks_df, (failure, has_multi_block_files) = materialize_and_measure(
        blocks_df, "downloads", metrics
    )
    if failure:
        raise FetchError(
            f"a download failed: {failure}",
            blocks_df.dropna(subset="failure").select(*_ORIGIN_COLUMNS, "failure"),
        )
    return blocks_df, bool(has_multi_block_files)


def _download_blocks(
    request: Mapping[str, Any], opener: Opener, block_bytes: int
) -> Iterator[dict[str, Any]]:
    try:
        with opener(request, TIMEOUT_SECONDS) as body:
            next_content = body.read(block_bytes) + body.readline()
            for block_index in count():
                content, next_content = (
                    next_content,
                    body.read(block_bytes) + body.readline(),
                )
                yield {
                    "block": block_index,
                    "is_last": not next_content,
                    "content": content,
                }
                if not next_content:
                    break
            # Reading a response in blocks does not raise on truncation, so check for missing bytes.
            if missing_bytes := getattr(body, "length", None):
                raise IncompleteRead(b"", missing_bytes)
    except (OSError, HTTPException) as error:
        yield {
            "content": b"",
            "failure": (
                f"status {error.code}"
                if hasattr(error, "code")
                else type(error).__name__
            ),
        }
