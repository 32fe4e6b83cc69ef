"""Streaming jobs on the transaction feed.

Versions arrive up to a month late and must still be processed, so none of these jobs has a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import named
from quayside.functions.dates import utc_now
from quayside.operators.cleansing import trim_strings
from quayside.plans.refresh import DailyRevenueStore, FactStore
from quayside.retail.model import select_sale_versions
from quayside.session import session_settings
from quayside.sinks.landing import LandingZone
from quayside.sources.delivery import Delivery
from quayside.streaming.runner import StreamConfig

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def land_stream(
    stream: DataFrame, zone: LandingZone, feed: str, progress: StreamConfig
) -> StreamingQuery:
    """Append each row to its landing date partition exactly once, with a manifest entry per batch and date."""
    return progress.for_each_batch(
        stream,
        lambda batch_df, label: zone.append(
            feed, Delivery("stream", batch_df), label, utc_now()
        ),
    )


def cleanse_stream(
    stream: DataFrame, path: str, progress: StreamConfig
) -> StreamingQuery:
    """Trim strings, deduplicate records across all batches, and append them to ``path``.

    The state store holds a SHA-256 digest per record instead of its content, and uses RocksDB so
    that state can exceed executor memory.
    """
    records = trim_strings(stream.drop("landed_on"))
    record_json = to_json(
        array(*[named(name).cast("string") for name in records.columns])
    )
    deduplicated = records.withColumn(
        "_digest", unhex(sha2(record_json, 256))
    ).dropDuplicates(["_digest"])
    with session_settings(stream.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return progress.start(
            deduplicated.drop("_digest")
            .writeStream.format("parquet")
            .option("path", path)
        )


def upsert_stream(
    stream: DataFrame, store: FactStore | DailyRevenueStore, progress: StreamConfig
) -> StreamingQuery:
    """Upsert into the fact table, or the fact and daily revenue tables. Older versions never overwrite newer ones."""
    return progress.for_each_batch(select_sale_versions(stream), store.apply)
