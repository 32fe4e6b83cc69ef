"""A table of current customers, kept up to date from a stream of API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.versions import keep_latest
from quayside.retail.tables import CUSTOMER_API_FIELDS
from quayside.sinks.parquet import write_parquet
from quayside.sources.json_responses import split_records
from quayside.storage.scratch import materialize, scratch_scope
from quayside.storage.versioned import LayeredTable
from quayside.streaming.runner import StreamConfig

_RECENCY_ORDER = ["fetched_at", "response_id", "position"]


class CustomerStore:
    """Stores the most recently fetched record for each customer, even if responses arrive out of order.

    API pages contain adjacent IDs, so each range of ``ids_per_range`` IDs maps to one of the
    ``partitions`` and a batch touches only a few of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = 256,
        ids_per_range: int = 65_536,
    ):
        self.spark = spark
        self.path = path
        partition = pmod(floor(col("customer_id") / ids_per_range), lit(partitions))
        deduplicate = partial(
            keep_latest, keys=["customer_id"], order_by=_RECENCY_ORDER
        )
        self.table = LayeredTable(spark, f"{path}/current", partition, deduplicate)

    def follow(self, responses: DataFrame, progress: StreamConfig) -> StreamingQuery:
        """Start a streaming query that upserts each micro-batch of ``responses``."""
        return progress.for_each_batch(responses, self.apply)

    def apply(self, responses: DataFrame, label: str) -> None:
        """Upsert one batch. Rejected responses go to a per-batch folder that is overwritten on replay."""
        fields = [field.of(col("record")) for field in CUSTOMER_API_FIELDS]
        error_cols = ["http_status", "payload", "reason"]
        with scratch_scope(self.spark):
            parsed = materialize(
                split_records(responses).select(*fields, *_RECENCY_ORDER, *error_cols),
                "api-records",
            )
            rejects = parsed.filter(col("reason").isNotNull()).select(
                "response_id", "fetched_at", *error_cols
            )
            write_parquet(rejects, f"{self.path}/rejected/batch={label}")
            records = parsed.dropna(subset="customer_id").drop(*error_cols)
            self.table.merge(records, label)

    def read(self) -> DataFrame:
        """Return the latest record for each customer, with its source response ID and fetch time."""
        return self.table.current().drop("position")

    def read_rejects(self) -> DataFrame:
        """Return the failed and malformed responses with their rejection reasons."""
        return self.spark.read.parquet(f"{self.path}/rejected").drop("batch")
