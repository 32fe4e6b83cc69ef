"""Streaming monitors: data quality metrics over sliding windows, and confirmation of warehouse loads."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import hours_interval, week_start
from quayside.retail.model import AMOUNT_RANGE_RULE
from quayside.session import session_settings
from quayside.storage.versioned import LayeredTable, VersionedTable
from quayside.streaming.runner import StreamConfig

_SLIDE_HOURS = 6
_PERIOD_HOURS = 24
_VERSION_KEY = ["transaction_id", "updated_at"]
# Rows are partially aggregated before the shuffle, so state per time slot stays small at any volume.
_STATE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "4"}


def watch_quality(
    transactions: DataFrame,
    table: VersionedTable,
    progress: StreamConfig,
    threshold: Fraction = Fraction(5, 100),
) -> StreamingQuery:
    """Maintain failure counts in ``table`` over 24-hour windows of ``updated_at`` that slide every six hours.

    Each row is counted once, in its six-hour slot, and the slots are rolled up into windows. The
    state is only four rows per day, so late data never has to be dropped. Rows with a null timestamp
    form a window with a null start.
    """
    null_key = (
        col("transaction_id").isNull()
        | col("customer_id").isNull()
        | col("product_id").isNull()
    )
    bad_amount = AMOUNT_RANGE_RULE.broken(transactions)
    hour = F.hour("updated_at")
    slot = to_date("updated_at").cast("timestamp_ntz") + hours_interval(
        hour - hour % _SLIDE_HOURS
    )
    slot_counts = transactions.groupBy(slot.alias("slot")).agg(
        count("*").alias("total_count"),
        count_if(null_key).alias("null_keys"),
        count_if(bad_amount).alias("bad_amounts"),
        count_if(null_key | bad_amount).alias("failed_count"),
    )

    def write_window_metrics(batch_df: DataFrame, label: str) -> None:
        starts = array_distinct(
            array(
                *[
                    col("slot") - hours_interval(n)
                    for n in range(0, _PERIOD_HOURS, _SLIDE_HOURS)
                ]
            )
        )
        windows = batch_df.withColumn("window_start", explode(starts)).groupBy(
            "window_start"
        )
        windows = windows.agg(
            *[F.sum(name).alias(name) for name in slot_counts.columns[1:]]
        )
        alert = (
            col("failed_count") * threshold.denominator
            > col("total_count") * threshold.numerator
        )
        table.write(windows.withColumn("alert", alert), label)

    with session_settings(transactions.sparkSession, _STATE_PARTITIONS_CONF):
        return progress.for_each_batch(slot_counts, write_window_metrics, "complete")


class LoadConfirmation:
    """Tracks whether the warehouse loaded each landed version within ``deadline_hours`` of its landing date.

    A load may be reported long before or after its landing, so a stream-stream join would need
    unbounded state. Instead, both streams upsert into a table with one row per version.
    """

    def __init__(self, spark: SparkSession, path: str, deadline_hours: int = 48):
        self.deadline_hours = deadline_hours
        self.table = LayeredTable(spark, path, week_start("updated_at"), self._judge)

    def follow(
        self, landings: DataFrame, loads: DataFrame, progress: StreamConfig
    ) -> StreamingQuery:
        """Start a streaming query that updates the stored outcomes whenever either stream has new data."""
        landed = landings.select(
            *_VERSION_KEY, col("landed_on").alias("first_landed_on")
        )
        loaded = loads.select(*_VERSION_KEY, col("loaded_at").alias("first_loaded_at"))
        events = landed.unionByName(loaded, allowMissingColumns=True).dropna(
            subset=_VERSION_KEY
        )
        return progress.for_each_batch(events, self.table.merge)

    def read(self) -> DataFrame:
        """Return the ``outcome`` of each landed version: on_time, late or not_loaded."""
        return self.table.current().dropna(subset="first_landed_on")

    def _judge(self, events: DataFrame) -> DataFrame:
        landed = F.min("first_landed_on")
        loaded = F.min("first_loaded_at")
        deadline = landed.cast("timestamp_ntz") + hours_interval(self.deadline_hours)
        outcome = (
            when(loaded.isNull(), "not_loaded")
            .when(loaded < deadline, "on_time")
            .when(loaded >= deadline, "late")
        )
        return events.groupBy(*_VERSION_KEY).agg(
            landed.alias("first_landed_on"),
            loaded.alias("first_loaded_at"),
            outcome.alias("outcome"),
        )
