"""Diffs and SCD Type 2 history derived from periodic full snapshots of a dimension.

Rows are first deduplicated by key and day, so window partitions and broadcasts are bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    first,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from quayside.functions.columns import changed_fields, nan_to_null
from quayside.operators.versions import filter_changed_rows, keep_latest


def snapshot_diff(
    snapshots_df: DataFrame, key: str, day: str, tracked: Sequence[str]
) -> DataFrame:
    """Return the keys added, removed or changed in each snapshot relative to the previous one."""
    dates_df = (
        snapshots_df.select(day)
        .distinct()
        .withColumn("_next_snapshot", lead(day).over(Window.orderBy(day)))
    )
    window = Window.partitionBy(key).orderBy(day)
    values = struct(*tracked)
    previous_values = col("_before")
    next_snapshot_date = col("_next_snapshot")
    in_previous_snapshot = lag(next_snapshot_date).over(window) == col(day)
    comparison_df = (
        _deduplicate_snapshots(snapshots_df, key, day, tracked)
        .join(broadcast(dates_df), day)
        .withColumn("_before", when(in_previous_snapshot, lag(values).over(window)))
        .withColumn("_vanishes", ~next_snapshot_date.eqNullSafe(lead(day).over(window)))
    )
    upsert_event = struct(
        col(day),
        when(previous_values.isNull(), "added")
        .when(previous_values != values, "changed")
        .alias("change"),
        *tracked,
        when(
            previous_values.isNotNull(),
            changed_fields(previous_values, values, tracked),
        ).alias("changed_columns"),
    )
    delete_event = struct(
        next_snapshot_date.alias(day),
        when(col("_vanishes"), "removed").alias("change"),
        *[lit(None).alias(name) for name in (*tracked, "changed_columns")],
    )
    return (
        comparison_df.select(key, inline(array(upsert_event, delete_event)))
        .filter(col("change").isNotNull())
        .select(day, key, "change", *tracked, "changed_columns")
    )


def build_scd2_history(
    snapshots_df: DataFrame, key: str, day: str, tracked: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a key's tracked columns were unchanged.

    ``valid_to`` is exclusive and null for the current version. A key missing from a snapshot keeps
    its version open, and reverting to earlier values creates a new version.
    """
    return _build_validity_periods(
        _build_candidate_versions(snapshots_df, key, day, tracked), key, tracked
    )


def merge_scd2_history(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    key: str,
    day: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Merge newer snapshots into an SCD Type 2 history. Snapshots it already covers have no effect.

    Closed versions pass through unchanged; only current versions are shuffled.
    """
    current_df = history_df.filter("is_current").drop("valid_to", "is_current")
    current_valid_from = F.max(when(col("version_no").isNotNull(), col("valid_from")))
    is_newer = col("_since").isNull() | (col("valid_from") > col("_since"))
    candidates_df = (
        current_df.unionByName(
            _build_candidate_versions(snapshots_df, key, day, tracked)
        )
        .withColumn("_since", current_valid_from.over(Window.partitionBy(key)))
        .filter(col("version_no").isNotNull() | is_newer)
    )
    return history_df.filter(~col("is_current")).unionByName(
        _build_validity_periods(candidates_df, key, tracked)
    )


def _deduplicate_snapshots(
    snapshots_df: DataFrame, key: str, day: str, tracked: Sequence[str]
) -> DataFrame:
    normalized_df = snapshots_df.select(
        key, day, *[nan_to_null(snapshots_df, name).alias(name) for name in tracked]
    )
    return keep_latest(normalized_df.filter(col(key).isNotNull()), [key, day], tracked)


def _build_candidate_versions(
    snapshots_df: DataFrame, key: str, day: str, tracked: Sequence[str]
) -> DataFrame:
    deduplicated_df = _deduplicate_snapshots(
        snapshots_df, key, day, tracked
    ).withColumnRenamed(day, "valid_from")
    return deduplicated_df.withColumn("version_no", lit(None).cast("int"))


def _build_validity_periods(
    candidates_df: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy("valid_from")
    first_version_no = coalesce(first("version_no").over(window), lit(1))
    versions_df = filter_changed_rows(candidates_df, key, "valid_from", tracked).select(
        key,
        (first_version_no + row_number().over(window) - 1).alias("version_no"),
        *tracked,
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )
    return versions_df.withColumn("is_current", col("valid_to").isNull())
