"""Deduplication, change feeds and upserts for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, row_number, struct, when

from quayside.functions.columns import quoted


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by``, then ``tie_breakers``.

    Null keys are grouped like any other value, and nulls sort lowest. By default all remaining columns
    break ties, in schema order, so the result never depends on input order.

    This uses an aggregate rather than a window. Partial aggregation runs before the shuffle,
    so even a heavily skewed key shuffles only one row per task.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    sort_cols = [*order_by, *(other_cols if tie_breakers is None else tie_breakers)]
    payload_cols = [name for name in other_cols if name not in sort_cols]
    sort_key = struct(*map(quoted, sort_cols))
    latest = (
        max_by(struct(*map(quoted, sort_cols + payload_cols)), sort_key)
        if payload_cols
        else F.max(sort_key)
    )
    latest_df = df.groupBy(*map(quoted, keys)).agg(latest.alias("_latest"))
    return latest_df.select("*", "_latest.*").selectExpr(*map(quoted, df.columns))


def daily_states(df: DataFrame, key: str, version_col: str, date_col: str) -> DataFrame:
    """Return the latest row per key and arrival day, dropping stale versions that arrived late.

    Rows are first deduplicated by key and day, so window partitions are bounded by the number of days.
    """
    window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keep_latest(df, [key, date_col], [version_col])
        .withColumn("_newest", F.max(version_col).over(window))
        .filter(col(version_col).eqNullSafe(col("_newest")))
        .drop("_newest")
    )


def filter_changed_rows(
    df: DataFrame, key: str, date_col: str, tracked: Sequence[str]
) -> DataFrame:
    """Keep each key's first row and rows where a tracked column changed. Expects one row per key and day."""
    values = struct(*tracked)
    return (
        df.withColumn(
            "_before", lag(values).over(Window.partitionBy(key).orderBy(date_col))
        )
        .filter(~values.eqNullSafe(col("_before")))
        .drop("_before")
    )


def build_change_feed(
    df: DataFrame, key: str, version_col: str, date_col: str, tracked: Sequence[str]
) -> DataFrame:
    """Return a numbered insert or update event for each key and day on which a tracked column changed."""
    changes_df = filter_changed_rows(
        daily_states(df, key, version_col, date_col), key, date_col, tracked
    )
    change_no = row_number().over(Window.partitionBy(key).orderBy(date_col))
    action = when(col("change_no") == 1, "insert").otherwise("update")
    return changes_df.withColumn("change_no", change_no).select(
        key, date_col, "change_no", action.alias("action"), *tracked
    )


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    version_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, setting ``action`` to inserted, updated or kept.

    Both inputs must have one row per non-null key. An update applies if it is not older than
    the target row and differs in any of ``compare_cols``.
    """
    value_cols = [name for name in target_df.columns if name != key]
    old, new = col("_old"), col("_new")
    is_same_or_newer = old[version_col].isNull() | (
        new[version_col] >= old[version_col]
    )
    has_changed = struct(*[old[name] for name in compare_cols]) != struct(
        *[new[name] for name in compare_cols]
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNotNull() & is_same_or_newer & has_changed, "updated")
        .otherwise("kept")
    )
    return (
        target_df.select(key, struct(*value_cols).alias("_old"))
        .join(updates_df.select(key, struct(*value_cols).alias("_new")), key, "full")
        .withColumn("action", action)
        .withColumn("_row", when(col("action") == "kept", old).otherwise(new))
        .select(key, "_row.*", "action")
    )
