"""Size estimation and skew detection for choosing join and partitioning strategies."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, inline, lit, struct

from quayside.functions.columns import named


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, derived from its source file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame in a join."""
    return estimated_bytes(df) <= broadcast_threshold(df)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work, unless the DataFrame is large enough to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * _get_sql_conf(df).filesMaxPartitionBytes()
        else df
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find non-null values that occur in about ``min_fraction`` of all rows or more, in one scan.

    A fixed-size frequent-items sketch estimates each column's frequencies to within ``min_fraction / 20``.
    No value at ``min_fraction`` is missed, and none under 85% of it is reported. The columns must have a
    common type.
    """
    sketches = [
        struct(
            lit(name).alias("column_name"),
            _approx_top_k(name, min_fraction).alias("top"),
        )
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("total_rows"), array(*sketches).alias("sketches"))
        .select("total_rows", inline("sketches"))
        .select(
            "column_name",
            inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") >= 0.9 * min_fraction * col("total_rows"))
        )
    )


def collect_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> dict[str, list]:
    """Collect up to ``1.2 / min_fraction`` hot keys per column. Unlike :func:`find_hot_keys`, types may differ."""
    total_rows, *top_k_lists = df.agg(
        F.count("*"), *[_approx_top_k(name, min_fraction) for name in columns]
    ).first()
    return {
        name: [
            value
            for value, count in top_k
            if value is not None and count >= 0.9 * min_fraction * total_rows
        ]
        for name, top_k in zip(columns, top_k_lists, strict=True)
    }


def _approx_top_k(column: str, min_fraction: float) -> Column:
    return call_function(
        "approx_top_k",
        named(column),
        lit(ceil(2 / min_fraction)),
        lit(ceil(100 / min_fraction)),
    )


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
