"""Writers for plain Parquet datasets and catalog tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quayside.functions.columns import quoted

# Writer options for tables with many repeated strings. Past the default 1 MB dictionary, Parquet uses plain encoding.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(4 << 20),
}


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    rebalance: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` with save mode overwrite, append, ignore or error, and return the stored dataset.

    Partition overwrite is always static, regardless of the session default. Partition columns should
    have low cardinality: rows are not shuffled, so a skewed value is written by all tasks.
    They keep their types when read back, but an empty string partition value becomes null.

    ``rebalance`` adds a shuffle to produce fewer, evenly sized files; skewed partitions are still split.
    ``options`` are passed to the Parquet writer.
    """
    output_df = df.hint("rebalance", *partition_by) if rebalance else df
    writer = output_df.write.mode(mode).options(**(options or {}))
    writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(quoted, df.columns))
    )


def register_table(
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    partition_by: Sequence[str] = (),
) -> str:
    """Save ``df`` as a catalog table, overwriting any existing one, and return its qualified name.

    The database is created at ``location`` if it does not exist.
    """
    df.sparkSession.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :path",
        {"path": location},
    )
    qualified_name = f"{quoted(database)}.{quoted(table)}"
    writer = df.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
    writer.options(
        path=f"{location}/{table}", partitionOverwriteMode="static"
    ).saveAsTable(qualified_name)
    return qualified_name
