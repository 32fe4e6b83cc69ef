"""PII erasure for departed customers, preserving all rows and revenue."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from quayside.functions.columns import named
from quayside.operators.lookup import lookup
from quayside.plans.curate import get_fact_rewriter, read_curated_fact
from quayside.plans.run import RunContext
from quayside.retail.model import FACT_TABLE
from quayside.storage.day_folders import LANDED_ON, with_day_partition_columns
from quayside.storage.scratch import materialize, scratch_scope

PII_COLUMNS = {
    "customers": ("customer_name", "email", "phone"),
    FACT_TABLE: ("customer_name",),
}


def find_departed_customers(snapshots_df: DataFrame, cutoff: date) -> DataFrame:
    """Return each non-null ``customer_id`` whose last snapshot is before ``cutoff``, flagged as ``is_departed``."""
    last_seen_df = (
        snapshots_df.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.max(LANDED_ON).alias("last_seen"))
    )
    return last_seen_df.filter(col("last_seen") < cutoff).select(
        "customer_id", lit(True).alias("is_departed")
    )


def erase_departed_customer_pii(
    run: RunContext, cutoff: date, extra_cols: Sequence[str] = ()
) -> dict[str, list]:
    """Set departed customers' PII columns to null in all landed snapshots and the curated fact table.

    ``extra_cols`` lists additional columns to erase where they exist. Only the day and region partitions
    that still contain this PII are rewritten, in place, so no old file retains it. Returns the rewritten
    partitions per dataset. An interrupted run loses no rows, and a rerun completes the erasure.
    Raw responses, rejects, releases, the incremental stores and warehouses are not modified.
    """
    snapshot_rewriter = run.landing.rewrite("customers")
    fact_rewriter = get_fact_rewriter(run)
    snapshot_rewriter.recover()
    fact_rewriter.recover()
    with scratch_scope(run.spark):
        customer_ids_df = run.landing.read("customers", schema="customer_id bigint")
        departed_df = materialize(
            find_departed_customers(customer_ids_df, cutoff), "departed"
        )

        def erase_pii(
            dataset: str,
            df: DataFrame,
            partition_col: str,
            replace_partitions: Callable[[DataFrame], None],
        ) -> list:
            columns = [
                name
                for name in (*PII_COLUMNS[dataset], *extra_cols)
                if name in df.columns
            ]
            return (
                _erase_columns(
                    df, departed_df, columns, partition_col, replace_partitions
                )
                if columns
                else []
            )

        snapshots_df = run.landing.read("customers")
        return {
            "customers": erase_pii(
                "customers",
                snapshots_df,
                LANDED_ON,
                lambda df: snapshot_rewriter.replace(with_day_partition_columns(df)),
            ),
            FACT_TABLE: erase_pii(
                FACT_TABLE, read_curated_fact(run), "region", fact_rewriter.replace
            ),
        }


def _erase_columns(
    df: DataFrame,
    departed_df: DataFrame,
    columns: Sequence[str],
    partition_col: str,
    replace_partitions: Callable[[DataFrame], None],
) -> list:
    flags_df = departed_df.withColumnRenamed("is_departed", "_departed")
    flagged_df = lookup(df, flags_df, "customer_id", skewed_like=df)
    has_pii = greatest(lit(False), *[named(name).isNotNull() for name in columns])
    affected_partitions = [
        value
        for (value,) in flagged_df.filter(col("_departed") & has_pii)
        .select(partition_col)
        .distinct()
        .collect()
    ]
    if affected_partitions:
        redacted_cols = {
            name: when(col("_departed").isNull(), named(name)) for name in columns
        }
        in_affected_partition = col(partition_col).isin(affected_partitions) | (
            col(partition_col).isNull() & lit(None in affected_partitions)
        )
        replace_partitions(
            flagged_df.filter(in_affected_partition)
            .withColumns(redacted_cols)
            .to(df.schema)
        )
    return sorted(affected_partitions, key=str)
