"""Transform job that builds the curated fact and daily revenue tables from landed feeds."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from quayside.plans.ledger import StageLedger
from quayside.plans.load import load_snapshot
from quayside.plans.run import RunContext
from quayside.retail.model import (
    DAILY_REVENUE_TABLE,
    FACT_TABLE,
    build_curated_daily_revenue,
    build_curated_fact,
)
from quayside.retail.tables import Feeds
from quayside.sinks.parquet import COMPRESSION_OPTIONS, write_parquet
from quayside.sinks.warehouse import Warehouse
from quayside.sources.parquet_files import merge_schemas, read_stored_schemas
from quayside.storage.files import Folder
from quayside.storage.rewrites import PartitionRewriter


def curate_fact(run: RunContext, feeds: Feeds) -> DataFrame:
    """Overwrite ``curated/fact_transactions``, partitioned by region, and return the written table."""
    get_fact_rewriter(run).recover()
    return write_parquet(
        build_curated_fact(feeds, run.time),
        run.path("curated", FACT_TABLE),
        ["region"],
        options=COMPRESSION_OPTIONS,
    )


def read_curated_fact(run: RunContext) -> DataFrame:
    """Read the curated fact with its merged schema. If missing, return an empty DataFrame with only ``region``."""
    paths = [
        path
        for path in [run.path("curated", FACT_TABLE)]
        if Folder(run.spark, path).exists()
    ]
    schema = merge_schemas(read_stored_schemas(run.spark, *paths).values())
    return run.spark.read.schema(schema.add("region", StringType())).parquet(*paths)


def get_fact_rewriter(run: RunContext) -> PartitionRewriter:
    """Return a rewriter that replaces region partitions of the curated fact table in place."""
    return PartitionRewriter(
        run.spark,
        run.path("curated", FACT_TABLE),
        ["region"],
        run.path("rewrites", FACT_TABLE),
    )


def curate(
    run: RunContext,
    feeds: Feeds,
    warehouses: Mapping[str, Warehouse] | None = None,
    load_mode: str = "replace",
) -> dict[str, DataFrame]:
    """Overwrite both curated tables and return them by name. In prod, also load them into ``warehouses``.

    The aggregate is computed from the written fact table, so the two stay consistent and the expensive
    transform runs once. Nothing is validated here; the daily run does that before publishing.

    With ``load_mode="append"``, both tables are appended to earlier loads, once per run timestamp.
    """
    if run.environment == "prod" and not warehouses:
        raise ValueError("a prod run needs a warehouse to load")
    fact_df = curate_fact(run, feeds)
    daily_revenue_df = write_parquet(
        build_curated_daily_revenue(fact_df, run.time),
        run.path("curated", DAILY_REVENUE_TABLE),
    )
    tables = {FACT_TABLE: fact_df, DAILY_REVENUE_TABLE: daily_revenue_df}
    if run.environment == "prod":
        load_id = (
            run.stamp if load_mode == "append" else f"{run.stamp}-{uuid4().hex[:8]}"
        )
        load_snapshot(
            tables,
            warehouses,
            StageLedger(run.spark, run.path("loads", load_id)),
            load_mode,
        )
    return tables
