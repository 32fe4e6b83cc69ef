"""Named streaming jobs, each writing to its standard location in the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.refresh import get_daily_revenue_store, get_fact_store
from quayside.plans.run import RunContext
from quayside.retail.tables import SCHEMAS, Feeds
from quayside.storage.versioned import VersionedTable
from quayside.streaming.customers import CustomerStore
from quayside.streaming.monitoring import LoadConfirmation, watch_quality
from quayside.streaming.runner import StreamConfig, stream_files
from quayside.streaming.transactions import cleanse_stream, land_stream, upsert_stream

STREAMING_JOBS = ("land", "cleanse", "revenue", "quality", "customers", "confirm-loads")


def start_job(
    run: RunContext, job: str, input_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume a job on the Parquet files arriving in ``<input_dir>/<raw table name>``."""

    def read_stream(table: str = "landed_transactions") -> DataFrame:
        return stream_files(run.spark, f"{input_dir}/{table}", SCHEMAS[table])

    config = StreamConfig(run.path("progress", job), trigger_interval)
    match job:
        case "land":
            return land_stream(read_stream(), run.landing, "transactions", config)
        case "cleanse":
            return cleanse_stream(
                read_stream(), run.path("curated", "distinct_transactions"), config
            )
        case "revenue":
            return upsert_stream(
                read_stream(),
                get_daily_revenue_store(run, Feeds.in_zone(run.landing)),
                config,
            )
        case "quality":
            metrics_table = VersionedTable(
                run.spark, run.path("reports", "quality_periods")
            )
            return watch_quality(read_stream(), metrics_table, config)
        case "customers":
            return _customers(run).follow(read_stream("customer_api_responses"), config)
        case "confirm-loads":
            return _get_load_confirmation(run).follow(
                read_stream(), read_stream("warehouse_transactions"), config
            )
    raise ValueError(f"the job must be one of {', '.join(STREAMING_JOBS)}, not '{job}'")


def compact_stores(run: RunContext) -> dict[str, list[str]]:
    """Compact the layers appended by refreshes and streams, and return the rewritten partitions per store."""
    stores = {
        "facts": get_fact_store(run),
        "customers": _customers(run),
        "load_confirmation": _get_load_confirmation(run),
    }
    return {name: store.table.fold() for name, store in stores.items()}


def _customers(run: RunContext) -> CustomerStore:
    return CustomerStore(run.spark, run.path("state", "customers"))


def _get_load_confirmation(run: RunContext) -> LoadConfirmation:
    return LoadConfirmation(run.spark, run.path("reports", "load_confirmation"))
