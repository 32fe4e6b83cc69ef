"""Command-line interface. Each job prints a JSON report and exits with status 1 if the data must not be used.

Arguments can be stored in a per-environment file and passed as @FILE. Credentials are read from
environment variables: QUAYSIDE_NAME_USER and QUAYSIDE_NAME_PASSWORD for the database called NAME
(SOURCE for the source system, CONNECTOR for a warehouse connector), and
QUAYSIDE_API_AUTHORIZATION for an API.
"""

import logging
import os
import shlex
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.dates import utc_now
from quayside.plans.curate import curate
from quayside.plans.daily import STAGES, DailyRun
from quayside.plans.erase import erase_departed_customer_pii
from quayside.plans.ingest import (
    ApiSource,
    csv_source,
    ingest_api,
    ingest_csv,
    ingest_database,
)
from quayside.plans.load import LOAD_MODES, append_new_sales, merge_sales
from quayside.plans.refresh import refresh_daily_revenue
from quayside.plans.run import ENVIRONMENTS, RunContext
from quayside.plans.verify import reconcile, validate_dataset, validate_suites
from quayside.quality.gate import QualityGateError, QualityReport
from quayside.retail.model import QUALITY_GATE_RULES
from quayside.retail.tables import (
    CUSTOMER_API_FIELDS,
    PRODUCT_SCHEMA,
    TRANSACTION_SCHEMA,
    Feeds,
)
from quayside.session import build_session
from quayside.sinks.parquet import write_parquet
from quayside.sinks.warehouse import ConnectorWarehouse, Warehouse, get_warehouse
from quayside.sources.extracts import database_delivery
from quayside.sources.http_pages import (
    FetchError,
    Transport,
    http_transport,
    with_retries,
)
from quayside.storage.database import Database
from quayside.storage.files import to_json
from quayside.storage.versioned import VersionedTable
from quayside.streaming.jobs import STREAMING_JOBS, compact_stores, start_job


class JobResult(NamedTuple):
    """A job's report and whether its data is safe to use."""

    report: Any
    is_good: bool = True


type Job = Callable[[RunContext, Namespace], JobResult]
type Option = tuple[str, dict[str, Any]]

_COMMANDS: dict[str, tuple[Job, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = spark or build_session(f"quayside-{args.command}")
    try:
        result = args.job(
            RunContext(spark, args.root, args.env, args.run_time or utc_now()), args
        )
    except (QualityGateError, FetchError) as error:
        print(error, file=sys.stderr)
        return 1
    print(to_json(result.report))
    return 0 if result.is_good else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quayside", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = partial(shlex.split, comments=True)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--root", required=True, help="the lake; data lies below ROOT/ENV"
        )
        subparser.add_argument("--env", choices=ENVIRONMENTS, default="dev")
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="an ISO time in UTC; by default now",
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def _register_command(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, options
        return job

    return register


def _required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return _optional_option(flag, help_text, required=True, **kwargs)


def _optional_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"help": help_text, **kwargs}


def _key_value_option(flag: str, metavar: str, help_text: str) -> Option:
    def parse_pair(text: str) -> list[str]:
        if "=" not in text:
            raise ArgumentTypeError(f"expected {metavar}")
        return text.split("=", 1)

    return _optional_option(
        flag,
        f"{help_text}; may be repeated",
        metavar=metavar,
        type=parse_pair,
        action="append",
        default=[],
    )


_TARGET_KEY_OPTION = _required_option(
    "--target-key", "the feed's folder in the landing zone"
)
_PAGES_OPTION = _optional_option("--pages", "fetch page=1 to page=PAGES", type=int)
_CSV_SOURCE_HELP = "a file, a folder, a pattern or an HTTP(S) address"
_WAREHOUSE_OPTIONS = (
    _key_value_option("--warehouse", "NAME=LOCATION", "a JDBC URL or a folder"),
    _optional_option("--connector", "the Spark format of a warehouse's own connector"),
    _key_value_option(
        "--connector-option",
        "NAME=VALUE",
        "such as its address, database, schema, warehouse or role",
    ),
    _key_value_option(
        "--connector-secret",
        "NAME=VARIABLE",
        "an option whose value is in that environment variable",
    ),
    _optional_option(
        "--table-option", "the connector's option that names a table", default="dbtable"
    ),
    _optional_option(
        "--table-prefix", "what the connector needs before a table's name", default=""
    ),
    _optional_option(
        "--load-mode",
        "what a load does to the tables",
        choices=LOAD_MODES,
        default="replace",
    ),
)


@_register_command(
    "ingest-csv",
    _required_option("--source", _CSV_SOURCE_HELP),
    _TARGET_KEY_OPTION,
    _optional_option(
        "--schema",
        "columns to convert strictly, such as 'id bigint'; those of products are known",
    ),
)
def _ingest_csv(run: RunContext, args: Namespace) -> JobResult:
    """Ingest CSV files into the landing zone."""
    schema = args.schema or (PRODUCT_SCHEMA if args.target_key == "products" else None)
    return _build_manifest_result(ingest_csv(run, args.source, args.target_key, schema))


@_register_command(
    "ingest-api",
    _required_option("--source", "the endpoint's URL"),
    _TARGET_KEY_OPTION,
    _PAGES_OPTION,
    _key_value_option("--param", "NAME=VALUE", "a query parameter"),
)
def _ingest_api(run: RunContext, args: Namespace) -> JobResult:
    """Ingest records from a JSON API into the landing zone."""
    fields = CUSTOMER_API_FIELDS if args.target_key == "customers" else ()
    source = ApiSource(
        args.source, dict(args.param), args.pages, fields, _build_transport()
    )
    return _build_manifest_result(ingest_api(run, source, args.target_key))


@_register_command(
    "ingest-db",
    _required_option("--connection", "a JDBC URL"),
    _required_option("--query", "the SQL to run"),
    _TARGET_KEY_OPTION,
    _optional_option(
        "--split-by", "an integer column whose range parallel readers share"
    ),
    _optional_option(
        "--readers", "the number of parallel readers", type=int, default=8
    ),
)
def _ingest_db(run: RunContext, args: Namespace) -> JobResult:
    """Ingest the result of a SQL query into the landing zone."""
    source = Database(args.connection, _get_credentials("source"))
    return _build_manifest_result(
        ingest_database(
            run, args.query, source, args.target_key, args.split_by, args.readers
        )
    )


@_register_command(
    "curate",
    _optional_option(
        "--tables",
        "a folder of landed_FEED.parquet tables to read instead of the landing zone",
    ),
    *_WAREHOUSE_OPTIONS,
)
def _curate(run: RunContext, args: Namespace) -> JobResult:
    """Rebuild the curated fact and daily revenue tables. In prod, also load them into the warehouses."""
    feeds = (
        Feeds.in_folder(run.spark, args.tables)
        if args.tables
        else Feeds.in_zone(run.landing)
    )
    tables = curate(run, feeds, _build_warehouses(args), args.load_mode)
    return JobResult(
        {
            name: {"path": run.path("curated", name), "rows": df.count()}
            for name, df in tables.items()
        }
    )


@_register_command(
    "validate",
    _required_option("--dataset", "the dataset's name"),
    _required_option("--path", "where it is stored"),
    _optional_option(
        "--rules", "a Parquet table of rules; by default the rules of the sales fact"
    ),
    _key_value_option(
        "--parent", "DATASET=PATH", "a dataset that referential rules name"
    ),
)
def _validate(run: RunContext, args: Namespace) -> JobResult:
    """Validate a Parquet dataset, and exit with an error if a critical rule fails."""
    df = run.spark.read.parquet(args.path)
    if args.rules:
        rules_df = run.spark.read.parquet(args.rules)
        datasets = {
            name: run.spark.read.parquet(path) for name, path in args.parent
        } | {args.dataset: df}
        summaries = validate_suites(
            run, rules_df.filter(rules_df.dataset == args.dataset), datasets
        )
    else:
        summaries = validate_dataset(run, args.dataset, df, QUALITY_GATE_RULES)
    report = QualityReport.of(summaries, args.dataset)
    return JobResult(report.as_document(), not report.halt)


@_register_command(
    "reconcile",
    _required_option("--name", "the name to file the report under"),
    _required_option("--source", "the path of the source"),
    _required_option("--target", "the path of its copy"),
    _optional_option("--sum", "the columns to add up", nargs="*", default=[]),
)
def _reconcile(run: RunContext, args: Namespace) -> JobResult:
    """Compare the row counts and column sums of two Parquet datasets, and fail if they differ."""
    source_df = run.spark.read.parquet(args.source)
    target_df = run.spark.read.parquet(args.target)
    report = reconcile(run, args.name, source_df, target_df, args.sum).first()
    return JobResult(report.asDict(recursive=True), report.overall_status == "PASS")


@_register_command(
    "daily",
    _optional_option("--run-id", "by default the run's day; a new id starts afresh"),
    _optional_option("--transactions-db", "the JDBC URL of the source system"),
    _optional_option(
        "--transactions-query",
        "the SQL that extracts transactions",
        default="SELECT * FROM transactions",
    ),
    _optional_option("--customers-api", "the URL of the customer list"),
    _PAGES_OPTION,
    _optional_option("--products-csv", _CSV_SOURCE_HELP),
    *_WAREHOUSE_OPTIONS,
    _optional_option(
        "--stop-after", "the last stage to do", choices=STAGES, default=STAGES[-1]
    ),
)
def _daily(run: RunContext, args: Namespace) -> JobResult:
    """Ingest the given feeds, then curate, validate, publish and load. Rerun to resume."""
    sources = {}
    if args.transactions_db:
        database = Database(args.transactions_db, _get_credentials("source"))
        query = args.transactions_query
        sources["transactions"] = lambda run: database_delivery(
            run.spark, database, query, run.day, "transaction_id"
        )
    if args.customers_api:
        api = ApiSource(
            args.customers_api, {}, args.pages, CUSTOMER_API_FIELDS, _build_transport()
        )
        sources["customers"] = lambda run: api.delivery(run, "customers")
    if args.products_csv:
        sources["products"] = lambda run: csv_source(
            run, args.products_csv, PRODUCT_SCHEMA
        )
    job = DailyRun(sources, _build_warehouses(args), load_mode=args.load_mode)
    release = job.execute(run, args.run_id or str(run.day), args.stop_after)
    return JobResult({"release": release.path, "stages": release.ledger.outcomes()})


@_register_command("refresh")
def _refresh(run: RunContext, args: Namespace) -> JobResult:
    """Incrementally refresh the fact and daily revenue tables from new and changed landing partitions."""
    return JobResult({"applied_days": refresh_daily_revenue(run)})


@_register_command("fold")
def _compact_updates(run: RunContext, args: Namespace) -> JobResult:
    """Compact the updates appended by refresh and streaming jobs to restore read performance."""
    return JobResult({"folded_partitions": compact_stores(run)})


@_register_command(
    "append-sales",
    _required_option("--connection", "a JDBC URL"),
    _required_option("--table", "the table of sales"),
)
def _append_sales(run: RunContext, args: Namespace) -> JobResult:
    """Append sales ingested since the last load to a SQL table. Uses the WAREHOUSE credentials."""
    warehouse = Database(args.connection, _get_credentials("warehouse"))
    append_new_sales(
        warehouse,
        args.table,
        run.landing.read("transactions", schema=TRANSACTION_SCHEMA),
        run.time,
    )
    return JobResult(
        {"last_loaded_at": warehouse.greatest(run.spark, args.table, "loaded_at")}
    )


@_register_command(
    "merge-sales",
    _required_option("--table", "the folder of a table in a Parquet warehouse"),
)
def _merge_sales(run: RunContext, args: Namespace) -> JobResult:
    """Upsert the current sales into a table by ID."""
    table = VersionedTable(run.spark, args.table)
    merge_sales(
        table, run.landing.read("transactions", schema=TRANSACTION_SCHEMA), run.time
    )
    return JobResult(dict(table.read().groupBy("action").count().collect()))


@_register_command(
    "erase",
    _required_option(
        "--cutoff",
        "a customer whose last snapshot is before this day has departed",
        type=date.fromisoformat,
    ),
    _optional_option(
        "--also",
        "further personal columns, besides name, email and phone",
        nargs="*",
        default=[],
    ),
)
def _erase(run: RunContext, args: Namespace) -> JobResult:
    """Erase departed customers' PII from the landing snapshots and the curated fact table. Rerun to resume."""
    return JobResult(
        {"rewritten": erase_departed_customer_pii(run, args.cutoff, args.also)}
    )


@_register_command("compact", _TARGET_KEY_OPTION)
def _compact(run: RunContext, args: Namespace) -> JobResult:
    """Compact a feed's small files in the landing zone."""
    return JobResult({"compacted_days": run.landing.compaction(args.target_key).run()})


@_register_command(
    "stream",
    _required_option("--name", "the job", choices=STREAMING_JOBS),
    _required_option(
        "--inbox",
        "where files arrive, in a folder per raw table such as landed_transactions",
    ),
    _optional_option(
        "--every",
        "such as '5 minutes'; by default it takes in what has arrived and stops",
    ),
)
def _stream(run: RunContext, args: Namespace) -> JobResult:
    """Run a streaming job on incoming Parquet files. Rerun to resume."""
    query = start_job(run, args.name, args.inbox, args.every)
    query.awaitTermination()
    return JobResult(
        {
            "recent_batches": [
                batch["batchId"]
                for batch in query.recentProgress
                if batch["numInputRows"]
            ]
        }
    )


@_register_command(
    "query",
    _required_option("--name", "its module and function, such as revenue.revenue_cube"),
    _required_option("--tables", "the folder of raw tables"),
)
def _query(run: RunContext, args: Namespace) -> JobResult:
    """Run a predefined query and write its result as Parquet."""
    module, _, name = args.name.partition(".")
    query = getattr(import_module(f"quayside.queries.{module}"), name)
    path = run.path("results", name)
    return JobResult(
        {
            "path": path,
            "rows": write_parquet(query(run.spark, args.tables), path).count(),
        }
    )


def _build_manifest_result(manifest_df: DataFrame) -> JobResult:
    return JobResult([entry.asDict() for entry in sorted(manifest_df.collect())])


def _get_credentials(name: str) -> dict[str, str]:
    env_vars = {
        option: f"QUAYSIDE_{name}_{option}".upper() for option in ("user", "password")
    }
    return {
        option: os.environ[env_var]
        for option, env_var in env_vars.items()
        if env_var in os.environ
    }


def _build_warehouses(args: Namespace) -> dict[str, Warehouse]:
    warehouses = {
        name: get_warehouse(location, _get_credentials(name))
        for name, location in args.warehouse
    }
    if args.connector:
        secrets = {name: os.environ[env_var] for name, env_var in args.connector_secret}
        connector_options = (
            dict(args.connector_option) | _get_credentials("connector") | secrets
        )
        table_naming = args.table_option, args.table_prefix
        warehouses["connector"] = ConnectorWarehouse(
            args.connector, connector_options, *table_naming
        )
    return warehouses


def _build_transport() -> Transport:
    authorization = os.environ.get("QUAYSIDE_API_AUTHORIZATION")
    return with_retries(
        http_transport({"Authorization": authorization} if authorization else None)
    )
