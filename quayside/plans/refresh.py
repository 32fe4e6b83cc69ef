"""Incremental updates of the fact table and the daily revenue aggregate.

Landing days and streaming batches share the same upsert logic. Each update carries a label that
acts as an idempotency key: reapplying a label is a no-op. Batches may arrive out of order.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    col,
    collect_set,
    count,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from quayside.functions.dates import is_in_dates, month_start, week_start
from quayside.operators.lookup import (
    flag_candidates,
    null_safe_join,
    filter_candidates,
    lookup,
)
from quayside.operators.sizing import is_broadcastable
from quayside.operators.star import Dimension
from quayside.operators.versions import keep_latest
from quayside.plans.run import RunContext
from quayside.retail.model import (
    DAILY_REVENUE_TABLE,
    FACT_COLUMNS,
    FACT_TABLE,
    SALES,
    VERSION_ORDER,
    current_sales,
    build_dimensions,
)
from quayside.retail.tables import SALE_COLUMNS, SALE_CONTENT_COLUMNS, Feeds
from quayside.session import run_concurrently
from quayside.sinks.parquet import COMPRESSION_OPTIONS
from quayside.storage.commits import CommitLog
from quayside.storage.scratch import materialize, materialize_and_measure, scratch_scope
from quayside.storage.versioned import (
    COMPACTION,
    NO_PARTITION,
    LayeredTable,
    VersionedTable,
    partition_name,
)

_KEY_COLUMNS = ["transaction_id"]


class FactStore:
    """A merge-on-read fact table with one fact per transaction, partitioned by week of sale.

    An update appends only the changed facts, as a new layer with a higher ``update_no``. A sale
    that is deleted or moved gets a tombstone (``is_gone``) on its old date, so any date or id can
    be resolved from its own rows alone. Inserts are flagged ``is_new``, and ids that have no
    other rows are read without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, dimensions: Sequence[Dimension] = ()
    ):
        self.dimensions = dimensions
        self.table = LayeredTable(
            spark,
            path,
            week_start("transaction_date"),
            _merge_layers,
            options=COMPRESSION_OPTIONS,
        )

    def read(self) -> DataFrame:
        """Return the current facts."""
        return self.table.current().select(*FACT_COLUMNS)

    def read_dates(
        self, dates: Collection[date | None], weeks: Collection[str]
    ) -> DataFrame:
        """Return the current facts for ``dates``, reading only the ``weeks`` partitions that contain them."""
        return _merge_layers(
            self.table.read(weeks).filter(
                is_in_dates(to_date("transaction_date"), dates)
            )
        )

    def apply(self, transactions: DataFrame, label: str) -> None:
        """Upsert the versions in ``transactions`` that supersede the stored ones."""
        self._update(
            label,
            lambda: self._winners(_select_incoming_versions(transactions)),
            transactions,
        )

    def apply_days(self, landed: DataFrame, days: Collection[date], label: str) -> None:
        """Apply new or changed landing ``days``; ``landed`` must hold all currently landed transactions.

        If a stored version has been withdrawn, the other days are searched for the version it superseded.
        """
        self._update(label, lambda: self._winners_after_relanding(landed, days), landed)

    def apply_dimensions(self, label: str) -> None:
        """Update the facts whose customer or product has changed or arrived late."""
        self._update(label, self._outdated_facts)

    def _update(
        self,
        label: str,
        find_changes: Callable[[], DataFrame],
        initial_load: DataFrame | None = None,
    ) -> None:
        with self.table.listed_once(), scratch_scope(self.table.spark):
            applied_labels = self.table.labels()
            if not applied_labels and initial_load is not None:
                self._store(
                    _with_update_metadata(
                        current_sales(initial_load), 0, is_gone=False, is_new=True
                    ),
                    initial_load,
                    label,
                )
            elif label not in applied_labels:
                self._append(find_changes(), len(applied_labels), label)

    def _append(self, changes: DataFrame, update_no: int, label: str) -> None:
        """Append the ``stored`` to ``latest`` changes as upserts and tombstones, and record the affected dates."""
        affected_locations = array_union(
            _collect_locations("latest"), _collect_locations("stored")
        )
        changes, locations = materialize_and_measure(
            changes, "fact-changes", affected_locations
        )
        latest, stored = col("latest"), col("stored")
        upserts = changes.filter(latest.isNotNull()).select(
            *_KEY_COLUMNS, "latest.*", stored
        )
        old_time, new_time = (
            version["transaction_date"] for version in (stored, latest)
        )
        is_same_date = latest.isNotNull() & to_date(new_time).eqNullSafe(
            to_date(old_time)
        )
        tombstones = changes.filter(stored.isNotNull() & ~is_same_date).select(
            *_KEY_COLUMNS, old_time.alias("transaction_date")
        )
        upserts = _with_update_metadata(
            upserts, update_no, is_gone=False, is_new=stored.isNull()
        ).drop("stored")
        rows = upserts.unionByName(
            _with_update_metadata(tombstones, update_no, is_gone=True, is_new=False),
            allowMissingColumns=True,
        )
        metadata = {
            "weeks": sorted({location.week for location in locations}),
            "dates": [location.date for location in locations],
        }
        self._store(
            rows, changes.select(*_KEY_COLUMNS, "latest.*", stored), label, metadata
        )

    def _store(
        self,
        sales: DataFrame,
        source: DataFrame,
        label: str,
        metadata: dict | None = None,
    ) -> None:
        """Enrich and append ``sales``. Rows are rebalanced while still narrow: by week, or else by the join shuffles."""
        if all(is_broadcastable(dimension.table) for dimension in self.dimensions):
            sales = self.table.arrange(sales)
        self.table.append(
            SALES.facts(sales, self.dimensions, source), label, metadata, arranged=True
        )

    def _winners(
        self, incoming: DataFrame, reloaded_days: Collection[date] = ()
    ) -> DataFrame:
        """Compute the changes made by ``incoming``. Stored versions from ``reloaded_days`` count as withdrawn.

        Stored files outside the batch's id range are skipped, and most rows of other ids are pre-filtered.
        The rest are merged with the batch in one shuffle, where each id's latest row gives its stored version.
        """
        key = col("transaction_id")
        incoming, (min_id, max_id) = materialize_and_measure(
            incoming, "incoming", struct(F.min(key), F.max(key))
        )
        in_range = self.table.read().filter(
            key.isNull() | key.between(lit(min_id), lit(max_id))
        )
        row = struct(
            "update_no", when(~col("is_gone"), _version_struct()).alias("version")
        )
        stored_candidates = filter_candidates(in_range, incoming, *_KEY_COLUMNS).select(
            key, row.alias("row")
        )
        retained_version = when(
            ~is_in_dates(col("stored.landed_on"), reloaded_days), col("stored")
        )
        return (
            stored_candidates.unionByName(incoming, allowMissingColumns=True)
            .groupBy(key)
            .agg(
                F.max("offered").alias("offered"),
                F.max("row")["version"].alias("stored"),
                bool_or(col("row").isNull()).alias("is_in_batch"),
            )
            .filter("is_in_batch")
            .select(
                key, greatest("offered", retained_version).alias("latest"), "stored"
            )
            .filter(~col("latest").eqNullSafe(col("stored")))
        )

    def _winners_after_relanding(
        self, landed: DataFrame, days: Collection[date]
    ) -> DataFrame:
        in_days = is_in_dates(col("landed_on"), days)
        incoming = _select_incoming_versions(landed.filter(in_days))
        withdrawn_ids = (
            _select_incoming_versions(self.table.read().filter(in_days))
            .subtract(incoming)
            .select(*_KEY_COLUMNS)
            .distinct()
        )
        withdrawn_ids, has_withdrawals = materialize_and_measure(
            withdrawn_ids, "withdrawn-ids", count("*") > 0
        )
        if has_withdrawals:
            candidates = filter_candidates(
                landed.filter(~in_days), withdrawn_ids, *_KEY_COLUMNS
            )
            fallback_versions = _select_incoming_versions(
                null_safe_join(candidates, withdrawn_ids, _KEY_COLUMNS, "left_semi")
            )
            incoming = incoming.union(fallback_versions).unionByName(
                withdrawn_ids, allowMissingColumns=True
            )
        return self._winners(incoming, days)

    def _outdated_facts(self) -> DataFrame:
        """Find the facts with stale dimension attributes. Only those that may have a stale key are rejoined."""
        current = self.table.current()
        flagged = current
        flag_columns = [f"_suspect_{index}" for index in range(len(self.dimensions))]
        for dimension, flag_column in zip(self.dimensions, flag_columns, strict=True):
            flagged = flag_candidates(
                flagged,
                _find_stale_keys(current, dimension),
                dimension.foreign_key,
                flag_column,
            )
        candidates = materialize(
            flagged.filter(" OR ".join(flag_columns)).drop(*flag_columns),
            "suspect-facts",
        )
        derived_columns = [name for name in FACT_COLUMNS if name not in SALE_COLUMNS]
        sales = candidates.withColumn("before", struct(*derived_columns)).drop(
            *derived_columns
        )
        facts = SALES.facts(sales, self.dimensions, source=candidates)
        stale_facts = facts.filter(struct(*derived_columns) != col("before"))
        return stale_facts.select(
            *_KEY_COLUMNS,
            _version_struct().alias("latest"),
            _version_struct().alias("stored"),
        )


class DailyRevenueStore:
    """The daily aggregate of a :class:`FactStore`, partitioned by month. It always equals a full recomputation."""

    def __init__(self, facts: FactStore, path: str):
        self.facts = facts
        self.table = VersionedTable(facts.table.spark, path, month_start("date"))

    def read(self) -> DataFrame:
        """Return the current aggregate."""
        return self.table.read()

    def apply(self, transactions: DataFrame, label: str) -> None:
        """Apply a batch of new transactions."""
        self._follow(partial(self.facts.apply, transactions, label))

    def apply_days(self, landed: DataFrame, days: Collection[date], label: str) -> None:
        """Apply new, completed, replaced and withdrawn landing days."""
        self._follow(partial(self.facts.apply_days, landed, days, label))

    def apply_dimensions(self, label: str) -> None:
        """Apply changes to the customer and product dimensions."""
        self._follow(partial(self.facts.apply_dimensions, label))

    def _follow(self, update_facts: Callable[[], None]) -> None:
        """Update the fact table, then recompute the dates affected by updates not yet in the aggregate.

        Distinct counts and maxima cannot be maintained from deltas, so those dates are fully
        re-aggregated. If the job fails between the two table writes, the next call catches up.
        """
        with self.facts.table.listed_once(), self.table.listed_once():
            update_facts()
            labels_to_skip = {COMPACTION, *self.table.labels()}
            for label in self.facts.table.labels():
                if label not in labels_to_skip:
                    self._recompute(self.facts.table.notes(label), label)

    def _recompute(self, metadata: dict, label: str) -> None:
        if not metadata:
            self.table.write(SALES.daily_revenue(self.facts.read()), label)
            return
        dates = [day and date.fromisoformat(day) for day in metadata["dates"]]
        months = {str(day.replace(day=1)) if day else NO_PARTITION for day in dates}
        unchanged = self.table.read(months).filter(~is_in_dates(col("date"), dates))
        recomputed = SALES.daily_revenue(
            self.facts.read_dates(dates, metadata["weeks"])
        )
        self.table.write(unchanged.unionByName(recomputed), label, months)


def get_fact_store(run: RunContext, feeds: Feeds | None = None) -> FactStore:
    """Return the environment's fact store. For updates, pass the ``feeds`` whose dimensions enrich the changes."""
    return FactStore(
        run.spark,
        run.path("state", FACT_TABLE),
        _materialize_dimensions(build_dimensions(feeds)) if feeds else (),
    )


def get_daily_revenue_store(
    run: RunContext, feeds: Feeds | None = None
) -> DailyRevenueStore:
    """Return the environment's daily revenue store."""
    return DailyRevenueStore(
        get_fact_store(run, feeds), run.path("state", DAILY_REVENUE_TABLE)
    )


def refresh_daily_revenue(run: RunContext) -> dict[str, list[date]]:
    """Apply the landing days whose manifest entries have changed since the last refresh; return them per feed."""
    commit_log = CommitLog(run.spark, run.path("state", "applied_manifests"))
    applied_versions = commit_log.latest() or {}
    landed_versions = {feed: run.landing.day_versions(feed) for feed in Feeds._fields}
    changed_days = {
        feed: sorted(
            day
            for day, version in days.items()
            if applied_versions.get(feed, {}).get(str(day)) != version
        )
        for feed, days in landed_versions.items()
    }
    if not any(changed_days.values()):
        return changed_days
    with scratch_scope(run.spark):
        feeds = Feeds.in_zone(run.landing)
        attempt_id = uuid4().hex
        store = get_daily_revenue_store(run, feeds)
        has_facts = bool(store.facts.table.labels())
        if changed_days["transactions"] or not has_facts:
            store.apply_days(
                feeds.transactions,
                changed_days["transactions"],
                f"transactions-{attempt_id}",
            )
        if has_facts and (changed_days["customers"] or changed_days["products"]):
            store.apply_dimensions(f"dimensions-{attempt_id}")
    commit_log.append(
        attempt_id,
        {
            feed: {str(day): version for day, version in days.items()}
            for feed, days in landed_versions.items()
        },
    )
    return changed_days


def _materialize_dimensions(dimensions: Sequence[Dimension]) -> list[Dimension]:
    """Materialize the dimensions once, so that many batches can join them with accurate size estimates."""
    tasks = [
        partial(materialize, dimension.table, "dimension") for dimension in dimensions
    ]
    tables = run_concurrently(dimensions[0].table.sparkSession, tasks)
    return [
        replace(dimension, table=table)
        for dimension, table in zip(dimensions, tables, strict=True)
    ]


def _find_stale_keys(facts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the foreign keys for which any fact's attributes differ from the current ``dimension``."""
    table = dimension.keyed()
    key = dimension.foreign_key
    attributes = struct(*table.drop(key).columns)
    stored_attributes = (
        facts.select(*table.columns).distinct().select(key, attributes.alias("before"))
    )
    return (
        lookup(stored_attributes, table, key)
        .filter(attributes != col("before"))
        .select(key)
    )


def _merge_layers(layers: DataFrame) -> DataFrame:
    """Return the current row for each id. Any row stored without ``is_new`` may supersede another."""
    updates = (
        layers.filter(~col("is_new").eqNullSafe(True))
        if "is_new" in layers.columns
        else layers
    )
    flagged = flag_candidates(
        layers.drop("is_new"), updates, *_KEY_COLUMNS, "_contested"
    )
    candidates = (
        flagged.filter("_contested")
        .drop("_contested")
        .withColumn("_date", to_date("transaction_date"))
    )
    latest = (
        keep_latest(candidates, [*_KEY_COLUMNS, "_date"], ["update_no"], ())
        .filter(~col("is_gone"))
        .drop("_date")
    )
    current = flagged.filter("NOT _contested").drop("_contested").unionByName(latest)
    return current.withColumn("is_new", lit(True)).select(*layers.columns)


def _with_update_metadata(
    df: DataFrame, update_no: int, is_gone: bool, is_new: Column | bool
) -> DataFrame:
    return df.withColumns(
        {"update_no": lit(update_no), "is_gone": lit(is_gone), "is_new": lit(is_new)}
    )


def _version_struct() -> Column:
    return struct(*VERSION_ORDER, *SALE_CONTENT_COLUMNS)


def _select_incoming_versions(transactions: DataFrame) -> DataFrame:
    return transactions.select(*_KEY_COLUMNS, _version_struct().alias("offered"))


def _collect_locations(version_column: str) -> Column:
    sold_at = col(version_column)["transaction_date"]
    location = struct(
        to_date(sold_at).alias("date"),
        partition_name(week_start(sold_at)).alias("week"),
    )
    return collect_set(when(col(version_column).isNotNull(), location))
