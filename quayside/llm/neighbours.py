"""Approximate maximum inner product search using an inverted file (IVF) index with adaptive pruning.

Each vector is assigned to the inverted list of its nearest centroid. A query first scans its closest
lists to establish a score threshold. The scan of its remaining lists uses that threshold to prune
most candidates after a few rotated dimensions. Vectors are shuffled in their original form, and are
upcast and rotated only in the scanning task.

Lists are grouped into shards (the ``shelf`` column), and a query is sent to a shard once however many
of its lists it probes. Shards and their queries are split into tiles of bounded size, so a skewed
list is spread over many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_min,
    broadcast,
    col,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quayside.llm.batches import to_list_array, to_matrix
from quayside.llm.dimension_scan import Vectors, top_k_indices_per_query, scan_top_k
from quayside.llm.training import uniform_sample
from quayside.operators.ordering import top_n_per_group
from quayside.session import create_literal_df
from quayside.storage.scratch import materialize
from quayside.workers import ship_package

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MAX_VALUES_PER_TASK = 1 << 21
_SAMPLE_PER_LIST = 64
_INITIAL_PROBE_FRACTION = 1 / 16
_ROWS_PER_MATMUL = 1024


@dataclass(frozen=True)
class VectorIndex:
    """IVF index of materialized ``entries`` (``vec_id``, ``vector``, ``list_id``), ``centroids`` and a ``rotation``.

    Each shard has ``lists_per_shelf`` lists and is scanned in parts of ``part_size``, about a typical shard's size.
    """

    entries: DataFrame
    centroids: np.ndarray
    rotation: np.ndarray
    lists_per_shelf: int = 1
    part_size: int = 1

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        num_stddevs: float = 3.0,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score`` for each query's approximate top ``k``.

        ``queries`` are validated as in :func:`build_index`, and a query never matches its own id. Ties go
        to the smaller id. Each query scans ``probes`` lists (default: :meth:`probes_for`), or all lists if
        its initial lists contain fewer than ``k`` other vectors. A candidate is pruned when its partial
        distance exceeds the bound by ``num_stddevs`` standard deviations.
        """
        spark = self.entries.sparkSession
        if not len(self.centroids):
            return create_literal_df(
                spark, [], "query_id long, rank int, vec_id long, score double"
            )
        probes = probes or self.probes_for(queries, k)
        assigned_queries = materialize(
            _assign_nearest_lists(
                _prepare_vectors(queries, len(self.rotation)), self.centroids, probes
            ),
            "queries",
        )
        initial_probes = ceil(probes * _INITIAL_PROBE_FRACTION)
        unbounded_queries = assigned_queries.withColumn("to_beat", lit(float("-inf")))
        initial_results = materialize(
            self._probe(
                unbounded_queries, F.slice("lists", 1, initial_probes), k, num_stddevs
            ),
            "first-neighbours",
        )

        thresholds = (
            _rank_top_k(initial_results, k)
            .filter(col("rank") == k)
            .selectExpr("query_id AS vec_id", "score AS to_beat")
        )
        bounded_queries = materialize(
            assigned_queries.join(thresholds, "vec_id", "left"), "bounded-queries"
        )
        all_lists = sequence(lit(0), lit(len(self.centroids) - 1))
        probe_lists = when(col("to_beat").isNull(), all_lists).otherwise(col("lists"))
        remaining_results = self._probe(
            bounded_queries,
            array_except(probe_lists, F.slice("lists", 1, initial_probes)),
            k,
            num_stddevs,
        )
        return _rank_top_k(initial_results.unionByName(remaining_results), k)

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, sample_size: int = 200
    ) -> int:
        """Return the smallest probe count that achieves ``recall`` on a sample of ``sample_size`` queries.

        Ground-truth neighbours are computed by brute force, in one pass over all entries.
        """
        sample = uniform_sample(
            _prepare_vectors(queries, len(self.rotation)), ["vec_id"], sample_size
        ).toArrow()
        ids = sample["vec_id"].to_numpy()
        vectors = _to_float64_matrix(sample, len(self.rotation))
        exact_results = self.entries.mapInArrow(
            partial(_brute_force_search, ids, vectors, k),
            f"{_RESULT_SCHEMA}, list_id int",
        )
        ground_truth = top_n_per_group(
            exact_results, ["query_id"], [desc("score"), "vec_id"], k
        ).toArrow()
        list_ranks = np.argsort(np.argsort(-vectors @ self.centroids.T, axis=1), axis=1)
        probe_ranks = list_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["list_id"].to_numpy()
        ]
        return (
            int(np.quantile(probe_ranks, recall, method="higher")) + 1
            if len(probe_ranks)
            else 1
        )

    def _probe(
        self, queries: DataFrame, list_ids: Column, k: int, num_stddevs: float
    ) -> DataFrame:
        """Scan each part of a shard against each batch of the queries that probe any of its lists."""
        rotation, dim = self.rotation, len(self.rotation)
        sharded_entries = self.entries.withColumn(
            "shelf", self._shelf_of(col("list_id"))
        )
        routed_queries = self._visits(queries, list_ids)
        part_counts = _count_tiles(sharded_entries, "parts", self.part_size)
        batch_counts = _count_tiles(
            routed_queries, "batches", _max_vectors_per_task(dim)
        )
        # Small enough to broadcast: one row per shard, and there are no more shards than centroids.
        tile_counts = broadcast(part_counts.join(batch_counts, "shelf"))

        def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str):
            salted = df.join(tile_counts, "shelf").withColumn(
                salt_col, pmod(xxhash64("vec_id"), col(salt_col))
            )
            replicated = salted.withColumn(
                replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
            )
            return replicated.groupBy("shelf", "parts", "batches")

        cogrouped = group_by_tile(sharded_entries, "parts", "batches").cogroup(
            group_by_tile(routed_queries, "batches", "parts")
        )
        return cogrouped.applyInArrow(
            lambda entry_table, query_table: _scan_shard(
                entry_table, query_table, rotation, k, num_stddevs
            ),
            _RESULT_SCHEMA,
        )

    def _visits(self, queries: DataFrame, list_ids: Column) -> DataFrame:
        """Return one row per query and shard, with ``lists`` including every list the query probes in that shard."""

        def index_if_first_in_shard(list_id: Column, index: Column) -> Column:
            return when(
                ~self._shelf_of(list_id).eqNullSafe(
                    self._shelf_of(get("lists", index - 1))
                ),
                index,
            )

        # Use explode_outer: with a plain explode, Spark infers a filter that re-sorts the array for every element.
        return (
            queries.withColumn("lists", sort_array(list_ids))
            .withColumn(
                "firsts", array_compact(transform("lists", index_if_first_in_shard))
            )
            .withColumn("first", explode_outer("firsts"))
            .dropna(subset="first")
            .withColumn(
                "lists", F.slice("lists", col("first") + 1, self.lists_per_shelf)
            )
            .select(
                "vec_id",
                "vector",
                "to_beat",
                "lists",
                self._shelf_of(get("lists", 0)).alias("shelf"),
            )
        )

    def _shelf_of(self, list_id: Column) -> Column:
        return floor(list_id / self.lists_per_shelf)


def build_index(embeddings: DataFrame, sample_size: int = 65_536) -> VectorIndex:
    """Index all valid (``vec_id``, ``embedding``) rows, fitting centroids on at most ``sample_size`` vectors.

    Rows are dropped if the id is null, or if the vector is null, all zeros, not of the most common
    dimension or contains a null or non-finite value. Duplicate ids keep the greatest vector. Other
    columns are ignored, and empty input gives an empty index.
    """
    ship_package(embeddings.sparkSession)
    dim_counts = (
        _filter_valid_vectors(embeddings).groupBy(size("vector").alias("width")).count()
    )
    dim, total = dim_counts.orderBy(desc("count"), "width").first() or (0, 0)
    vectors = _prepare_vectors(embeddings, dim)
    if not total:
        return VectorIndex(vectors, np.empty((0, 0)), np.empty((0, 0)))
    num_lists = min(ceil(sqrt(total) / 2), max(sample_size // 8, 1))
    sample_size = min(sample_size, num_lists * _SAMPLE_PER_LIST)
    sample = uniform_sample(
        _filter_valid_vectors(embeddings).filter(size("vector") == dim),
        ["vec_id"],
        sample_size,
    ).toArrow()
    centroids = _fit_spherical_kmeans(_to_float64_matrix(sample, dim), num_lists)
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim))).Q
    entries = (
        _assign_nearest_lists(vectors, centroids, 1)
        .withColumn("list_id", col("lists")[0])
        .drop("lists")
    )
    num_shards = max(
        1.5 * total / _max_vectors_per_task(dim),
        2 * embeddings.sparkSession.sparkContext.defaultParallelism,
    )
    lists_per_shard = max(int(num_lists / num_shards), 1)
    part_size = min(
        ceil(1.5 * total * lists_per_shard / num_lists), _max_vectors_per_task(dim)
    )
    return VectorIndex(
        materialize(entries, "vector-index"),
        centroids,
        rotation,
        lists_per_shard,
        part_size,
    )


def _max_vectors_per_task(dim: int) -> int:
    """Return the per-task limit on entries or queries, scaled so that memory use does not grow with dimension."""
    return ceil(_MAX_VALUES_PER_TASK / dim)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    if ("vector", "array<float>") not in df.dtypes:
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    max_abs = greatest(F.abs(array_max("vector")), F.abs(array_min("vector")))
    has_no_null = array_contains("vector", float("inf")).isNotNull()
    return df.filter(
        col("vec_id").isNotNull()
        & has_no_null
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _prepare_vectors(embeddings: DataFrame, dim: int) -> DataFrame:
    return (
        _filter_valid_vectors(embeddings)
        .filter(size("vector") == dim)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _fit_spherical_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    normalized = sample / np.abs(sample).max(axis=1, keepdims=True)
    normalized = (
        normalized / np.linalg.norm(normalized, axis=1, keepdims=True)
    ).astype(np.float32)
    unique_indices = np.sort(np.unique(normalized, axis=0, return_index=True)[1])
    centroids = normalized[unique_indices[:num_clusters]]
    for _ in range(10):
        sums = centroids * 1e-3
        for chunk in np.array_split(
            normalized[unique_indices], ceil(len(unique_indices) / _ROWS_PER_MATMUL)
        ):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _assign_nearest_lists(
    df: DataFrame, centroids: np.ndarray, num_lists: int
) -> DataFrame:
    """Add a ``lists`` column with the ids of each vector's ``num_lists`` nearest inverted lists."""

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _iter_small_batches(batches, centroids.shape[1]):
            scores = vectors @ centroids.T
            list_ids = (
                scores.argmax(axis=1)[:, None]
                if num_lists == 1
                else np.argsort(-scores, axis=1)[:, :num_lists]
            )
            yield batch.append_column("lists", to_list_array(list_ids.astype(np.int32)))

    return df.mapInArrow(
        assign_lists,
        StructType([*df.schema, StructField("lists", ArrayType(IntegerType()))]),
    )


def _brute_force_search(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's top-k candidates per query. ``query_id`` is the row index in ``queries``."""
    thresholds = np.full((len(ids), 1), -np.inf)
    for batch, vectors in _iter_small_batches(batches, queries.shape[1]):
        scores = np.where(
            ids[:, None] == batch["vec_id"].to_numpy(), -np.inf, queries @ vectors.T
        )
        if len(batch) >= k:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -k, axis=1)[:, [-k]]
            )
        rows, columns = np.nonzero((scores >= thresholds) & (scores > -np.inf))
        top_k = top_k_indices_per_query(
            rows, batch["vec_id"].to_numpy()[columns], scores[rows, columns], k
        )
        rows, columns = rows[top_k], columns[top_k]
        vec_ids = batch["vec_id"].take(columns)
        list_ids = batch["list_id"].take(columns)
        yield pa.record_batch(
            {
                "query_id": rows,
                "vec_id": vec_ids,
                "score": scores[rows, columns],
                "list_id": list_ids,
            }
        )


def _iter_small_batches(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_MATMUL):
            chunk = batch.slice(start, _ROWS_PER_MATMUL)
            yield chunk, _to_float64_matrix(chunk, dim)


def _to_float64_matrix(table: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return to_matrix(table["vector"], dim).astype(np.float64, copy=False)


def _count_tiles(df: DataFrame, name: str, tile_size: int) -> DataFrame:
    return df.groupBy("shelf").agg(F.ceil(count("*") / tile_size).alias(name))


def _scan_shard(
    entries: pa.Table,
    queries: pa.Table,
    rotation: np.ndarray,
    k: int,
    num_stddevs: float,
) -> pa.Table:
    """Return each query's top ``k`` entries from the lists that it probes in this shard."""
    results = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    if len(entries) and len(queries):
        entry_vectors = _build_vectors(entries, rotation)
        query_vectors = _build_vectors(queries, rotation)
        entry_list_ids = entries["list_id"].to_numpy()
        thresholds = queries["to_beat"].fill_null(-np.inf).to_numpy()
        probe_lists = queries["lists"].combine_chunks()
        probed_list_ids = probe_lists.flatten().to_numpy()
        query_indices = pc.list_parent_indices(probe_lists).to_numpy()
        for list_id in np.intersect1d(entry_list_ids, probed_list_ids):
            query_rows = query_indices[probed_list_ids == list_id]
            list_results = scan_top_k(
                entry_vectors.rows(entry_list_ids == list_id),
                query_vectors.rows(query_rows),
                thresholds[query_rows],
                k,
                num_stddevs,
            )
            results = [
                np.concatenate(column)
                for column in zip(results, list_results, strict=True)
            ]
            top_k = top_k_indices_per_query(*results, k)
            results = [column[top_k] for column in results]
    return pa.table(results, ["query_id", "vec_id", "score"])


def _build_vectors(table: pa.Table, rotation: np.ndarray) -> Vectors:
    original = _to_float64_matrix(table, len(rotation))
    return Vectors(
        table["vec_id"].to_numpy(), original, (original @ rotation).astype(np.float32)
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")
