"""Near-duplicate document detection using SimHash and vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Routing trees partition
the distinct fingerprints into shards, and a fingerprint near a boundary is also sent to the adjacent
shard as a query. Each shard builds its own tree and runs an exact search for its local points and
incoming queries. It emits only edges that span its connected components, so a large cluster of near
duplicates never expands into all of its pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    split,
    struct,
    translate,
    xxhash64,
)

from quayside.llm.batches import iter_run_slices
from quayside.llm.simhash import explode_shingles, vote
from quayside.llm.vantage_trees import (
    Leaf,
    Node,
    build_tree,
    route_to_leaves,
    forest_metrics,
    find_near_pairs,
)
from quayside.operators.graph import connected_components
from quayside.operators.lookup import lookup
from quayside.storage.scratch import materialize
from quayside.workers import ship_package

_LEAF_SIZE = 256
_SAMPLE_PER_SHARD = 64
_SMALLEST_SHARD = 4096
_MAX_SHARDS = 1 << 14
_MAX_BUFFERED_PAIRS = 1 << 19
_MAX_BUFFERED_QUERIES = 1 << 20
_EMPTY_POINTS = np.empty(0, np.uint64)


def shingle_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a SimHash ``fingerprint`` of the bits set in over half the shingle hashes.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Null or blank text has
    fingerprint 0. Rows are deduplicated by id and text.
    """
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    words = array_remove(split(lowercased, r"[\x20\x09-\x0D]+"), "")
    keys = ["doc_id", "text_hash"]
    hashed_docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    return vote(
        explode_shingles(hashed_docs, keys, words, shingle_words),
        keys,
        col("shingle") != "",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 250_000,
) -> DataFrame:
    """Return :func:`shingle_fingerprints` rows with ``component_id``, the smallest id in their connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``;
    fingerprint 0 is not treated specially. ``is_first`` marks one row per group, ordered by id (nulls
    last) and then by text hash. Other columns are dropped, and empty input gives empty output.
    """
    fingerprints = materialize(
        shingle_fingerprints(docs, shingle_words), "fingerprints"
    )
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    edges = materialize(
        find_spanning_edges(nodes.select("fingerprint"), max_distance, shard_size),
        "links",
    )
    joined = nodes.join(
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    components = joined.withColumn("component", coalesce("component", "fingerprint"))
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    representative_by_fingerprint = lookup(
        components.drop("first"), representatives, "component"
    ).drop("component")
    return lookup(fingerprints, representative_by_fingerprint, "fingerprint").select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first row of each group from :func:`find_near_duplicate_groups`, with all its columns.

    All null and blank texts form one group. Exact duplicate rows are also removed.
    """

    def build_join_key(text_hash: Column) -> Column:
        """Build a string key rather than a struct, so both sides share a type and the join reuses the window's shuffle."""
        return concat_ws(":", "doc_id", text_hash).alias("identity")

    representatives = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("is_first")
    keyed_docs = docs.select(build_join_key(xxhash64("text")), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated = keyed_docs.withColumn("copy", row_number).filter(col("copy") == 1)
    return deduplicated.join(
        representatives.select(build_join_key(col("text_hash"))), "identity"
    ).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 250_000
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect distinct fingerprints as all pairs within ``radius`` would.

    The routing trees are built from a sample of 64 fingerprints per shard, about a million at most.
    The sample affects only load balancing, never the resulting components.
    """
    ship_package(fingerprints.sparkSession)
    routing_trees = _build_routing_trees(fingerprints, radius, shard_size)
    routed = fingerprints.mapInArrow(
        partial(_route_to_shards, routing_trees),
        "tree int, shard long, visits boolean, points array<long>",
    )
    sorted_points = routed.repartition("shard").sortWithinPartitions("shard", "visits")
    return sorted_points.mapInArrow(
        partial(_search_shards, radius), "one long, other long"
    )


def _build_routing_trees(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> list[Node | Leaf]:
    total = fingerprints.count()
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        max(ceil(total / shard_size), min(parallelism, total // _SMALLEST_SHARD)),
        _MAX_SHARDS,
    )
    sample = _EMPTY_POINTS
    if num_shards > 1:
        sample_size = num_shards * _SAMPLE_PER_SHARD
        hash_bucket = pmod(xxhash64("fingerprint"), lit(total))
        sample_df = (
            fingerprints.filter(hash_bucket < sample_size)
            .orderBy(hash_bucket, "fingerprint")
            .limit(sample_size)
        )
        sample = sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    shard_ids = count()
    return [
        build_tree(sample, metric, radius, _SAMPLE_PER_SHARD, shard_ids)
        for metric in forest_metrics(radius)
    ]


def _route_to_shards(
    routing_trees: list[Node | Leaf], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    point_arrays = (
        batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
    )
    for points in _rebatch_arrays(point_arrays, 1 << 16):
        for tree_id, root in enumerate(routing_trees):
            shard_ids, query_flags, point_groups = zip(
                *(
                    (leaf.number, is_query, group.view(np.int64))
                    for leaf, local_points, query_points in route_to_leaves(
                        root, points, _EMPTY_POINTS
                    )
                    for is_query, group in ((False, local_points), (True, query_points))
                    if len(group)
                ),
                strict=True,
            )
            tree_ids = np.full(len(shard_ids), tree_id, np.int32)
            yield pa.record_batch(
                {
                    "tree": tree_ids,
                    "shard": shard_ids,
                    "visits": query_flags,
                    "points": point_groups,
                }
            )


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in _rebatch_arrays(
        _find_shard_pairs(radius, batches), _MAX_BUFFERED_PAIRS
    ):
        src, dst = _to_star_edges(pairs).view(np.int64)
        yield pa.record_batch({"one": src, "other": dst})


def _find_shard_pairs(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Find near pairs per shard. Only local points stay in memory; queries follow them and are streamed in batches."""
    metrics, trees = forest_metrics(radius), {}
    for (tree_id, shard_id, is_query), groups in groupby(
        chain.from_iterable(map(_iter_point_groups, batches)), lambda group: group[0]
    ):
        point_arrays = (points for _, points in groups)
        if not is_query:
            local_points = np.sort(np.concatenate(list(point_arrays)))
            trees = {
                shard_id: build_tree(local_points, metrics[tree_id], radius, _LEAF_SIZE)
            }
            yield from find_near_pairs(
                trees[shard_id], local_points, _EMPTY_POINTS, radius
            )
        elif shard_id in trees:
            for query_points in _rebatch_arrays(point_arrays, _MAX_BUFFERED_QUERIES):
                yield from find_near_pairs(
                    trees[shard_id], _EMPTY_POINTS, query_points, radius
                )


def _iter_point_groups(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[int, int, bool], np.ndarray]]:
    tree_ids, shard_ids, query_flags = (
        np.asarray(batch[name]) for name in ("tree", "shard", "visits")
    )
    for run in iter_run_slices(2 * shard_ids + query_flags):
        points = batch["points"][run].flatten().to_numpy().view(np.uint64)
        yield (
            tree_ids[run.start],
            shard_ids[run.start],
            query_flags[run.start],
        ), points


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays along the last axis into batches of at least ``min_size``; the final one may be smaller."""
    buffer, length = [], 0
    for array in arrays:
        buffer.append(array)
        length += array.shape[-1]
        if length >= min_size:
            yield np.concatenate(buffer, axis=-1)
            buffer, length = [], 0
    if length:
        yield np.concatenate(buffer, axis=-1)


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` to one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
