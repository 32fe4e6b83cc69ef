"""Tests for near-duplicate grouping and the underlying vantage-point trees."""

from random import Random

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from quayside.llm.vantage_trees import (
    build_tree,
    route_to_leaves,
    forest_metrics,
    find_near_pairs,
)
from quayside.operators.graph import connected_components
from quayside.session import session_settings
from tests.llm.brute_force import shingle_fingerprint, near_duplicate_components
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS
from tests.support import assert_rows, get_physical_plan

EMPTY_UINT64_ARRAY = np.empty(0, np.uint64)


def make_chains_and_dense_cluster(num_chains, cluster_size):
    """Generate fingerprints: random walks with steps near the radius, plus a dense cluster varying in 20 bits."""
    rng, values = Random(0), set()
    for _ in range(num_chains):
        value = rng.getrandbits(64)
        for _ in range(10):
            values.add(
                value := value
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
                )
            )
    values.update(
        sum(1 << bit for bit in rng.sample(range(0, 60, 3), 5))
        for _ in range(cluster_size)
    )
    return np.array(sorted(values), np.uint64)


def test_groups_match_brute_force(spark, small_dir, texts):
    fingerprints = {doc_id: shingle_fingerprint(text) for doc_id, text in texts.items()}
    groups = near_duplicate_components(fingerprints, 4)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    ]
    assert_rows(queries.group_near_duplicates(spark, small_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_forest_finds_exactly_the_pairs_within_radius(radius):
    points = make_chains_and_dense_cluster(100, 400)
    actual_pairs = set()
    for metric in forest_metrics(radius):
        for pairs in find_near_pairs(
            build_tree(points, metric, radius, 8), points, EMPTY_UINT64_ARRAY, radius
        ):
            actual_pairs.update(map(tuple, np.sort(pairs, axis=0).T.tolist()))
    expected_indices = np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )
    assert actual_pairs == set(map(tuple, points[expected_indices].tolist()))


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(2**64, size=60_000, dtype=np.uint64)
    leaves = [
        leaf
        for metric in forest_metrics(4)
        for leaf in route_to_leaves(
            build_tree(points, metric, 4, 64), points, EMPTY_UINT64_ARRAY
        )
    ]
    assert (
        sum(
            len(leaf.members) * (len(local) + len(remote))
            for leaf, local, remote in leaves
        )
        < 0.02 * len(points) ** 2
    )


def test_spanning_edges_preserve_components_across_shards_and_stay_sparse(table):
    points = make_chains_and_dense_cluster(300, 3000)
    ids = points.view(np.int64).tolist()
    edges_df = find_spanning_edges(
        table("fingerprint long", *zip(ids)), 4, shard_size=200
    ).cache()
    components = dict(connected_components(edges_df).collect())
    assert {
        node: components.get(node, node) for node in ids
    } == near_duplicate_components(dict(zip(ids, points, strict=True)), 4)
    assert edges_df.count() < 8 * len(ids)
    edges_df.unpersist()


def test_edge_case_rows_are_grouped_and_deduplicated(odd):
    duplicate_of = {2: 1, 3: 1, 6: 5}
    groups_df = find_near_duplicate_groups(odd).selectExpr(
        "doc_id", "hex(fingerprint)", "component_id", "is_first"
    )
    expected = {
        (
            n,
            f"{shingle_fingerprint(text):X}",
            duplicate_of.get(n, n),
            n not in duplicate_of,
        )
        for n, text in EDGE_CASE_TEXTS
    }
    assert_rows(groups_df, expected)
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    assert_rows(
        deduplicated_df, {row for row in EDGE_CASE_ROWS if row[0] not in duplicate_of}
    )


def test_empty_input_returns_no_rows(odd):
    assert drop_near_duplicates(odd.limit(0)).collect() == []


def test_deduplication_shuffles_texts_once(spark, corpus):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(drop_near_duplicates(corpus("a", "b")))
    assert (
        plan.count("Exchange hashpartitioning(identity") == 2
    ), "one for the texts, one for the ids that stay"
