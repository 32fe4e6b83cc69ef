"""Tests for maximum inner product search."""

from dataclasses import replace

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.dimension_scan import surviving_pairs
from quayside.llm.neighbours import build_index
from tests.llm.brute_force import exact_knn
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, vectors, query_ids, k):
    """Return recall@k, asserting that ranks, ordering and scores are correct regardless of recall."""
    expected = exact_knn(vectors, query_ids, k)
    actual = {query_id: [] for query_id in query_ids}
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        actual[query_id].append((-score, vec_id))
        assert rank == len(actual[query_id]) and score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert all(len(hits) == k and hits == sorted(set(hits)) for hits in actual.values())
    return np.mean(
        [
            vec_id in dict(expected[query_id])
            for query_id, hits in actual.items()
            for _, vec_id in hits
        ]
    )


def test_recall_against_brute_force(spark, data_dir):
    vectors = dict(
        spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = queries.nearest_embeddings(spark, f"{data_dir}/sf0.1")
    assert (
        compute_recall(
            result_df, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.93
    )


def test_clustered_data_needs_few_probes_and_duplicates_are_split_without_loss(table):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 40))
    samples = (
        centres[np.arange(3000) % 30] + rng.normal(0, 0.2, (3000, 40))
    ) * rng.uniform(0.5, 2, (3000, 1))
    vectors = dict(enumerate([*samples.tolist(), *[(3 * centres[0]).tolist()] * 5000]))
    df = table(VECTOR_SCHEMA, *vectors.items())
    index = build_index(df)
    query_df = df.filter("vec_id % 61 = 0")
    assert (
        index.entries.count() == len(vectors)
        and index.probes_for(query_df, 5) < len(index.centroids) / 4
    )
    assert (
        compute_recall(index.search(query_df, 5), vectors, range(0, 8000, 61), 5)
        >= 0.93
    )


def test_results_are_independent_of_index_partitioning(table):
    df = table(
        VECTOR_SCHEMA,
        *enumerate(np.random.default_rng(0).normal(size=(900, 40)).tolist()),
    )
    index = build_index(df)
    query_df = df.filter("vec_id % 9 = 0")
    baseline = (
        replace(index, lists_per_shelf=1, part_size=900)
        .search(query_df, 5, probes=6)
        .collect()
    )
    assert len(baseline) == 500
    assert_rows(
        replace(index, lists_per_shelf=4, part_size=100).search(query_df, 5, probes=6),
        baseline,
    )


def test_scan_prunes_distant_candidates_with_high_recall():
    candidates, query_vectors = np.split(
        np.random.default_rng(0).normal(size=(2100, 64)).astype(np.float32), [2000]
    )
    scores = query_vectors @ candidates.T
    thresholds = np.sort(scores, axis=1)[:, -20]
    rows, columns = surviving_pairs(
        np.split(candidates, 4, axis=1), query_vectors, thresholds, 3.0
    )
    assert len(rows) < 0.02 * scores.size and np.sum(
        scores[rows, columns] >= thresholds[rows]
    ) > 0.98 * 20 * len(query_vectors)


def test_single_precision_vectors_are_scored_in_double_precision(table):
    vectors = dict(
        enumerate(
            np.random.default_rng(0).normal(size=(12, 5)).astype(np.float32).tolist()
        )
    )
    invalid_vectors = [
        [value, 1.0, 1.0, 1.0, 1.0] for value in (None, np.nan, np.inf, -np.inf)
    ]
    df = table(
        "vec_id long, embedding array<float>",
        *vectors.items(),
        *enumerate(invalid_vectors, start=20),
    )
    assert (
        compute_recall(build_index(df).search(df, 20), vectors, list(vectors), 11) == 1
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(table):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, np.inf],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    rows = table(
        f"{VECTOR_SCHEMA}, score int, list_id int, vector int",
        *[(*row, 0, 0, 0) for row in rows],
    )
    index = build_index(rows)
    result_df = index.search(rows.filter("vec_id = 1 OR vec_id >= 10"), 20)
    assert_rows(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e30)])
    assert index.search(rows.limit(0), 20).collect() == []
    empty_df = build_index(rows.limit(0)).search(rows, 20)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
