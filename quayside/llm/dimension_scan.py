"""Top-k search over a list of vectors, one block of dimensions at a time (ADSampling; Gao and Long, 2023).

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
Beta(d/2, (D-d)/2), regardless of the vectors. A candidate's inner product can exceed a threshold t
only if its squared distance from the query is at most |q|^2 + |x|^2 - 2t. Once its partial distance
is implausibly large for that bound, it is pruned and its remaining blocks are skipped.
"""

from math import sqrt
from typing import NamedTuple

import numpy as np

_BLOCK_WIDTH = 16
_MAX_BUFFERED_VALUES = 1 << 21


class Vectors(NamedTuple):
    """Row-aligned ``ids``, ``original`` vectors (float64) and ``rotated`` vectors (float32)."""

    ids: np.ndarray
    original: np.ndarray
    rotated: np.ndarray

    def rows(self, selection: np.ndarray | slice) -> "Vectors":
        """Return the selected rows."""
        return Vectors(*(array[selection] for array in self))


def scan_top_k(
    candidates: Vectors,
    queries: Vectors,
    thresholds: np.ndarray,
    k: int,
    z_score: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, candidate ids and exact scores for each query's top ``k`` candidates meeting its threshold.

    Self-matches are excluded. Ties go to the smaller id.
    """
    candidates = _drop_excess_duplicates(candidates, k + 1)
    blocks = _split_column_blocks(candidates.rotated)
    results = []
    batch_size = max(_MAX_BUFFERED_VALUES // (len(candidates.ids) * _BLOCK_WIDTH), 1)
    for start in range(0, len(thresholds), batch_size):
        batch = queries.rows(slice(start, start + batch_size))
        batch_thresholds = thresholds[start : start + batch_size]
        rows, columns = surviving_pairs(
            blocks, batch.rotated, batch_thresholds, z_score
        )
        scores = exact_scores(batch.original, candidates.original, rows, columns)
        is_match = (scores >= batch_thresholds[rows]) & (
            batch.ids[rows] != candidates.ids[columns]
        )
        matches = (
            batch.ids[rows[is_match]],
            candidates.ids[columns[is_match]],
            scores[is_match],
        )
        top_indices = top_k_indices_per_query(*matches, k)
        results.append([column[top_indices] for column in matches])
    return tuple(map(np.concatenate, zip(*results, strict=True)))


@np.errstate(over="ignore", invalid="ignore")
def surviving_pairs(
    blocks: list[np.ndarray],
    queries: np.ndarray,
    thresholds: np.ndarray,
    z_score: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass the pruning test after every block.

    Pairs whose values overflow float32 are never pruned.
    """
    query_blocks = _split_column_blocks(queries)
    total_dims = queries.shape[1]
    norms = _squared_norms(queries)[:, None] + sum(map(_squared_norms, blocks))
    max_dist = (
        norms * np.float32(1.0001)
        - 2 * thresholds.astype(np.float32)[:, None]
        + np.float32(1e-30)
    )
    partial_dist = (
        _squared_norms(query_blocks[0])[:, None]
        + _squared_norms(blocks[0])
        - 2 * query_blocks[0] @ blocks[0].T
    )
    scanned_dims = blocks[0].shape[1]
    active = ~(
        partial_dist
        > max_dist * _energy_fraction_bound(scanned_dims, total_dims, z_score)
    )
    (rows, columns), partial_dist, max_dist = (
        np.nonzero(active),
        partial_dist[active],
        max_dist[active],
    )
    for query_block, block in zip(query_blocks[1:], blocks[1:], strict=True):
        partial_dist += _squared_norms(
            query_block.take(rows, axis=0) - block.take(columns, axis=0)
        )
        scanned_dims += block.shape[1]
        active = np.flatnonzero(
            ~(
                partial_dist
                > max_dist * _energy_fraction_bound(scanned_dims, total_dims, z_score)
            )
        )
        rows = rows[active]
        columns = columns[active]
        partial_dist = partial_dist[active]
        max_dist = max_dist[active]
    return rows, columns


def exact_scores(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given pairs, using a fixed summation order so duplicates tie exactly."""
    scores = np.empty(len(rows))
    batch_size = max(_MAX_BUFFERED_VALUES // queries.shape[1] // 8, 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (
            queries.take(rows[batch], axis=0) * candidates.take(columns[batch], axis=0)
        ).sum(axis=1)
    return scores


def top_k_indices_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` highest-scoring entries for each query."""
    order = np.lexsort((ids, -scores, query_ids))
    return order[_positions_in_runs(query_ids[order]) < k]


def _drop_excess_duplicates(candidates: Vectors, max_copies: int) -> Vectors:
    """Keep the ``max_copies`` smallest ids per distinct vector, since the rest can never be neighbours."""
    row_keys = (
        np.ascontiguousarray(candidates.original)
        .view(f"V{candidates.original[0].nbytes}")
        .ravel()
    )
    groups = np.unique(row_keys, return_inverse=True)[1]
    order = np.lexsort((candidates.ids, groups))
    return candidates.rows(order[_positions_in_runs(groups[order]) < max_copies])


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _energy_fraction_bound(
    scanned_dims: int, total_dims: int, z_score: float
) -> np.float32:
    mean = scanned_dims / total_dims
    return np.float32(
        min(mean + z_score * sqrt(2 * mean * (1 - mean) / (total_dims + 2)), 1)
    )


def _split_column_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return [
        vectors[:, start : start + _BLOCK_WIDTH].copy()
        for start in range(0, vectors.shape[1], _BLOCK_WIDTH)
    ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
