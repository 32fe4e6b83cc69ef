"""Vantage-point trees over 64-bit fingerprints.

A node splits its fingerprints at the median Hamming distance to a vantage point. By the triangle
inequality, if a query is at distance d from that point, its neighbours' distances differ from d
by at most the search radius, so most queries can prune one branch.

Distances between unrelated fingerprints cluster around 32, where a radius of four prunes little. A
forest prunes far more: each tree measures distance on its own bit slice, with a search radius of
0 or 1. No pair is missed, as a pair exceeding the radius in every tree exceeds the overall radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

_ALL_BITS = (1 << 64) - 1
_VANTAGE_CANDIDATES = 4


class Metric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the search radius."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        """Return the distance from each point to ``vantage``."""
        return np.bitwise_count(
            (points ^ np.uint64(vantage)) & np.uint64(self.mask)
        ).view(np.int8)


class Leaf(NamedTuple):
    """A numbered leaf node and its fingerprints."""

    number: int
    members: np.ndarray


@dataclass(frozen=True, slots=True)
class Node:
    """An internal node. Fingerprints within ``median`` of ``vantage`` go to ``inner``, the rest to ``outer``."""

    metric: Metric
    vantage: int
    median: int
    inner: "Node | Leaf"
    outer: "Node | Leaf"


def forest_metrics(radius: int) -> list[Metric]:
    """Return metrics on disjoint bit slices, such that any pair within ``radius`` matches in at least one."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    num_bands = radius + 1
    spans = [(start, min(start + 2, num_bands)) for start in range(0, num_bands, 2)]
    return [
        Metric(
            (1 << 64 * end // num_bands) - (1 << 64 * start // num_bands),
            end - start - 1,
        )
        for start, end in spans
    ]


def build_tree(
    points: np.ndarray,
    metric: Metric,
    radius: int,
    leaf_size: int,
    leaf_ids: Iterator[int] | None = None,
) -> Node | Leaf:
    """Build a tree over distinct points, splitting on all bits where they are equal on the metric's slice."""
    leaf_ids = leaf_ids or count()
    if len(points) <= leaf_size:
        return Leaf(next(leaf_ids), points)
    if not metric.distances(points, points[0]).any():
        metric = Metric(_ALL_BITS, radius)
    candidates = points[:: -(-len(points) // _VANTAGE_CANDIDATES)].tolist()
    _, median, vantage = min(
        (*_find_balanced_split(metric.distances(points, point)), point)
        for point in candidates
    )
    is_inner = metric.distances(points, vantage) <= median
    branches = [
        build_tree(points[mask], metric, radius, leaf_size, leaf_ids)
        for mask in (is_inner, ~is_inner)
    ]
    return Node(metric, vantage, median, *branches)


def route_to_leaves(
    tree: Node | Leaf, points: np.ndarray, probes: np.ndarray
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each leaf with the points assigned to it and the probes that may have a neighbour in it.

    A probe descends into every branch its search radius overlaps. At each split, inner points near
    the boundary also become probes of the outer branch, so each pair is compared once.
    """
    stack = [(tree, points, probes)]
    while stack:
        node, points, probes = stack.pop()
        if not len(points) and not len(probes):
            continue
        if isinstance(node, Leaf):
            yield node, points, probes
            continue
        radius = node.metric.reach
        point_offsets = node.metric.distances(points, node.vantage) - node.median
        probe_offsets = node.metric.distances(probes, node.vantage) - node.median
        boundary_points = points[(point_offsets <= 0) & (point_offsets > -radius)]
        stack.append(
            (node.inner, points[point_offsets <= 0], probes[probe_offsets <= radius])
        )
        stack.append(
            (
                node.outer,
                points[point_offsets > 0],
                np.concatenate([probes[probe_offsets > -radius], boundary_points]),
            )
        )


def find_near_pairs(
    tree: Node | Leaf, points: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield batches of (point or probe, tree member) pairs within ``radius``, excluding exact matches."""
    for leaf, leaf_points, leaf_probes in route_to_leaves(tree, points, probes):
        queries = np.concatenate([leaf_points, leaf_probes])
        for batch in np.array_split(queries, -(-len(queries) // 2048)):
            distances = np.bitwise_count(batch[:, None] ^ leaf.members)
            rows, columns = np.divmod(
                np.flatnonzero((distances <= radius) & (distances > 0)),
                len(leaf.members),
            )
            if len(rows):
                yield np.stack([batch[rows], leaf.members[columns]])


def _find_balanced_split(distances: np.ndarray) -> tuple[int, int]:
    """Return the size imbalance and the distance threshold of the most balanced split."""
    imbalances = np.abs(2 * np.cumsum(np.bincount(distances)) - len(distances))
    return int(imbalances.min()), int(imbalances.argmin())
