"""Cover trees over a block of vectors, with dual-tree traversal for all-pairs cosine similarity search.

The metric is Euclidean distance between unit vectors, which satisfies the triangle inequality. Each level
halves the covering radius of the level above, and a centre remains a centre at all deeper levels
(Beygelzimer, Kakade and Langford, 2006). In depth-first order, every node is a contiguous run of points that
starts at its centre, so a tree is stored as one integer per point: the depth at which it becomes a centre.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from studypulse.llm.arrays import enumerate_runs, is_run_start

# Safety margin for accepting or pruning on distance bounds, well above their rounding error.
DISTANCE_TOLERANCE = 1e-6

_LEVELS_BELOW_CLIQUES = 5
_NET_CHUNK_SIZE = 512
_ELEMENTS_PER_BATCH = 1 << 20
_LARGE_PAIR_THRESHOLD = 256


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each unit vector to an earlier centre within ``radius``, or make it a new centre.

    Return the index of each vector's centre. Centres are more than ``radius`` apart.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    centres = np.empty(0, np.int64)
    for start in range(0, len(points), _NET_CHUNK_SIZE):
        chunk = np.arange(start, min(start + _NET_CHUNK_SIZE, len(points)))
        if len(centres):
            cosines = points[chunk] @ points[centres].T
            is_covered = cosines.max(axis=1) >= min_cosine
            assignments[chunk[is_covered]] = centres[cosines[is_covered].argmax(axis=1)]
            chunk = chunk[~is_covered]
        covers = np.triu(points[chunk] @ points[chunk].T >= min_cosine, 1)
        is_unassigned = np.ones(len(chunk), bool)
        for index in np.flatnonzero(covers.any(axis=1)):
            if is_unassigned[index]:
                assignments[chunk[covers[index] & is_unassigned]] = chunk[index]
                is_unassigned &= ~covers[index]
        centres = np.append(centres, chunk[is_unassigned])
    return assignments


def arrange(vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return the vectors' indices and depths, both in depth-first order."""
    points = normalise_vectors(vectors)
    radii = _level_radii(threshold)
    order = np.arange(len(points))
    depths = np.full(len(points), len(radii) + 1)
    depths[0], runs = 0, [(0, len(points))]
    for depth, radius in enumerate(radii, 1):
        for start, end in runs:
            assignments = build_epsilon_net(points[order[start:end]], radius)
            by_centre = np.argsort(assignments, kind="stable")
            order[start:end] = order[start:end][by_centre]
            depths[start + np.flatnonzero(is_run_start(assignments[by_centre]))[1:]] = (
                depth
            )
        bounds = [*np.flatnonzero(depths <= depth).tolist(), len(points)]
        runs = [(start, end) for start, end in pairwise(bounds) if end - start > 1]
    return order, depths


def _level_radii(threshold: float) -> list[float]:
    """Return the covering radii, halving per level and aligned so that one level's nodes are guaranteed cliques."""
    clique_radius = float(cosine_to_distance(threshold)) / 2 - DISTANCE_TOLERANCE
    return [
        clique_radius * 2.0**k
        for k in range(
            math.floor(math.log2(1 / clique_radius)), -_LEVELS_BELOW_CLIQUES - 1, -1
        )
    ]


@dataclass(frozen=True)
class _Level:
    """One tree level. Node ``i`` holds points ``bounds[i]:bounds[i + 1]``, all within ``radii[i]`` of the first."""

    bounds: np.ndarray
    radii: np.ndarray


class CoverTree:
    """A cover tree over vectors and depths ordered by ``arrange``. The last level has one node per point."""

    def __init__(self, vectors: np.ndarray, depths: np.ndarray, threshold: float):
        self._vectors = rescale_vectors(vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._points = self._vectors / self._norms[:, None]
        self._threshold = threshold
        self._reach = cosine_to_distance(threshold)
        self._levels = []
        for depth in range(len(_level_radii(threshold)) + 2):
            centres = np.flatnonzero(depths <= depth)
            members = np.flatnonzero(depths > depth)
            nodes = np.searchsorted(centres, members) - 1
            radii = np.zeros(len(centres))
            np.maximum.at(
                radii,
                nodes,
                np.linalg.norm(
                    self._points[members] - self._points[centres[nodes]], axis=1
                ),
            )
            self._levels.append(_Level(np.append(centres, len(depths)), radii))

    def linked_runs(
        self, other: CoverTree
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each pair at or above the cosine threshold once, in ``(start, end, other_start, other_end)`` runs.

        Every point in the first run links to every point in the second, so a dense cluster needs only a few runs.
        """
        root = np.zeros(1, np.int64)
        return self._descend(other, 0, root, root)

    def _descend(
        self, other: CoverTree, depth: int, nodes: np.ndarray, other_nodes: np.ndarray
    ) -> Iterator[tuple]:
        left = self._levels[depth]
        right = other._levels[depth]
        runs = start, end, other_start, other_end = (
            left.bounds[nodes],
            left.bounds[nodes + 1],
            right.bounds[other_nodes],
            right.bounds[other_nodes + 1],
        )
        dot_products = np.einsum(
            "ij,ij->i", self._vectors[start], other._vectors[other_start]
        )
        cosines = dot_products / (self._norms[start] * other._norms[other_start])
        distances = cosine_to_distance(cosines)
        radius_sum = left.radii[nodes] + right.radii[other_nodes]
        are_singletons = (end - start == 1) & (other_end - other_start == 1)
        fully_linked = np.where(
            are_singletons,
            cosines >= self._threshold,
            distances + radius_sum <= self._reach - DISTANCE_TOLERANCE,
        )
        if fully_linked.any():
            yield tuple(bound[fully_linked] for bound in runs)
        undecided = (
            ~are_singletons
            & ~fully_linked
            & (distances - radius_sum <= self._reach + DISTANCE_TOLERANCE)
        )
        if undecided.any():
            for pairs in self._child_pairs(
                other, depth, nodes[undecided], other_nodes[undecided]
            ):
                yield from self._descend(other, depth + 1, *pairs)

    def _children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first child index and the child count for each node."""
        first, end = np.searchsorted(
            self._levels[depth + 1].bounds,
            self._levels[depth].bounds[[nodes, nodes + 1]],
        )
        return first, end - first

    def _child_pairs(
        self, other: CoverTree, depth: int, nodes: np.ndarray, other_nodes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield candidate child pairs for the given node pairs, in batches of bounded size."""
        (first, count), (other_first, other_count) = self._children(
            depth, nodes
        ), other._children(depth, other_nodes)
        sizes = count * other_count
        batch_size = max(_ELEMENTS_PER_BATCH // self._vectors.shape[1], 1)
        small_pairs = np.flatnonzero(sizes < _LARGE_PAIR_THRESHOLD)
        for batch in np.split(
            small_pairs,
            np.flatnonzero(is_run_start(np.cumsum(sizes[small_pairs]) // batch_size))[
                1:
            ],
        ):
            pair, offset = enumerate_runs(sizes[batch])
            row, column = np.divmod(offset, other_count[batch][pair])
            yield first[batch][pair] + row, other_first[batch][pair] + column
        for pair in np.flatnonzero(sizes >= _LARGE_PAIR_THRESHOLD):
            columns = other_first[pair] + np.arange(other_count[pair])
            for rows in np.array_split(
                first[pair] + np.arange(count[pair]),
                -(-sizes[pair] // _ELEMENTS_PER_BATCH),
            ):
                row, column = np.divmod(
                    np.flatnonzero(self._may_link(other, depth + 1, rows, columns)),
                    len(columns),
                )
                for start in range(0, len(row), batch_size):
                    yield rows[row[start : start + batch_size]], columns[
                        column[start : start + batch_size]
                    ]

    def _may_link(
        self, other: CoverTree, depth: int, nodes: np.ndarray, other_nodes: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of the node pairs that the distance bound cannot prune.

        With a = distance threshold + left radius and b = right radius, distance <= a + b is equivalent to
        cosine + a*b + b^2/2 >= 1 - a^2/2, whose left-hand side is a single matrix product.
        """
        left = self._levels[depth]
        right = other._levels[depth]
        a = self._reach + DISTANCE_TOLERANCE + left.radii[nodes]
        b = right.radii[other_nodes]
        rows = np.column_stack([self._points[left.bounds[nodes]], a, np.ones(len(a))])
        columns = np.column_stack(
            [other._points[right.bounds[other_nodes]], b, b**2 / 2]
        )
        return rows @ columns.T >= (1 - a**2 / 2)[:, None]
