"""Metric-space similarity join of the sets within one task, using Voronoi partitioning.

Each set is assigned to the cell of its nearest pivot. Jaccard distance obeys the triangle
inequality, so any match within the join radius is at most two radii farther from that pivot than
from its own. Sets in this window are replicated to the cell, and each cell is joined recursively.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from starcast.llm.sliding import flag_run_starts
from starcast.llm.texts import batch_by_weight

N_PIVOTS = 8
# Distance from every set to a virtual pivot, whose cell takes the sets far from all real pivots.
# Half the maximum distance is the smallest value that preserves the triangle inequality.
OUTER_DISTANCE = 0.5
# Split a cell only if at most this fraction of the comparisons remains.
MAX_SPLIT_COST_RATIO = 0.7
# Maximum sets and elements per tile. Cells that fit in one tile are compared by brute force.
TILE_SETS = 128
TILE_ELEMENTS = 1 << 16


def assign_voronoi_cells(
    distances: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given set-to-pivot distances, return each set's primary cell and window membership mask."""
    distances = np.column_stack([distances, np.full(len(distances), OUTER_DISTANCE)])
    max_distance = distances.min(axis=1, keepdims=True) + 2 * (1 - percent / 100) + 1e-9
    return distances.argmin(axis=1), distances <= max_distance


class Region:
    """A group of sets to join, each given by its size and its sorted, potentially shared elements.

    Two sets are linked if their Jaccard similarity is at least ``percent``. With ``every_link``,
    all matching pairs are stored in ``links``. Otherwise ``roots`` maps each set to the lowest
    index in its connected component so far, and already connected sets are not compared.
    """

    def __init__(
        self,
        sizes: Sequence[int],
        elements: Sequence[bytes],
        percent: int,
        every_link: bool,
    ):
        self.sizes = np.array(sizes)
        self.elements = [np.frombuffer(packed, np.uint64) for packed in elements]
        self.percent = percent
        self.every_link = every_link
        self.roots = np.arange(len(sizes))
        self.links: dict[tuple[int, int], float] = {}

    def join(self, is_primary: np.ndarray) -> None:
        """Find the links of the primary (non-replica) sets, selected by the ``is_primary`` mask."""
        rng = np.random.default_rng(0)
        pending_cells = [(np.arange(len(is_primary)), is_primary)]
        while pending_cells:
            members, is_primary = pending_cells.pop()
            if not is_primary.any() or self._are_settled(members):
                continue
            if len(self._tiles(members)) > 1:
                pivots = rng.permutation(members[is_primary])[:N_PIVOTS]
                nearest, windows = assign_voronoi_cells(
                    self.distances(members, pivots), self.percent
                )
                split_cost = windows.sum(axis=0)[nearest[is_primary]].sum()
                if split_cost <= MAX_SPLIT_COST_RATIO * is_primary.sum() * len(members):
                    for cell, window in enumerate(windows.T):
                        pending_cells.append(
                            (members[window], (is_primary & (nearest == cell))[window])
                        )
                    continue
            self._compare_directly(members[is_primary], members[~is_primary])

    def distances(self, members: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the member-to-pivot distance matrix, recording any links found as a side effect."""
        pivot_tiles = self._tiles(pivots)
        return np.block(
            [
                [self._compare(tile, other) for other in pivot_tiles]
                for tile in self._tiles(members)
            ]
        )

    def _compare_directly(self, primaries: np.ndarray, replicas: np.ndarray) -> None:
        # Sort by component so that tile pairs that are already connected can be skipped.
        primary_tiles, replica_tiles = (
            self._tiles(side[self.roots[side].argsort()])
            for side in (primaries, replicas)
        )
        for i, tile in enumerate(primary_tiles):
            for other in primary_tiles[i:] + replica_tiles:
                if not self._are_settled(np.concatenate([tile, other])):
                    self._compare(tile, other)

    def _are_settled(self, members: np.ndarray) -> bool:
        return not self.every_link and not np.ptp(self.roots[members])

    def _tiles(self, members: np.ndarray) -> list[np.ndarray]:
        def get_weight(member: int) -> int:
            return max(len(self.elements[member]), TILE_ELEMENTS // TILE_SETS)

        return [
            np.array(tile)
            for tile in batch_by_weight(members.tolist(), get_weight, TILE_ELEMENTS)
        ]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = _intersection_sizes(
            *([self.elements[member] for member in side] for side in (left, right))
        )
        union = self.sizes[left, None] + self.sizes[right] - intersection
        similarity = intersection / union
        rows, columns = np.nonzero(100 * intersection >= self.percent * union)
        src, dst = left[rows], right[columns]
        if self.every_link:
            pairs = zip(np.minimum(src, dst).tolist(), np.maximum(src, dst).tolist())
            self.links.update(zip(pairs, similarity[rows, columns].tolist()))
        else:
            self._connect(src, dst)
        return 1 - similarity

    def _connect(self, src: np.ndarray, dst: np.ndarray) -> None:
        while (disconnected := self.roots[src] != self.roots[dst]).any():
            src = self.roots[src[disconnected]]
            dst = self.roots[dst[disconnected]]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of membership matrices over ``right``'s elements."""
    universe = np.sort(np.concatenate(right))
    universe = universe[flag_run_starts(universe)]
    exact_dtype = np.float32 if len(universe) < 1 << 24 else np.float64

    def build_membership_matrix(sets: list[np.ndarray]) -> np.ndarray:
        elements = np.concatenate(sets)
        column_indices = universe.searchsorted(elements).clip(max=len(universe) - 1)
        present = np.flatnonzero(universe[column_indices] == elements)
        row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        matrix = np.zeros((len(sets), len(universe)), exact_dtype)
        matrix[row_indices[present], column_indices[present]] = 1
        return matrix

    return (build_membership_matrix(left) @ build_membership_matrix(right).T).astype(
        np.int64
    )
