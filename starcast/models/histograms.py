"""Per-shard gradient histograms, split finding and leaf value computation for boosted trees.

Gradient statistics (*stats*) are stored as complex numbers, so one addition per row updates two
totals: the residual sum in the real part and the row count in the imaginary part.

A *run* is a sequence of consecutive rows with equal bins in a feature group, such as one user's
rows in the user features. Stats are pre-aggregated by run and node before being added to that
group's histograms. Rows that form no runs produce the same histograms, just more slowly.

A *cohort* is a set of trees with the same splits so far, in any order. Trees that start together
see the same residuals, so the more rows there are, the longer their splits match. Node and cell
indices are computed once per cohort; each tree still gets the stats of its own row sample.

Only splits outside the group divide a run, so trees that share those splits form a *family*. All
rows are summed once per family, and each tree subtracts its few out-of-sample rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from starcast.models import trees
from starcast.models.totals import Totals
from starcast.models.trees import BoostingSettings, TreeArrays

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_SCHEMA = "task bigint, bins binary, residuals binary, draws binary"
# Sentinel that marks the totals used to choose a tree's next split.
SPLIT = -1
# A joint feature histogram with more cells than this would not fit in the CPU cache.
MAX_JOINT_CELLS = 1 << 17
# Rows are processed in tiles of this size to keep intermediate arrays in the CPU cache.
TILE_ROWS = 1 << 16
# Runs are pre-aggregated only if the required table has at most this many slots per row.
MAX_SLOTS_PER_ROW = 32
# Above this many slots per row, across all of a family's tables, empty slots are omitted.
DENSE_SLOTS_PER_ROW = 2
# A family's stats are all held in memory at once, so larger families are split.
MAX_FAMILY_TREES = 24
# Approximate cost of selecting a row and subtracting it from a sum, relative to adding it.
SUBTRACTION_COST = 3
# Finished trees share one output lookup table if that leaves at least this many rows per entry.
MIN_ROWS_PER_OUTPUT = 128
# Large odd constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps each unfinished tree to the features and bin thresholds of its splits so far.
Splits = Mapping[int, tuple[np.ndarray, np.ndarray]]


class Shard(NamedTuple):
    """One task's rows: their ``bins`` by feature, their ``residuals`` and random ``draws``."""

    task: int
    bins: np.ndarray
    residuals: np.ndarray
    draws: np.ndarray

    def packed(self) -> pa.RecordBatch:
        """Serialize the shard as a single-row record batch."""
        return pa.record_batch(
            [[self.task], *([array.tobytes()] for array in self[1:])], self._fields
        )

    def take(self, rows: np.ndarray) -> Shard:
        """Return a shard with only the given rows, in the given order."""
        return Shard(self.task, *(array.take(rows, axis=-1) for array in self[1:]))

    def kinds(self, group: Sequence[int]) -> np.ndarray:
        """Return a hash of each row's bins in the given feature group."""
        hashes = np.zeros(len(self.draws), np.uint64)
        for feature in group:
            hashes = (hashes + self.bins[feature]) * HASH_MULTIPLIER
        return (hashes >> np.uint64(24)).astype(np.int64)


class BinRuns:
    """Run-length encoding of a shard's bins in a feature ``group``. Runs never span two tiles.

    Attributes:
        bins: bins by feature and run. Features outside the group are 0, which exceeds no cut.
        tiles: each tile's row slice, first run index, and per-row run index relative to that run.
    """

    def __init__(self, shard: Shard, group: Sequence[int]) -> None:
        self.group = list(group)
        self.tallies = shard.residuals + 1j
        is_run_start = np.zeros(len(shard.draws), bool)
        is_run_start[::TILE_ROWS] = True
        for feature in group:
            is_run_start[1:] |= shard.bins[feature, 1:] != shard.bins[feature, :-1]
        run_starts = np.flatnonzero(is_run_start)
        run_ids = is_run_start.cumsum() - 1
        self.bins = np.zeros((len(shard.bins), len(run_starts)), np.uint8)
        for feature in group:
            self.bins[feature] = shard.bins[feature].take(run_starts)
        self.tiles = [
            (
                rows,
                run_ids[rows.start],
                (run_ids[rows] - run_ids[rows.start]).astype(np.uint32),
            )
            for rows in _tiles(len(run_ids))
        ]
        self._bundles = {}

    def branches(self, features: np.ndarray, cuts: np.ndarray) -> BranchEncoder:
        """Return an encoder for the splits outside the group, which are those that divide a run."""
        return BranchEncoder(
            split
            for split in _to_split_tuples(features, cuts)
            if split[0] not in self.group
        )

    def bundles(self, max_cells: int) -> list[tuple[dict[int, int], np.ndarray]]:
        """Pack the features into bundles of at most ``max_cells`` joint bins each.

        A feature that exceeds the limit gets its own bundle. For each bundle, return the bin counts
        keyed by feature index within the group, and each run's joint bin.
        """
        if max_cells not in self._bundles:
            sizes = [int(self.bins[feature].max()) + 1 for feature in self.group]
            bundles = []
            for idx in np.argsort(sizes)[::-1]:
                candidates = [
                    b
                    for b in bundles
                    if math.prod(b.values()) * sizes[idx] <= max_cells
                ]
                if candidates:
                    candidates[0][idx] = sizes[idx]
                else:
                    bundles.append({idx: sizes[idx]})
            self._bundles[max_cells] = [
                (bundle, self._combinations(bundle)) for bundle in bundles
            ]
        return self._bundles[max_cells]

    def _combinations(self, bundle: dict[int, int]) -> np.ndarray:
        joint_bins = np.zeros(self.bins.shape[1], np.uint32)
        for idx, size in bundle.items():
            joint_bins = joint_bins * size + self.bins[self.group[idx]]
        return joint_bins.astype(np.min_scalar_type(math.prod(bundle.values()) - 1))


class BranchEncoder:
    """Encodes the ``count`` possible outcomes of a set of (feature, cut) splits as branch indices.

    An index is a mixed-radix number with one digit per feature: the count of cuts below the row's
    bin.
    """

    def __init__(self, splits: Iterable[tuple[int, int]]) -> None:
        self.cuts: dict[int, list[int]] = {}
        for feature, cut in sorted(set(splits)):
            self.cuts.setdefault(feature, []).append(cut)
        self.count = math.prod(len(cuts) + 1 for cuts in self.cuts.values())

    def of_rows(self, bins: np.ndarray) -> np.ndarray:
        """Return the branch index of each row."""
        dtype = np.min_scalar_type(self.count)
        weight = self.count
        branch = 0
        byte = np.zeros(bins.shape[1], np.uint8)
        count = 1
        for feature, cuts in self.cuts.items():
            # uint8 arithmetic is much faster, so accumulate digits in one byte while they fit.
            if count * (len(cuts) + 1) > 256:
                branch = branch + byte.astype(dtype) * weight
                byte = np.zeros_like(byte)
                count = 1
            if count > 1:
                byte *= len(cuts) + 1
            for cut in cuts:
                byte += (bins[feature] > cut).view(np.uint8)
            count = count * (len(cuts) + 1)
            weight = weight // (len(cuts) + 1)
        return branch + byte.astype(dtype, copy=False)

    def nodes(self, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Map each branch to a tree node, treating splits on other features as false."""
        node = np.zeros(1, np.uint16)
        levels = list(enumerate(_to_split_tuples(features, cuts)[::-1]))
        for feature, feature_cuts in reversed(self.cuts.items()):
            node_bits = np.zeros(len(feature_cuts) + 1, np.uint16)
            for height, (split_feature, cut) in levels:
                if split_feature == feature:
                    node_bits[feature_cuts.index(cut) + 1 :] += 1 << height
            node = np.add.outer(node_bits, node).ravel()
        return node


def group_trees_into_cohorts(
    splits: Splits, ignored_features: Sequence[int] = ()
) -> list[list[int]]:
    """Group trees by their set of splits, excluding splits on ``ignored_features``."""
    cohorts = {}
    for tree, tree_splits in splits.items():
        key = frozenset(
            split
            for split in _to_split_tuples(*tree_splits)
            if split[0] not in ignored_features
        )
        cohorts.setdefault(key, []).append(tree)
    return list(cohorts.values())


def group_trees_into_families(
    splits: Splits, group: Sequence[int]
) -> list[tuple[int, ...]]:
    """Group trees into families of bounded size for the given feature group."""
    return [
        batch
        for family in group_trees_into_cohorts(splits, group)
        for batch in batched(family, MAX_FAMILY_TREES)
    ]


def _to_split_tuples(
    features: np.ndarray, cuts: np.ndarray
) -> tuple[tuple[int, int], ...]:
    return tuple(zip(features.tolist(), cuts.tolist()))


def read_shards(
    batches: Iterable[pa.RecordBatch], finished_trees: TreeArrays = ()
) -> Iterator[Shard]:
    """Deserialize shards and subtract the ``finished_trees`` predictions from their residuals."""
    for batch in batches:
        for task, bins, residuals, draws in zip(*batch.select(Shard._fields).columns):
            residuals = np.frombuffer(residuals.as_buffer()).copy()
            bins = np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, len(residuals))
            for encoder, outputs in _merge_trees(
                finished_trees, len(residuals) // MIN_ROWS_PER_OUTPUT
            ):
                for rows in _tiles(len(residuals)):
                    residuals[rows] -= outputs.take(encoder.of_rows(bins[:, rows]))
            yield Shard(
                task.as_py(),
                bins,
                residuals,
                np.frombuffer(draws.as_buffer(), np.uint64),
            )


def _merge_trees(
    forest: TreeArrays, max_branches: int
) -> Iterator[tuple[BranchEncoder, np.ndarray]]:
    """Merge consecutive trees, which tend to share splits, into per-branch output lookup tables."""
    chunks = []
    for tree in zip(*forest):
        splits = set(_to_split_tuples(*tree[:2]))
        if not chunks or BranchEncoder(chunks[-1][0] | splits).count > max_branches:
            chunks.append((set(), []))
        chunks[-1][0].update(splits)
        chunks[-1][1].append(tree)
    for splits, members in chunks:
        encoder = BranchEncoder(splits)
        yield encoder, sum(
            leaves.take(encoder.nodes(*tree_splits)) for *tree_splits, leaves in members
        )


def sample_rows(draws: np.ndarray, tree: int, settings: BoostingSettings) -> np.ndarray:
    """Return the row indices sampled for a tree. Selection depends only on each row's own draw."""
    return np.flatnonzero(_make_row_sampler(tree, settings)(draws))


def _make_row_sampler(
    tree: int, settings: BoostingSettings
) -> Callable[[np.ndarray], np.ndarray]:
    salt, multiplier = np.random.SeedSequence([settings.seed, tree]).generate_state(
        2, np.uint64
    )
    multiplier, threshold = (
        multiplier | np.uint64(1),
        round(settings.subsample * 2**32) << 32,
    )

    def is_sampled(draws: np.ndarray) -> np.ndarray:
        hashes = draws ^ salt
        hashes *= multiplier
        return hashes < threshold

    return is_sampled


def _tiles(n_rows: int) -> Iterator[slice]:
    return (slice(start, start + TILE_ROWS) for start in range(0, n_rows, TILE_ROWS))


def compute_split_totals(
    shard: Shard,
    tree: int,
    tree_splits: Splits,
    settings: BoostingSettings,
    runs: BinRuns | None = None,
) -> Totals:
    """Sum the stats of a tree's sampled rows by feature, node and bin.

    If ``runs`` is given, only the features in its group are included.
    """
    runs = runs or BinRuns(shard, range(len(shard.bins)))
    return compute_cohort_totals(shard, [tree], tree_splits, settings, runs)[tree]


def compute_cohort_totals(
    shard: Shard,
    family: Sequence[int],
    tree_splits: Splits,
    settings: BoostingSettings,
    runs: BinRuns,
) -> dict[int, Totals]:
    """Return the ``compute_split_totals`` result for each tree in a cohort or a whole family."""
    samplers = (_make_row_sampler(tree, settings) for tree in family)
    run_ids, branch, *tile_stats = zip(
        *_run_tallies(shard, runs, *tree_splits[family[0]], *samplers)
    )
    run_ids, branch, tile_stats = (
        np.concatenate(run_ids),
        np.concatenate(branch),
        dict(zip(family, tile_stats)),
    )

    @cache
    def get_bundles(max_cells: int) -> list[tuple[dict[int, int], np.ndarray]]:
        return [
            (bundle, joint_bins.take(run_ids))
            for bundle, joint_bins in runs.bundles(max_cells)
        ]

    # When stats far outnumber cells, a joint histogram covers several features with one addition.
    n_cells = min(len(run_ids) // 2, MAX_JOINT_CELLS)
    totals = {}
    for cohort in group_trees_into_cohorts(
        {tree: tree_splits[tree] for tree in family}
    ):
        splits = tree_splits[cohort[0]]
        node = trees.compute_leaf_indices(runs.bins, *splits).take(run_ids)
        nodes, node_idx = _find_nonempty_nodes(
            node + runs.branches(*splits).nodes(*splits).take(branch)
        )
        max_cells = 1 << max(0, (n_cells // max(1, len(nodes))).bit_length() - 1)
        shape = (len(runs.group), len(nodes), settings.n_thresholds + 1)
        stats = [np.concatenate(tile_stats.pop(tree)) for tree in cohort]
        histograms = _build_histograms(
            shape, node_idx.astype(np.uint32), get_bundles(max_cells), stats
        )
        for tree in cohort:
            histogram = histograms.pop(0)
            tree_nodes = _renumber_nodes(nodes, splits, tree_splits[tree])
            nonempty = np.flatnonzero(histogram[0].imag.any(axis=1))
            nonempty = nonempty[tree_nodes[nonempty].argsort()]
            totals[tree] = Totals(
                tree_nodes[nonempty], histogram.take(nonempty, axis=1)
            )
    return totals


def _build_histograms(
    shape: tuple[int, int, int],
    place: np.ndarray,
    bundles: list,
    stats: list[np.ndarray],
) -> list[np.ndarray]:
    """Sum each array in ``stats`` by feature, node index (``place``) and bin."""
    histograms = [np.zeros(shape, complex) for _ in stats]
    for bundle, joint_bins in bundles:
        cell_idx = (place * math.prod(bundle.values()) + joint_bins).astype(np.intp)
        *leading_features, (last_feature, n_last_bins) = bundle.items()
        for histogram, tree_stats in zip(histograms, stats):
            joint = np.zeros((shape[1], *bundle.values()), complex)
            np.add.at(joint.reshape(-1), cell_idx, tree_stats)
            for feature, n_bins in leading_features:
                histogram[feature, :, :n_bins] = joint.sum(
                    axis=tuple(range(2, joint.ndim))
                )
                joint = joint.sum(axis=1)
            histogram[last_feature, :, :n_last_bins] = joint
    return histograms


def _renumber_nodes(
    nodes: np.ndarray, source_splits: tuple, target_splits: tuple
) -> np.ndarray:
    """Convert node ids from the order of ``source_splits`` to the order of ``target_splits``."""
    splits_by_height = _to_split_tuples(*source_splits)[::-1]
    renumbered = np.zeros_like(nodes)
    for split in _to_split_tuples(*target_splits):
        renumbered = 2 * renumbered + (nodes >> splits_by_height.index(split) & 1)
    return renumbered


def _run_tallies(
    shard: Shard,
    runs: BinRuns,
    features: np.ndarray,
    cuts: np.ndarray,
    *lotteries: Callable,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Aggregate each tile by run and branch.

    Yield the run ids, the branch indices and one stats array per row sampler in ``lotteries``.
    """
    encoder = runs.branches(features, cuts)
    for rows, first_run, run_ids in runs.tiles:
        n_slots = (int(run_ids[-1]) + 1) * encoder.count
        slot = run_ids.astype(np.min_scalar_type(n_slots)) * encoder.count
        slot += encoder.of_rows(shard.bins[:, rows])
        masks = [is_sampled(shard.draws[rows]) for is_sampled in lotteries]
        slots, sums = _sum_by_slot(slot, n_slots, runs.tallies[rows], masks)
        run_ids = slots // encoder.count
        yield run_ids.astype(np.intp) + first_run, (
            slots - run_ids * encoder.count
        ).astype(np.intp), *sums


def _sum_by_slot(
    slot: np.ndarray, n_slots: int, stats: np.ndarray, draws: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty slots and their summed stats for each sample mask in ``draws``.

    Very sparse input is not aggregated, so slots may repeat.
    """

    def scatter_add(indices: np.ndarray, n_entries: int) -> np.ndarray:
        sums = np.zeros((len(draws), 1 + n_entries), complex)
        if _is_subtraction_cheaper(draws):
            indices = indices.astype(np.intp)
            np.add.at(sums[0], indices, stats)
            sums[1:] = sums[0]
            for mask, sample_sums in zip(draws, sums):
                excluded = np.flatnonzero(~mask)
                np.subtract.at(
                    sample_sums, indices.take(excluded), stats.take(excluded)
                )
            return sums
        for mask, sample_sums in zip(draws, sums):
            # Indices are 1-based, which reserves 0 for out-of-sample rows.
            np.add.at(
                sample_sums, (indices * mask.view(np.uint8)).astype(np.intp), stats
            )
        return sums

    if len(draws) * n_slots <= DENSE_SLOTS_PER_ROW * len(slot):
        sums = scatter_add(slot + 1, n_slots)
        nonempty = np.flatnonzero((sums.imag[:, 1:] > 0).any(axis=0))
        return nonempty.astype(slot.dtype), sums.take(nonempty + 1, axis=1)
    if n_slots > MAX_SLOTS_PER_ROW * len(slot):
        sampled = np.flatnonzero(np.any(draws, axis=0))
        return slot.take(sampled), np.take(draws, sampled, axis=1) * stats.take(sampled)
    is_nonempty = np.zeros(n_slots, bool)
    dense_idx = np.empty(n_slots, slot.dtype)
    is_nonempty[slot] = True
    nonempty = np.flatnonzero(is_nonempty)
    dense_idx[nonempty] = np.arange(1, 1 + len(nonempty))
    return (
        nonempty.astype(slot.dtype),
        scatter_add(dense_idx.take(slot), len(nonempty))[:, 1:],
    )


def _is_subtraction_cheaper(draws: Sequence[np.ndarray]) -> bool:
    """Return whether it is faster to sum all rows once and subtract those each sample excludes."""
    excluded_fraction = 1 - np.count_nonzero(draws[0]) / len(draws[0])
    return 1 + SUBTRACTION_COST * excluded_fraction * len(draws) < len(draws)


def compute_leaf_totals(
    shard: Shard, tree_splits: Splits, settings: BoostingSettings
) -> Iterator[tuple[tuple[int, int], Totals]]:
    """Yield the totals needed to solve the leaves of full-depth trees, keyed by pair of tree ids.

    ``(tree, tree)`` holds the stats of the tree's sampled rows by leaf. ``(tree, earlier_tree)``
    holds the count of those rows by pair of leaves.
    """
    assignments = []
    for cohort in group_trees_into_cohorts(tree_splits):
        leaves, leaf_idx = _find_nonempty_nodes(
            trees.compute_leaf_indices(shard.bins, *tree_splits[cohort[0]])
        )
        leaves = leaves.astype(np.uint32)
        leaves_by_tree = {
            tree: _renumber_nodes(leaves, tree_splits[cohort[0]], tree_splits[tree])
            for tree in cohort
        }
        assignments.append((leaves_by_tree, leaf_idx.astype(np.uint16)))
    for tree, leaves, leaf_idx in (
        (*item, idx) for by_tree, idx in assignments for item in by_tree.items()
    ):
        rows = sample_rows(shard.draws, tree, settings)
        sampled_leaf_idx = leaf_idx.take(rows).astype(np.uint32)
        leaf_stats = np.zeros(len(leaves), complex)
        for tile in _tiles(len(rows)):
            np.add.at(
                leaf_stats,
                sampled_leaf_idx[tile],
                shard.residuals.take(rows[tile]) + 1j,
            )
        yield (tree, tree), _to_sorted_totals(leaves, leaf_stats)
        for other_leaves, other_leaf_idx in (
            entry for entry in assignments if min(entry[0]) < tree
        ):
            width = len(other_leaves[min(other_leaves)])
            pairs, n_rows = _count_values(
                sampled_leaf_idx * width + other_leaf_idx.take(rows),
                len(leaves) * width,
            )
            first, second = np.divmod(pairs, width)
            for other_tree in (tree_id for tree_id in other_leaves if tree_id < tree):
                pairs = (
                    leaves[first] << settings.depth | other_leaves[other_tree][second]
                )
                yield (tree, other_tree), _to_sorted_totals(pairs, n_rows)


def _to_sorted_totals(keys: np.ndarray, values: np.ndarray) -> Totals:
    order = keys.argsort(kind="stable")
    return Totals(keys.take(order), values.take(order)[None])


def _count_values(
    numbers: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``numbers`` and their counts. All must be below ``upper_bound``."""
    if upper_bound > 4 * len(numbers):
        return np.unique(numbers, return_counts=True)
    counts = np.bincount(numbers)
    distinct = np.flatnonzero(counts > 0)
    return distinct, counts.take(distinct)


def _find_nonempty_nodes(node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty nodes and each row's index into them. Most deep nodes are empty."""
    is_nonempty = np.bincount(node, minlength=1) > 0
    return np.flatnonzero(is_nonempty), (is_nonempty.cumsum() - 1).take(node)


def find_best_split(histograms: Totals, penalty: float) -> tuple[float, int, int]:
    """Return the best gain in penalised squared error, with its feature and bin (first on ties)."""
    gains = []
    for histogram in histograms.values:
        left = histogram.cumsum(axis=1)
        sides = (left, left[:, -1:] - left)
        gains.append(
            sum(side.real**2 / (side.imag + penalty) for side in sides).sum(axis=0)[:-1]
        )
    return float(np.max(gains)), *divmod(int(np.argmax(gains)), len(gains[0]))


def solve_leaves(
    tree_splits: Splits,
    get_totals: Callable[[tuple[int, int]], Totals],
    settings: BoostingSettings,
) -> np.ndarray:
    """Compute leaf values tree by tree, subtracting earlier trees' predictions from residuals."""
    n_leaves, leaf_values = 1 << settings.depth, {}
    for tree in tree_splits:
        stats = np.zeros(n_leaves, complex)
        nonempty, (leaf_stats,) = get_totals((tree, tree))
        stats[nonempty] = leaf_stats
        for other_tree, other_values in leaf_values.items():
            pairs, (n_rows,) = get_totals((tree, other_tree))
            leaf_ids, other_leaf_ids = np.divmod(pairs, n_leaves)
            stats -= np.bincount(
                leaf_ids, n_rows * other_values[other_leaf_ids], n_leaves
            )
        shrunk_values = (
            settings.learning_rate * stats.real / (stats.imag + settings.penalty)
        )
        leaf_values[tree] = trees.quantize(shrunk_values)
    return np.stack(list(leaf_values.values()))
