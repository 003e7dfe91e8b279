"""Vectorized neighbour search that one task runs on the rater lists of one ``Circles`` group."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from starcast.functions.weights import MAX_STARS, RELATIVE_TOLERANCE, RANK_DECIMALS
from starcast.operators.meetings import MIN_OVERLAP

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel for a non-hot anchor, and for a rater with a null id, which gets no weight.
NO_CODE = -1
RATER_DTYPE = np.dtype(
    [("anchor", "i8"), ("anchor_stars", "f8"), ("stars", "f8"), ("entity", "i8")]
)
NEIGHBOUR_SCHEMA = "entity bigint, pivot bigint, neighbour bigint, weight double, stars double, neighbour_rank int"


def pack(*fields: pa.Array) -> pa.Array:
    """Serialize parallel lists of 64-bit numbers with byte-stream-split encoding.

    All first bytes come first, then all second bytes, and so on. Most byte positions barely vary,
    so this compresses well.
    """
    entries = np.hstack(
        [field.flatten().to_numpy().view(np.uint8).reshape(-1, 8) for field in fields]
    )
    bounds = pairwise([0, *fields[0].value_lengths().to_numpy().cumsum().tolist()])
    return pa.array(
        [entries[start:end].tobytes("F") for start, end in bounds], pa.binary()
    )


def search(probe_table: pa.Table, rater_lists: pa.Table, k: int) -> pa.Table:
    """Compute the ``Circles.search`` result for one group.

    Each probe row is either a rating or a request, and refers to a rater list by its id, ``roll``.
    """
    probe_table = probe_table.sort_by([("entity", "ascending"), ("roll", "ascending")])
    probes = {
        name: probe_table[name].fill_null(0).to_numpy()
        for name in (*RATER_DTYPE.names, "roll", "mean")
    }
    is_request = probe_table["scanned"].is_valid().to_numpy()
    is_scanned = probe_table["scanned"].fill_null(False).to_numpy()
    list_ids, raters, means = _flatten_entries(rater_lists.sort_by("roll"))
    entity_codes, rater_codes = (
        np.unique_inverse(side["entity"]).inverse_indices for side in (probes, raters)
    )

    def join_rater_lists(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join the selected probes to their lists; return probe and entry indices and pair keys."""
        start, end = (
            list_ids.searchsorted(probes["roll"][mask], side)
            for side in ("left", "right")
        )
        sizes = end - start
        probe_idx = np.flatnonzero(mask).repeat(sizes)
        entry_idx = np.arange(len(probe_idx)) + (end - sizes.cumsum()).repeat(sizes)
        return (
            probe_idx,
            entry_idx,
            entity_codes[probe_idx] * len(raters) + rater_codes[entry_idx],
        )

    probe_idx, entry_idx, correlated_keys, correlations = _compute_correlations(
        probes, raters, *join_rater_lists(~is_request)
    )
    partner_mask = np.isin(
        entity_codes[probe_idx], entity_codes[is_request & ~is_scanned]
    )
    partner_mask &= raters["entity"][entry_idx] != NO_CODE
    partners = {
        "entity": probes["entity"][probe_idx[partner_mask]],
        "neighbour": raters["entity"][entry_idx[partner_mask]],
        "weight": correlations[partner_mask],
    }

    probe_idx, entry_idx, pair_keys = join_rater_lists(is_scanned)
    weights = (
        MAX_STARS - np.abs(probes["mean"][probe_idx] - means[entry_idx])
    ) / MAX_STARS
    match_idx = correlated_keys.searchsorted(pair_keys)
    is_correlated = np.append(correlated_keys, -1)[match_idx] == pair_keys
    weights[is_correlated] = correlations[match_idx[is_correlated]]

    pivots = probes["roll"] // 2
    request_keys = (
        entity_codes * len(pivots) + np.unique_inverse(pivots).inverse_indices
    )[probe_idx]
    rank_scores = np.nan_to_num(np.floor(weights * 10.0**RANK_DECIMALS + 0.5))
    has_null_id = raters["entity"][entry_idx] == NO_CODE
    rank_scores[has_null_id] = -np.inf
    rank = 1 + np.arange(len(request_keys)) - request_keys.searchsorted(request_keys)
    top_k_idx = np.lexsort((pair_keys, -rank_scores, request_keys))[rank <= k]
    neighbours = {
        "entity": probes["entity"][probe_idx[top_k_idx]],
        "pivot": pivots[probe_idx[top_k_idx]],
        "neighbour": pa.array(
            raters["entity"][entry_idx[top_k_idx]], mask=has_null_id[top_k_idx]
        ),
        "weight": pa.array(weights[top_k_idx], mask=has_null_id[top_k_idx]),
        "stars": raters["stars"][entry_idx[top_k_idx]],
        "neighbour_rank": rank[rank <= k].astype(np.int32),
    }
    return pa.concat_tables(
        map(pa.table, (neighbours, partners)), promote_options="default"
    )


def _flatten_entries(
    rater_lists: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list id, rater and mean of each entry. Missing means are filled with zeros."""
    raters = rater_lists["raters"].to_pylist()
    sizes = [len(packed) // RATER_DTYPE.itemsize for packed in raters]
    means = [
        packed or bytes(8 * n)
        for packed, n in zip(rater_lists["means"].to_pylist(), sizes)
    ]
    list_ids = rater_lists["roll"].to_numpy().repeat(sizes)
    return (
        list_ids,
        _unpack_array(raters, RATER_DTYPE),
        _unpack_array(means, np.dtype(float)),
    )


def _unpack_array(buffers: Sequence[bytes], dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
        for buffer in (b"", *buffers)
    ]
    return np.frombuffer(np.concatenate(byte_planes, axis=1).tobytes("F"), dtype)


def _compute_correlations(
    probes: dict,
    raters: np.ndarray,
    probe_idx: np.ndarray,
    entry_idx: np.ndarray,
    pair_keys: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return one joined row and the correlation per pair with enough overlap, sorted by pair key."""
    order = pair_keys.argsort(kind="stable")
    probe_idx = probe_idx[order]
    entry_idx = entry_idx[order]
    pair_keys = pair_keys[order]
    group_starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
    terms = _compute_pearson_terms(
        probes["stars"][probe_idx], raters["stars"][entry_idx]
    )
    sums = np.array([np.add.reduceat(term, group_starts) for term in terms])
    probe_idx = probe_idx[group_starts]
    entry_idx = entry_idx[group_starts]
    pair_keys = pair_keys[group_starts]
    anchor = probes["anchor"][probe_idx]
    shares_anchor = (anchor == raters["anchor"][entry_idx]) & (anchor != NO_CODE)
    x = probes["anchor_stars"][probe_idx[shares_anchor]]
    y = raters["anchor_stars"][entry_idx[shares_anchor]]
    sums[:, shares_anchor] += _compute_pearson_terms(x, y)
    is_valid = sums[0] >= MIN_OVERLAP
    return (
        probe_idx[is_valid],
        entry_idx[is_valid],
        pair_keys[is_valid],
        _pearson(*sums[:, is_valid]),
    )


def _compute_pearson_terms(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    return np.ones(len(x)), x, y, x * x, y * y, x * y


def _pearson(n: np.ndarray, *sums: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``weights.pearson``."""

    def compute_scaled_covariance(
        products: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        difference = n * products - left * right
        return np.where(
            np.abs(difference) > RELATIVE_TOLERANCE * np.abs(n * products),
            difference,
            0,
        )

    x, y, xx, yy, xy = sums
    denominator = np.sqrt(
        compute_scaled_covariance(xx, x, x) * compute_scaled_covariance(yy, y, y)
    )
    return np.divide(
        compute_scaled_covariance(xy, x, y),
        denominator,
        np.zeros(len(n)),
        where=denominator != 0,
    ).clip(-1, 1)
