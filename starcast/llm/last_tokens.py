"""Dynamic programming for BPE prefix token counts, vectorised across many pieces of text.

The encoding of a prefix is the encoding of a shorter prefix plus one last token, so each count is
an earlier count plus one. Among the tokens ending at a position, the correct one is the only one
compatible with the preceding last token, meaning that no merge crosses their boundary.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd

from starcast.llm.texts import BoundedCache

N_BYTES = 256
# Too few pieces exceed this length for vectorisation to pay off, so a scalar loop finishes them.
LOCKSTEP_BYTES = 96
# Number of token-pair compatibility results that each task caches for the scalar loop.
CACHE_SIZE = 100_000

# Maps each multi-byte token to the rank of the merge that creates it and its left and right parts.
MergeOrigins = dict[str, tuple[int, str, str]]
SINGLE_BYTE_ORIGIN = (-1, "", "")


def is_compatible_pair(
    origins: MergeOrigins, left: str, right: str, until: float = math.inf
) -> bool:
    """Return whether no merge ranked below ``until`` crosses the boundary between two tokens.

    Undoes the tokens' merges, latest first, to find each pair of parts that was adjacent at the
    boundary and up to which rank. Merges of equal rank are applied left to right.
    """
    while left:
        rank, first_part, _ = origins.get(left + right, SINGLE_BYTE_ORIGIN)
        if first_part == left and rank < until:
            return False
        left_rank, _, tail = origins.get(left, SINGLE_BYTE_ORIGIN)
        right_rank, head, _ = origins.get(right, SINGLE_BYTE_ORIGIN)
        if right_rank >= max(left_rank, 0):
            right, until = head, right_rank + 1
        else:
            left, until = tail, left_rank
    return True


class PieceCounter:
    """Array-backed prefix token counter. Ids cover single bytes first, then merges in rank order."""

    def __init__(self, origins: MergeOrigins) -> None:
        tokens = [*map(chr, range(N_BYTES)), *sorted(origins, key=origins.get)]
        ids = {token: token_id for token_id, token in enumerate(tokens)}

        def find_longest_suffix(token: str) -> int:
            return next(
                (ids[token[n:]] for n in range(1, len(token)) if token[n:] in ids), -1
            )

        self.sizes = np.array([*map(len, tokens)])
        self.shorter = np.array([*map(find_longest_suffix, tokens)])
        _, *parts = zip(*(origins.get(token, SINGLE_BYTE_ORIGIN) for token in tokens))
        self.heads, self.tails = (
            np.array([ids.get(part, -1) for part in side]) for side in parts
        )
        self.merges = pd.Index((self.heads * len(tokens) + self.tails)[N_BYTES:])
        # Trie nodes are the tokens, followed by any prefixes that are not tokens themselves.
        nodes = dict(ids)
        for token in tokens:
            for prefix in accumulate(token):
                nodes.setdefault(prefix, len(nodes))
        edges = [
            nodes[node[:-1]] * N_BYTES + ord(node[-1])
            for node in nodes
            if len(node) > 1
        ]
        self.edges = pd.Index(edges, np.int64)
        self.verdicts = BoundedCache(
            lambda pair: is_compatible_pair(origins, *(tokens[n] for n in pair)),
            CACHE_SIZE,
        )

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the prefix token count at each byte of the pieces delimited by ``offsets``."""
        last_ids = self._longest_tokens(data, offsets)
        counts = np.ones(len(data), np.int32)
        starts, stops = offsets[:-1], offsets[1:]
        for pos in range(1, min(LOCKSTEP_BYTES, (stops - starts).max())):
            is_active = starts + pos < stops
            starts = starts[is_active]
            stops = stops[is_active]
            ends = pending = starts + pos
            while len(pending):
                sizes = self.sizes[last_ids[pending]]
                needs_check = (sizes > 1) & (sizes <= pos)
                pending = pending[needs_check]
                sizes = sizes[needs_check]
                pending = pending[
                    self._would_merge(last_ids[pending - sizes], last_ids[pending])
                ]
                last_ids[pending] = self.shorter[last_ids[pending]]
            prev_ends = ends - self.sizes[last_ids[ends]]
            counts[ends] += counts[prev_ends] * (prev_ends >= starts)
        is_long = stops - starts > LOCKSTEP_BYTES
        for piece in map(slice, starts[is_long], stops[is_long]):
            counts[piece] = self._continued(
                last_ids[piece].tolist(), counts[piece].tolist()
            )
        return counts

    def _longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the longest token ending at each byte by walking the trie from all bytes at once."""
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        longest = data.astype(np.int64)
        ends = np.flatnonzero(has_next)
        nodes = longest[ends]
        while len(ends):
            ends += 1
            nodes = self.edges.get_indexer(nodes * N_BYTES + data[ends]) + N_BYTES
            matches = np.flatnonzero((nodes >= N_BYTES) & (nodes < len(self.sizes)))
            longest[ends[matches]] = nodes[matches]
            active = np.flatnonzero((nodes >= N_BYTES) & has_next[ends])
            ends, nodes = ends[active], nodes[active]
        return longest

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the negation of ``is_compatible_pair``, vectorised over arrays of token ids."""
        would_merge = np.zeros(len(left), bool)
        pair_indices = np.arange(len(left))
        until = len(self.sizes)
        while len(pair_indices):
            merged_ids = (
                self.merges.get_indexer(left * len(self.sizes) + right) + N_BYTES
            )
            would_merge[pair_indices] = crosses_boundary = (merged_ids >= N_BYTES) & (
                merged_ids < until
            )
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= N_BYTES)
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            until = np.maximum(left, right + 1)
            is_left_later = left > right
            left = np.where(is_left_later, self.tails[left], left)
            right = np.where(is_left_later, right, self.heads[right])
        return would_merge

    def _continued(self, last_ids: list[int], counts: list[int]) -> list[int]:
        """Finish the counts of a long piece whose first ``LOCKSTEP_BYTES`` are already computed."""
        for end in range(LOCKSTEP_BYTES, len(last_ids)):
            size = self.sizes.item(last_ids[end])
            while (
                1 < size <= end
                and not self.verdicts[last_ids[end - size], last_ids[end]]
            ):
                last_ids[end] = self.shorter.item(last_ids[end])
                size = self.sizes.item(last_ids[end])
            if size <= end:
                counts[end] += counts[end - size]
        return counts
