"""Compute exact byte-level BPE token counts for every prefix of a text.

Each batch of texts is pre-tokenized into pieces. ``last_tokens`` processes each distinct piece
once, and the per-piece counts are accumulated along each text.

Counts are not monotonic: appending a letter can complete a word that encodes as a single token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from starcast.llm.last_tokens import MergeOrigins, PieceCounter, is_compatible_pair
from starcast.llm.piece_borders import PreTokenizer
from starcast.llm.texts import batch_by_weight

# Unicode whitespace. No token crosses from non-whitespace into whitespace, in any prefix of a text.
WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_END_PATTERN = re.compile(f"[^{WHITESPACE_CHARS}](?=[{WHITESPACE_CHARS}])")
# Vocabulary files store these bytes as is and map all others to code points starting at U+0100.
PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
# Approximate number of code points per batch. Bounds the size of the intermediate arrays.
BATCH_CHARS = 1 << 20


@dataclass(frozen=True)
class ByteVocabulary:
    """A BPE vocabulary: each token's merge ``origins`` (one char per byte) and special tokens."""

    origins: MergeOrigins
    specials: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> ByteVocabulary:
        """Load the JSON file of a byte-level BPE tokenizer that does not normalise its input."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        unprintable_bytes = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(unprintable_bytes, 256))
        origins = {}
        unresolved_merges = []

        def all_in_vocabulary(*parts: str) -> bool:
            return all(len(part) == 1 or part in origins for part in parts)

        for rank, merge in enumerate(config["model"]["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (part.translate(byte_decoder) for part in parts)
            if not all_in_vocabulary(left, right):
                unresolved_merges.append((left, right))
            elif is_compatible_pair(origins, left, right, until=rank):
                origins[left + right] = (rank, left, right)
        if any(all_in_vocabulary(*parts) for parts in unresolved_merges):
            raise ValueError(f"{path} lists a merge before those that make its parts")
        return cls(origins, tuple(token["content"] for token in config["added_tokens"]))

    @cached_property
    def counter(self) -> PrefixCounter:
        """The prefix counter for this vocabulary, built lazily on first access."""
        return PrefixCounter(self)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    contents = [token["content"] for token in added_tokens]
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            content in other
            for content in contents
            for other in contents
            if content != other
        )
    )


class PrefixCounter:
    """Builds prefix count tables: entry ``n`` is the token count of the first ``n`` code points."""

    def __init__(self, vocabulary: ByteVocabulary, batch_chars: int = BATCH_CHARS):
        self.pieces = PieceCounter(vocabulary.origins)
        self.splitter = PreTokenizer()
        self.special = re.compile(
            "|".join(map(re.escape, vocabulary.specials)) or "(?!)"
        )
        self.batch_chars = batch_chars

    def table(self, text: str) -> np.ndarray:
        """Return the prefix counts of one text. For many texts, ``tables`` is much faster."""
        return next(self.tables([text]))

    def tables(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the prefix counts of each text in order, independent of the other texts."""
        spans_by_text = [list(self._spans(text)) for text in texts]
        segments = (
            text[start:stop]
            for text, spans in zip(texts, spans_by_text)
            for start, stop, _ in spans
        )
        segment_counts = chain.from_iterable(
            map(self._ordinary, batch_by_weight(segments, len, self.batch_chars))
        )
        for text, spans in zip(texts, spans_by_text):
            table = np.zeros(len(text) + 1, np.int32)
            for start, stop, special_match in spans:
                table[start : stop + 1] = table[start] + next(segment_counts)
                if special_match:
                    table[special_match.end()] = table[special_match.start()] + 1
            yield table

    def _spans(self, text: str) -> Iterator[tuple[int, int, re.Match | None]]:
        """Yield independently countable spans, each with the special token that ends it, if any."""
        start = 0
        for special_match in chain(self.special.finditer(text), [None]):
            # A special token is tokenized as ordinary text until its last character is reached.
            stop = special_match.end() - 1 if special_match else len(text)
            while word_end := WORD_END_PATTERN.search(
                text, start + self.batch_chars, stop
            ):
                yield start, word_end.end(), None
                start = word_end.end()
            yield start, stop, special_match
            start = stop + 1

    def _ordinary(self, segments: list[str]) -> Iterator[np.ndarray]:
        """Return the prefix counts of text segments that contain no special tokens."""
        joined = "\0".join(["", *segments, ""])
        separators = np.cumsum([0, *(len(segment) + 1 for segment in segments)])
        starts, contractions, runs = self.splitter.borders(joined, separators)
        # Each whitespace run is also appended after the segments and counted as a separate piece.
        joined_runs = "".join(joined[start:stop] for start, stop in runs.tolist())
        run_bounds = len(joined) + np.append(0, np.diff(runs)).cumsum()
        totals = self._running_totals(
            joined + joined_runs, np.append(starts, run_bounds)
        )
        totals[contractions + 2] = totals[contractions] + 2
        totals[runs[:, 1]] = totals[runs[:, 0]] + np.diff(totals[run_bounds])
        return (
            totals[start:stop] - totals[start]
            for start, stop in pairwise(separators + 1)
        )

    def _running_totals(self, text: str, bounds: np.ndarray) -> np.ndarray:
        """Return the cumulative token count at each position, given the piece ``bounds``."""
        data = np.frombuffer(text.encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        offsets = char_offsets[bounds]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        pieces = pieces.dictionary_encode()
        _, distinct_offsets, distinct_data = pieces.dictionary.buffers()
        distinct_offsets = np.frombuffer(
            distinct_offsets, np.int64, len(pieces.dictionary) + 1
        )
        distinct_data = np.frombuffer(distinct_data, np.uint8, distinct_offsets[-1])
        counts = self.pieces.counts(distinct_data, distinct_offsets)

        shifts = distinct_offsets[pieces.indices.to_numpy()] - offsets[:-1]
        piece_totals = counts[offsets[1:] - 1 + shifts]
        n_chars = np.diff(bounds)
        partial_counts = counts[char_offsets[1:] + np.repeat(shifts - 1, n_chars)]
        return np.append(
            0, partial_counts + np.repeat(piece_totals.cumsum() - piece_totals, n_chars)
        )
