"""Vectorised byte-level pre-tokenization: find the boundaries of independently encoded pieces.

A piece is a contraction or a run of letters, digits, symbols or whitespace. The last whitespace
character before other text is split from its run, and is prepended to that text if it is a space.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

UNKNOWN, SEPARATOR, SPACE, LETTER, DIGIT, SIGN = range(6)
SAMPLE_CHAR_BY_CLASS = {LETTER: "a", DIGIT: "1", SPACE: "\n"}


class PieceBoundaries(NamedTuple):
    """Code point offsets in a text. The last two fields mark where truncation changes the split.

    Attributes:
        starts: the start of each piece.
        long_contractions: the start of each three-character contraction, which becomes two pieces
            if truncated to two characters.
        space_runs: the start and end of each multi-character whitespace run, which is a single
            piece if nothing follows it.
    """

    starts: np.ndarray
    long_contractions: np.ndarray
    space_runs: np.ndarray


class PreTokenizer:
    """Splits a batch of texts, classifying characters by the tokenizer's own Unicode tables."""

    def __init__(self) -> None:
        self.kinds = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)
        self.library = ByteLevel(add_prefix_space=False)

    def borders(self, joined: str, separators: np.ndarray) -> PieceBoundaries:
        """Split the texts between ``separators``, which must include the first and last offsets."""
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_classes = self._kinds_of(codes)
        char_classes[separators] = SEPARATOR
        is_start = char_classes == SEPARATOR
        is_space = char_classes == SPACE
        is_start[1:] |= char_classes[1:] != char_classes[:-1]
        is_last_space = is_space[:-1] & (char_classes[1:] > SPACE)
        is_start[:-1] |= is_last_space
        is_start[1:] &= ~(is_last_space & (codes[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
        long_contractions = []
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(contraction):
                matches = matches[codes[matches + offset] == ord(char)]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
            if len(contraction) == 3:
                long_contractions.append(matches)

        space_runs = np.flatnonzero(np.diff(is_space[:-1] & is_space[1:])).reshape(
            -1, 2
        ) + (1, 2)
        return PieceBoundaries(
            np.flatnonzero(is_start), np.concatenate(long_contractions), space_runs
        )

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        for code in np.unique(codes[self.kinds.take(codes) == UNKNOWN]).tolist():
            matching_classes = (
                char_class
                for char_class, sample in SAMPLE_CHAR_BY_CLASS.items()
                if len(self.library.pre_tokenize_str(sample + chr(code))) == 1
            )
            self.kinds[code] = next(matching_classes, SIGN)
        return self.kinds.take(codes)
