"""SentencePiece BPE encoding and decoding, using dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text yields the same two tokens. Each prefix of a text therefore has exactly one
possible last token. An Aho-Corasick automaton lists the tokens ending at each position, the one
compatible with the preceding token is stored in a table, and the ids are recovered by backtracking.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.texts import BoundedCache, map_texts, text_or_empty

SPACE_MARK = "▁"
ID_TYPE = np.dtype("<u4")
WORD_BREAK_PATTERN = re.compile("(?<=[^ ]) ")
# Per-task limit on cached words and token pairs, and the maximum length of a cached word.
CACHE_SIZE = 500_000
MAX_CACHED_WORD_CHARS = 64
# Maps Python's surrogate escapes for invalid UTF-8 bytes to one replacement character each.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the space marker replaced by a literal space.

    Attributes:
        ids: the id of each normal piece.
        scores: the merge priority of each normal piece; the highest is merged first.
        byte_ids: the byte fallback ids for out-of-vocabulary characters, indexed by byte value.
        surfaces: the bytes that each id decodes to.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE model file, which must use byte fallback and identity normalisation."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                ids[piece] = piece_id
                surfaces.append(piece.encode())
        if len(byte_ids) < 256 or any(
            WORD_BREAK_PATTERN.search(piece) for piece in ids
        ):
            raise ValueError(
                f"{path} lacks byte fallback, or has pieces that span words"
            )
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        fallback_ids = tuple(byte_ids[value] for value in range(256))
        model = cls(
            ids,
            scores,
            fallback_ids,
            tuple(surfaces),
            processor.bos_id(),
            processor.eos_id(),
        )
        probe = " Unnormalised  ﬁgures,\tre-encoded\n"
        expected = processor.encode(probe, add_bos=True, add_eos=True)
        if np.frombuffer(Encoder(model).encode(probe), ID_TYPE).tolist() != expected:
            raise ValueError(f"{path} is not a BPE model with identity normalisation")
        return model

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder, built lazily in the process that uses it."""
        return Encoder(self)

    @cached_property
    def decoder(self) -> Decoder:
        """The decoder, built lazily in the process that uses it."""
        return Decoder(self)


class Encoder:
    """Encodes texts word by word, since no piece spans two words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece in model.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.histories = BoundedCache(self._history, CACHE_SIZE)
        self.compatible = BoundedCache(self._are_compatible, CACHE_SIZE)
        self.packed = BoundedCache(self._packed_ids, CACHE_SIZE)
        self.words = BoundedCache(self._encode_word, CACHE_SIZE)

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed ids, including the BOS and EOS ids."""
        text = text.replace(SPACE_MARK, " ")
        has_extra_spaces = "  " in text or text.startswith(" ")
        words = (
            WORD_BREAK_PATTERN.split(text)
            if has_extra_spaces
            else text.split(" ") if text else []
        )
        if max(map(len, words), default=0) <= MAX_CACHED_WORD_CHARS:
            body = map(self.words.__getitem__, words)
        else:
            body = (
                (
                    self.words[word]
                    if len(word) <= MAX_CACHED_WORD_CHARS
                    else self._encode_word(word)
                )
                for word in words
            )
        return (
            _pack_ids([self.model.begin_id])
            + b"".join(body)
            + _pack_ids([self.model.end_id])
        )

    def _encode_word(self, word: str) -> bytes:
        """Encode a word, with a leading space added, as packed ids."""
        word = " " + word
        # last_token[n] is the last token of the n-character prefix; it defaults to one character.
        last_token = ["", *word]
        resolved_end = -1
        compatible = self.compatible
        for end, token in self.automaton.iter(word):
            if (
                end != resolved_end
                and compatible[last_token[end + 1 - len(token)], token]
            ):
                last_token[end + 1], resolved_end = token, end
        ids, end = [], len(word)
        while end:
            ids.append(self.packed[last_token[end]])
            end -= len(last_token[end])
        return b"".join(ids[::-1])

    def _packed_ids(self, token: str) -> bytes:
        if token in self.model.ids:
            return _pack_ids([self.model.ids[token]])
        return _pack_ids([self.model.byte_ids[value] for value in token.encode()])

    def _history(self, token: str) -> list[tuple[str, str, float]] | None:
        """Return (first part, last part, next merge score) for each step in merging ``token``.

        Return None if BPE merges never produce the token from its characters.
        """
        parts, states = list(token), []
        while True:
            scores = [
                self.model.scores.get(a + b, -math.inf)
                for a, b in zip(parts, parts[1:])
            ]
            best_score = max(scores, default=-math.inf)
            states.append((parts[0], parts[-1], best_score))
            if best_score == -math.inf:
                return states if len(parts) == 1 else None
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _are_compatible(self, pair: tuple[str, str]) -> bool:
        """Check that both tokens form before any merge across their boundary. Leftmost wins ties."""
        right = self.histories[pair[1]]
        if right is None or not pair[0]:
            return right is not None
        left = self.histories[pair[0]]
        left_step = 0
        right_step = 0
        while True:
            (_, left_part, left_score), (right_part, _, right_score) = (
                left[left_step],
                right[right_step],
            )
            boundary_score = self.model.scores.get(left_part + right_part, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1


class Decoder:
    """Decodes any sequence of the model's ids."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.spelling = frozenset(model.byte_ids)
        self.opening = frozenset(
            piece_id for piece, piece_id in model.ids.items() if piece[0] == " "
        )
        self.silent = np.array([not surface for surface in model.surfaces])

    def decode(self, packed: bytes) -> str:
        """Decode packed ids to text, removing the leading space added during encoding."""
        ids = np.frombuffer(packed, ID_TYPE)
        text_positions = np.flatnonzero(~self.silent[ids])
        if not len(text_positions):
            return ""
        ids = ids[text_positions[0] : text_positions[-1] + 1]
        # A control id between two byte ids prevents them from forming one character.
        runs = [ids]
        if len(ids) > len(text_positions):
            runs = [
                list(run)
                for _, run in groupby(ids.tolist(), self.spelling.__contains__)
            ]
        text = "".join(map(self._decode_run, runs))
        return text[1:] if ids[0] in self.opening else text

    def _decode_run(self, ids: Sequence[int]) -> str:
        surfaces = self.surfaces.take(ids)
        _, offsets, data = surfaces.buffers()
        joined = data[: np.frombuffer(offsets, np.int64)[len(ids)]].to_pybytes()
        try:
            return joined.decode()
        except UnicodeDecodeError:
            return joined.decode(errors="surrogateescape").translate(
                INVALID_BYTE_REPLACEMENTS
            )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def encode_texts(
    docs: DataFrame, model: PieceModel, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``ids`` (little-endian uint32) and their ``decoded`` text.

    Null or empty text yields only the BOS and EOS ids. Long texts are not truncated, duplicate rows
    are preserved, and merges with equal scores are applied leftmost first. An empty input returns
    no rows.
    """

    def encode_batch(texts):
        return (
            (ids, model.decoder.decode(ids)) for ids in map(model.encoder.encode, texts)
        )

    return map_texts(
        docs, [text_or_empty()], encode_batch, "ids binary, decoded string", keep
    )


def decode_ids(
    df: DataFrame, model: PieceModel, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` decoded from ``ids`` (empty for null ids)."""

    def decode_batch(sequences):
        return ((model.decoder.decode(ids or b""),) for ids in sequences)

    return map_texts(df, [F.col("ids")], decode_batch, "text string", keep)
