"""A noisy-OR sentence classifier trained on document-level labels (multiple-instance learning).

Each word is matched to a *cue*, its longest prefix in the vocabulary, and a sentence's odds of
being offensive are the sum of its cues' odds. Those odds increase with a *context score* computed
from nearby matches, so an ambiguous word weighs heavily in an abusive passage and little on its own
in a long text. A document is positive if any of its sentences is (noisy-OR), so training attributes
each label to the few sentences that distinguish positive documents from negative ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import compress, takewhile
from typing import NamedTuple

import ahocorasick
import numpy as np

from starcast.llm.shingles import hash_shingles
from starcast.llm.sliding import flag_run_starts

STEM_LENGTHS = range(3, 9)
SENTENCE_TERMINATORS = ".!?"
HARD_TERMINATORS = "\n。！？"
# Context window on each side of a match, in characters (about one paragraph).
CONTEXT_CHARS = 600

# A text is a near-duplicate if earlier texts contain this many of its smallest shingle hashes.
SKETCH_SIZE, COPIED_FROM = 24, 12

# Prior leak probability (a positive label that no sentence explains), maximum cue prior, and prior
# precision in log-odds. One cue can explain a label, so the likelihood alone would ignore the rest.
LEAK, SUREST_CUE, PRECISION = 0.02, 0.8, 1.0
# Prior mean of the context weight: odds grow linearly with the amount of context.
CONTEXT_WEIGHT = 1.0
N_STEPS, STEP_SIZE = 300, 0.1


class TextNormaliser:
    """Normalises case and punctuation and splits sentences, preserving character offsets."""

    def __init__(self) -> None:
        characters = list(map(chr, range(1 << 16)))
        folded = (
            character.lower()[0] if character.isalnum() else " "
            for character in characters
        )
        self.folding = np.fromiter(map(ord, folded), "<u4")
        self.stops = np.zeros(len(characters), np.uint8)
        (
            self.stops[list(map(ord, SENTENCE_TERMINATORS))],
            self.stops[list(map(ord, HARD_TERMINATORS))],
        ) = (1, 2)

    def read(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the space-padded normalised text and the start and end of non-empty sentences."""
        codes = np.frombuffer(f" {text}\n".encode("utf-32-le"), "<u4")
        normalised = self.folding.take(codes, mode="clip")
        in_word = normalised != ord(" ")
        terminators = self.stops.take(codes, mode="clip")
        # A full stop inside a word or number does not end the sentence.
        ends = np.append(np.flatnonzero(terminators[:-1] > in_word[1:]), len(text))
        word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
        sentence_ids = ends.searchsorted(word_starts, "right")
        is_first = flag_run_starts(sentence_ids)
        return (
            normalised.tobytes().decode("utf-32-le"),
            word_starts[is_first],
            ends[sentence_ids[is_first]],
        )


class CueHits(NamedTuple):
    """The sentence index, cue index and log-scaled context score (``company``) of each match."""

    sentence: np.ndarray
    cue: np.ndarray
    company: np.ndarray


@dataclass(frozen=True, eq=False)
class SentenceModel:
    """The vocabulary and weights used to score sentences for offensiveness.

    Attributes:
        cues: word prefixes, each with a leading space; whole words also have a trailing space.
        beliefs: each cue's contribution to the context score of nearby matches.
        odds: the odds of a sentence that contains only this cue, with no context.
        company_weight: the coefficient of the context score in the log-odds.
    """

    cues: tuple[str, ...]
    beliefs: np.ndarray
    odds: np.ndarray
    company_weight: float = 0.0

    @cached_property
    def _reader(self) -> TextNormaliser:
        return TextNormaliser()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for cue_id, cue in enumerate(self.cues):
            automaton.add_word(cue, (len(cue), cue_id))
        automaton.make_automaton()
        return automaton

    def find_cues(self, text: str) -> tuple[np.ndarray, np.ndarray, CueHits]:
        """Return sentence starts, ends and cue matches. A word is excluded from its own context."""
        normalised, starts, ends = self._reader.read(text)
        matches = self._automaton.iter(normalised) if self.cues else ()
        longest = {last + 1 - length: cue_id for last, (length, cue_id) in matches}
        offsets, cue_ids = np.array(list(longest.items()), np.intp).reshape(-1, 2).T
        priors = self.beliefs[cue_ids]
        prefix_sums = np.append(
            0, np.cumsum(priors * _flag_distinct_words(normalised, longest))
        )
        lo, hi = (
            offsets.searchsorted(offsets + delta)
            for delta in (-CONTEXT_CHARS, CONTEXT_CHARS)
        )
        context = np.log1p((prefix_sums[hi] - prefix_sums[lo] - priors).clip(min=0))
        return (
            starts,
            ends,
            CueHits(starts.searchsorted(offsets, "right") - 1, cue_ids, context),
        )

    def score(self, text: str) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Return P(offensive) for the text, and each sentence's start, end and probability."""
        starts, ends, hits = self.find_cues(text)
        hit_odds = self.odds[hits.cue] * np.exp(self.company_weight * hits.company)
        odds = np.bincount(hits.sentence, hit_odds, len(starts))
        return 1 - float(np.exp(-np.log1p(odds).sum())), starts, ends, odds / (1 + odds)


def _flag_distinct_words(normalised: str, offsets: Iterable[int]) -> list[bool]:
    """Flag whether to count the word after each offset, so no context window counts it twice."""
    suppressed_until, is_distinct = {}, []
    for offset in offsets:
        word = normalised[offset : normalised.index(" ", offset + 1)]
        is_distinct.append(offset >= suppressed_until.get(word, 0))
        if is_distinct[-1]:
            suppressed_until[word] = offset + 2 * CONTEXT_CHARS
    return is_distinct


def fit_sentence_model(texts: Sequence[str], labels: Sequence[bool]) -> SentenceModel:
    """Select cues and fit their weights by maximum a posteriori (MAP) estimation."""
    texts, labels = _deduplicate_examples(texts, labels)
    cue_priors, labels = _select_cues(texts, labels), np.array(labels, float)
    prior_probs = np.array(list(cue_priors.values()))
    model = SentenceModel(
        tuple(cue_priors), prior_probs, prior_probs / (1 - prior_probs)
    )
    if not cue_priors:
        return model
    hits, doc_ids = _collect_training_hits(model, texts)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        """Return the loss gradient w.r.t. the context weight, leak log-odds and cue log-odds."""
        leak_odds = np.exp(weights[1])
        hit_odds = np.exp(weights[2:][hits.cue] + weights[0] * hits.company)
        sentence_odds = np.bincount(hits.sentence, hit_odds)
        hazards = np.log1p(leak_odds) + np.bincount(
            doc_ids, np.log1p(sentence_odds), len(texts)
        )
        doc_grads = 1 + labels / np.expm1(-hazards)
        hit_grads = hit_odds * (doc_grads[doc_ids] / (1 + sentence_odds))[hits.sentence]
        shared_grads = [
            hit_grads @ hits.company,
            leak_odds / (1 + leak_odds) * doc_grads.sum(),
        ]
        return np.append(
            shared_grads, np.bincount(hits.cue, hit_grads, len(cue_priors))
        )

    prior = np.append([CONTEXT_WEIGHT, np.log(LEAK / (1 - LEAK))], np.log(model.odds))
    weights, momentum, mean_square = (
        prior.copy(),
        np.zeros_like(prior),
        np.zeros_like(prior),
    )
    for step in range(N_STEPS):
        grad = compute_gradient(weights) + PRECISION * (weights - prior)
        momentum = 0.8 * momentum + 0.2 * grad
        mean_square = 0.9 * mean_square + 0.1 * grad**2
        weights -= (
            STEP_SIZE * (1 - step / N_STEPS) * momentum / (np.sqrt(mean_square) + 1e-9)
        )
    return replace(model, odds=np.exp(weights[2:]), company_weight=float(weights[0]))


def _collect_training_hits(
    model: SentenceModel, texts: Sequence[str]
) -> tuple[CueHits, np.ndarray]:
    """Return all hits, with matched sentences reindexed globally, and each sentence's text index."""
    starts, _, doc_hits = zip(*map(model.find_cues, texts))
    offsets = np.cumsum([0, *map(len, starts[:-1])])
    shifted = (
        hits._replace(sentence=offset + hits.sentence)
        for offset, hits in zip(offsets, doc_hits)
    )
    hits = CueHits(*map(np.concatenate, zip(*shifted)))
    matched, sentence_ids = np.unique(hits.sentence, return_inverse=True)
    return (
        hits._replace(sentence=sentence_ids),
        offsets.searchsorted(matched, "right") - 1,
    )


def _deduplicate_examples(
    texts: Sequence[str], labels: Sequence[bool]
) -> tuple[list, list]:
    """Drop near-duplicates within each class, as they would make all their words look predictive."""
    seen_by_label = {True: set(), False: set()}
    is_unique = []
    for text, label in zip(texts, labels):
        sketch = hash_shingles(text.encode(), 3)[:SKETCH_SIZE].tolist()
        seen = seen_by_label[bool(label)]
        is_unique.append(
            len(seen.intersection(sketch)) * SKETCH_SIZE < COPIED_FROM * len(sketch)
        )
        seen.update(sketch)
    return list(compress(texts, is_unique)), list(compress(labels, is_unique))


def _select_cues(texts: Sequence[str], labels: Sequence[bool]) -> dict[str, float]:
    """Return the prior probability of each cue significantly associated with the positive class."""
    normaliser = TextNormaliser()
    doc_freqs = {True: Counter(), False: Counter()}
    for text, label in zip(texts, labels):
        doc_freqs[bool(label)].update(set(normaliser.read(text)[0].split()))

    def get_candidate_cues(word: str) -> list[str]:
        return [
            word + " ",
            *(word[:length] for length in STEM_LENGTHS if length <= len(word)),
        ]

    pos_counts = Counter()
    for word, n in doc_freqs[True].items():
        for cue in get_candidate_cues(word):
            pos_counts[cue] += n
    neg_counts = {cue: 0 for cue, n in pos_counts.items() if n > 1}
    for word, n in doc_freqs[False].items():
        for cue in filter(neg_counts.__contains__, get_candidate_cues(word)):
            neg_counts[cue] += n
    if not neg_counts or not doc_freqs[False]:
        return {}

    base_rate = doc_freqs[True].total() / (
        doc_freqs[True].total() + doc_freqs[False].total()
    )
    # Correct for multiple comparisons: about one candidate reaches this threshold by chance.
    threshold = max(0.0, np.log(len(neg_counts)) - 2)
    # Common words make up more of a short text's distinct words, so compare per-document rates too.
    neg_pos_ratio = len(labels) / sum(labels) - 1
    llr_by_cue = {
        cue: _log_likelihood_ratio(pos_counts[cue], n_neg, base_rate)
        for cue, n_neg in neg_counts.items()
        if n_neg < neg_pos_ratio * pos_counts[cue]
    }
    # Among cues matching the same words, prefer the longest stem: it overgeneralises the least.
    ranked = sorted(
        (cue for cue, llr in llr_by_cue.items() if llr > threshold),
        key=lambda cue: (-llr_by_cue[cue], cue.endswith(" "), -len(cue), cue),
    )
    pos_rates, priors = {}, Counter()
    for cue in ranked:
        n_pos, n_neg = pos_counts[cue], neg_counts[cue]
        stems = [cue[:length] for length in STEM_LENGTHS if length < len(cue)]
        expected_rate = max(
            (pos_rates.get(stem, base_rate) for stem in stems), default=base_rate
        )
        if (
            margin := _log_likelihood_ratio(n_pos, n_neg, expected_rate) - threshold
        ) > 0:
            pos_rates[cue] = n_pos / (n_pos + n_neg)
            priors[" " + cue] = (
                SUREST_CUE * pos_rates[cue] ** 2 / (1 + np.exp(1 - margin))
            )
            # Subtract this cue's counts so shorter stems are tested only on the remaining words.
            for stem in takewhile(lambda stem: stem not in pos_rates, reversed(stems)):
                pos_counts[stem] -= n_pos
                neg_counts[stem] -= n_neg
    return dict(priors.most_common())


def _log_likelihood_ratio(n_pos: int, n_neg: int, expected_rate: float) -> float:
    """Return the one-sided log-likelihood ratio for a positive rate above ``expected_rate``."""
    if n_pos <= 0 or (rate := n_pos / (n_pos + n_neg)) <= expected_rate:
        return 0.0
    neg_term = n_neg * np.log((1 - rate) / (1 - expected_rate)) if n_neg else 0.0
    return n_pos * np.log(rate / expected_rate) + neg_term
