"""Test the toxicity model trained on document-level labels. The insults are made-up words."""

import math
import re

import numpy as np
import pytest

from starcast.llm import jobs
from starcast.llm.noisy_or import TextNormaliser, fit_sentence_model
from starcast.llm.texts import read_corpus
from starcast.llm.toxicity import score_toxicity, train_toxicity
from starcast.session import create_small_df
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    make_df_with_colliding_columns,
)

INSULTS = ("grelk", "snorv", "plodth", "vrask")
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    def make_sentence(n):
        return f"You {INSULTS[n % 4]}! " if n % 5 == 0 else "You! "

    texts = [
        f"{generate_text(n, 40)}. {make_sentence(n)}{generate_text(-n, 40)}"
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1000, 1),
    ]
    return train_toxicity(
        make_df_with_colliding_columns(spark, make_edge_case_rows(texts)),
        make_df_with_colliding_columns(spark, labels, LABEL_SCHEMA),
    )


def test_sentences_split_on_punctuation_but_not_decimal_points():
    text = " It costs 3.5 now!! Really?\n\n-- no stop"
    _, starts, ends = TextNormaliser().read(text)
    assert [text[start:end] for start, end in zip(starts, ends)] == [
        "It costs 3.5 now!",
        "Really?",
        "no stop",
    ]


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = f"{generate_text(500, 50)}. What a GRELK, é! {generate_text(501, 50)}.\nSuch a vrask"
    (row,) = score_toxicity(make_documents_df(spark, [text]), model).collect()
    flagged_sentences = [text[start:end] for start, end, _ in row.sentences]
    assert flagged_sentences == ["What a GRELK, é!", "Such a vrask"]
    assert row.score == pytest.approx(
        1 - math.prod(1 - sentence.score for sentence in row.sentences), abs=1e-4
    )
    assert row.score > 0.9


def compute_reference_score(text, model, odds, context_weight):
    """Compute the noisy-OR score over a short text's sentences, one word at a time."""

    def find_cue_index(word):
        matches = [cue for cue in model.cues if f" {word} ".startswith(cue)]
        return model.cues.index(max(matches, key=len)) if matches else None

    cue_by_word = {
        word: find_cue_index(word)
        for word in re.findall(r"\w+", text)
        if find_cue_index(word) is not None
    }
    context_score = sum(model.beliefs[cue] for cue in cue_by_word.values())
    p_clean = 1.0
    for sentence in text.split("."):
        cues = [cue_by_word[word] for word in sentence.split() if word in cue_by_word]
        adjusted_odds = (
            (1 + context_score - model.beliefs[cue]) ** context_weight * odds[cue]
            for cue in cues
        )
        p_clean /= 1 + sum(adjusted_odds)
    return 1 - p_clean


def test_fitted_weights_maximise_reference_posterior():
    def make_text(n):
        insults = INSULTS[n % 4 : n % 4 + 1 + n % 3] if n < 60 else ["fine"]
        return f"{generate_text(n, 12)}. you {' and '.join(insults)}. {generate_text(-n, 12)}"

    texts = list(map(make_text, range(260)))
    labels = [(n < 60 and n % 11 > 0) or n == 99 for n in range(260)]
    model = fit_sentence_model(texts, labels)
    expected = [
        compute_reference_score(text, model, model.odds, model.company_weight)
        for text in texts
    ]
    assert [model.score(text)[0] for text in texts] == pytest.approx(expected)
    prior = np.append(1, np.log(model.beliefs / (1 - model.beliefs)))
    leak_logits = np.linspace(-8, 0, 801)[:, None]

    def loss(weights):
        odds = np.exp(weights[1:])
        scores = np.array(
            [compute_reference_score(text, model, odds, weights[0]) for text in texts]
        )
        p_clean = (1 - scores) / (1 + np.exp(leak_logits))
        log_loss = -np.log(np.where(labels, 1 - p_clean, p_clean)).sum(axis=1)
        loss_by_leak = log_loss + (leak_logits[:, 0] - math.log(0.02 / 0.98)) ** 2 / 2
        return loss_by_leak.min() + ((weights - prior) ** 2).sum() / 2

    fitted = np.append(model.company_weight, np.log(model.odds))
    perturbations = np.vstack([np.eye(len(fitted)), -np.eye(len(fitted))]) / 10
    assert len(fitted) > 4 and loss(fitted) < min(map(loss, fitted + perturbations))


def test_edge_case_and_long_clean_rows_score_low(spark, model):
    actual = score_toxicity(
        make_df_with_colliding_columns(spark, make_edge_case_rows()), model
    ).collect()
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.1 for row in actual
    )
    assert [row[1:] for row in actual[:3]] == [(0.0, 0, [])] * 3


def test_benign_words_in_toxic_near_duplicates_score_low():
    toxic = [
        replace_random_words(generate_text(1, 200), n, 2) + " grelk" for n in range(40)
    ]
    toxic += [generate_text(n, 200) + " grelk" for n in range(2, 20)]
    clean = [generate_text(n, 200) for n in range(100, 300)]
    model = fit_sentence_model(
        toxic + clean, [True] * len(toxic) + [False] * len(clean)
    )
    assert model.score(generate_text(1, 200))[0] < 0.3 < 0.7 < model.score("grelk")[0]


def test_cue_matches_inflections_but_not_unrelated_words_with_shared_prefix(model):
    assert model.score("grelks")[0] > 0.7
    assert model.score("great snow, plotted vraisemblance")[0] == 0


def test_ambiguous_words_score_high_only_when_distinct_and_nearby():
    def make_text(seed, words, gap):
        return " ".join(
            f"{generate_text(10 * seed + i, gap)} {word}."
            for i, word in enumerate(words)
        )

    variants = [f"blorp{suffix}" for suffix in "aeiou"]
    toxic = [make_text(n, variants, 10) for n in range(40)]
    clean = [
        make_text(n, variants if n % 8 == 0 else ["fine"], 300) for n in range(100, 300)
    ]
    model = fit_sentence_model(
        toxic + clean, [True] * len(toxic) + [False] * len(clean)
    )
    assert model.score(make_text(500, variants, 10))[0] > 0.7
    assert model.score(make_text(500, variants, 300))[0] < 0.5
    assert model.score(make_text(500, variants[:1] * 5, 10))[0] < 0.5


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        "starcast.llm.toxicity.fit_sentence_model", lambda texts, _: texts
    )
    docs = make_documents_df(spark, [f"text {n:05}" for n in range(100)])
    labels = create_small_df(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    assert len(train_toxicity(docs, labels, max_documents=7)) == 7
    assert len(train_toxicity(docs, labels, max_bytes=55)) == 5


def test_held_out_recall_and_false_positive_rate(spark, medium_tables):
    labels = read_corpus(spark, medium_tables, "labels")
    scored_df = (
        jobs.toxicity_scores(spark, medium_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    flag_rate_by_label = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] >= 0.8 and flag_rate_by_label[0] <= 0.03
