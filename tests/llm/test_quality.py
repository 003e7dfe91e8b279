"""Test quality metrics against plain Python and the label model against ground truth."""

import math
import random
from collections import Counter

import pytest

from starcast.llm import jobs, quality
from starcast.llm.label_model import BAD, fit_label_model
from starcast.llm.texts import read_corpus
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    make_df_with_colliding_columns,
    split_words,
)


def counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_chars = sum(map(len, words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx\r\nx ",
        "#*$%&|<>+",
        "1 2 3 4 5 6 7 8 - 1 2 3 4 5 6 7\n8",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=n)) for n in range(0, 300, 7)
    ]
    rows = make_edge_case_rows(
        [
            *texts,
            generate_text(1, 15)
            + " "
            + generate_text(2, 70)
            + " "
            + generate_text(1, 15),
        ]
    )
    actual = quality.assess_quality(
        make_df_with_colliding_columns(spark, rows)
    ).collect()
    expected = [(row[0], *counts(row[1])) for row in rows]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(1)
    good_accuracies = (0.99, 0.95, 0.9, 0.7)
    bad_accuracies = (0.6, 0.8, 0.9, 0.5)

    def simulate_votes(label):
        accuracies = good_accuracies if label > 0 else bad_accuracies
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.8) for vote in votes)

    model = fit_label_model(
        Counter(simulate_votes(rng.choice([1, 1, 1, -1])) for _ in range(40_000)), 4
    )
    actual = (model.good_share, *model.on_good, *model.on_bad)
    assert actual == pytest.approx((0.75, *good_accuracies, *bad_accuracies), abs=0.03)


def test_drops_corrupted_texts_and_keeps_clean_texts_despite_noisy_rule(spark):
    clean = [generate_text(seed, 60 + seed) for seed in range(120)]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted = [
        text.replace(" ", separator)
        for text in clean[:6]
        for separator in ("$$$ ", " | ")
    ]
    corrupted += [text.upper().replace(" ", "!! ") for text in clean[:6]]
    rules = (*quality.RULES, quality.Rule("parity", "n_words % 2", "= 0", "= 1"))
    actual = quality.assess_quality(
        make_documents_df(spark, clean + corrupted), rules
    ).collect()
    assert {row.doc_id for row in actual if row.kept} == set(range(len(clean)))
    assert any(row.kept and BAD in row.votes for row in actual)


def test_probabilities_match_bayes_rule_at_convergence(spark, medium_tables):
    rows = jobs.quality_verdicts(spark, medium_tables).collect()
    model = fit_label_model(
        Counter(tuple(row.votes) for row in rows), len(quality.RULES)
    )

    def likelihood_ratio(vote, good_accuracy, bad_accuracy):
        return [
            1,
            max(1, good_accuracy / (1 - bad_accuracy)),
            min(1, (1 - good_accuracy) / bad_accuracy),
        ][vote]

    for row in rows:
        good_weight = model.good_share * math.prod(
            map(likelihood_ratio, row.votes, model.on_good, model.on_bad)
        )
        assert row.probability == pytest.approx(
            good_weight / (good_weight + 1 - model.good_share)
        )
        assert row.kept == (row.probability >= 0.5 and not row.base_failed)
    n_good = sum(row.probability for row in rows)
    assert model.good_share == pytest.approx((n_good + 20 * 0.8) / (len(rows) + 20))


def test_predictions_agree_with_held_out_labels(spark, medium_tables):
    labels_df = read_corpus(spark, medium_tables, "labels")
    predictions_df = jobs.quality_verdicts(spark, medium_tables)
    eval_df = predictions_df.where("NOT base_failed").join(labels_df, "doc_id")
    assert eval_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98


def test_text_metrics_plan_has_no_python_udfs_or_shuffles_and_splits_text_once(
    spark, small_tables
):
    metrics_df = quality.compute_text_metrics(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert plan.count("crc32") == 1
