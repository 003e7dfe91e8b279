"""Test prefix token counts against encoding each prefix with the tokenizers library."""

import os
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm import jobs, token_counts
from starcast.llm.prefix_counts import ByteVocabulary, PrefixCounter
from starcast.llm.texts import read_corpus
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import get_executed_plan

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(TOKENIZER_DIR, jobs.BYTE_VOCABULARY_FILE)
)
VOCABULARY = jobs.load_byte_vocabulary()
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u180e\u2028\u3000'.<|>-=0aé漢😀\u0301²",
    *(
        "  ",
        "\n\n",
        "'re",
        "'ll",
        "'s",
        "'VE",
        "the",
        "ing",
        "2024",
        "----",
        "<|endoftext|>",
    ),
]


def n_tokens(text, library=REFERENCE_TOKENIZER):
    return len(library.encode(text or "", add_special_tokens=False))


def every_prefix(text, library=REFERENCE_TOKENIZER):
    return [n_tokens(text[:end], library) for end in range(len(text) + 1)]


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=24))
def test_prefix_counts_match_reference_tokenizer(fragments):
    text = "".join(fragments)
    assert VOCABULARY.counter.table(text).tolist() == every_prefix(text)


@pytest.mark.parametrize(
    "text", [generate_text(1, 150), "-" * 300, " " * 99 + "x", "a" * 200, "ÃÂ" * 90]
)
def test_prefix_counts_for_prose_and_repeated_characters(text):
    assert VOCABULARY.counter.table(text).tolist() == every_prefix(text)


@pytest.mark.parametrize("batch_chars", [1, 40, 10_000])
def test_prefix_counts_are_independent_of_adjacent_texts_and_batch_size(batch_chars):
    rng = random.Random(batch_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(80)]
    texts += [
        "",
        "",
        "a ",
        "b",
        "it'",
        "s",
        "we'r",
        "e",
        "x  ",
        " y",
        "<|endof",
        "text|>",
    ]
    tables = PrefixCounter(VOCABULARY, batch_chars).tables(texts)
    assert [table.tolist() for table in tables] == list(map(every_prefix, texts))


@pytest.mark.parametrize(
    "alphabet", ["etaoinshr", "0123456789", "-=*.", " \n\t", "漢字の文é"]
)
def test_prefix_counts_for_long_pretokens(alphabet):
    rng = random.Random(alphabet)
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in (31, 32, 33, 95, 96, 97, 98, 260)
    ]
    tables = VOCABULARY.counter.tables(texts)
    assert [table.tolist() for table in tables] == list(map(every_prefix, texts))


def test_token_count_matches_reference_across_unicode_range():
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 23),
        *range(0xE000, 0x110000, 41),
    ]
    text = "".join(f"a{chr(code)}'s {chr(code)}\n\n{chr(code)}" for code in code_points)
    assert VOCABULARY.counter.table(text)[-1] == n_tokens(text)


@pytest.mark.parametrize("seed", range(6))
def test_synthetic_merges_with_ties_and_unreachable_tokens(tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    token_ids = {
        token: n for n, token in enumerate([*sorted(ByteLevel.alphabet()), *tokens[2:]])
    }
    tokenizer = Tokenizer(BPE(token_ids, merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(f"{tmp_path}/made_up.json")
    counter = ByteVocabulary.load(f"{tmp_path}/made_up.json").counter
    for text in map("".join, product("ab", repeat=9)):
        assert counter.table(text).tolist() == every_prefix(text, tokenizer)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary.load(os.path.join(TOKENIZER_DIR, "word_bpe_49k.json"))


def test_report_handles_edge_cases_and_token_limit_boundary(spark, tmp_path):
    rows = make_edge_case_rows(
        ["x<|endoftext|>y", " a" * 512, " a" * 513, "z" * 200_000]
    )
    actual = jobs.token_count_report(
        spark, write_corpus(spark, tmp_path, rows)
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), n_tokens(text), n_tokens(text) > 512)
        for doc_id, text, *_ in rows
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert {row.fitting_chars for row in actual if row.doc_id in (1, 2)} == {1024}


def test_report_matches_reference_on_sample_corpus(spark, medium_tables):
    texts = dict(read_corpus(spark, medium_tables).select("doc_id", "text").collect())
    actual = (
        jobs.token_count_report(spark, medium_tables)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert dict(actual) == {doc_id: n_tokens(text) for doc_id, text in texts.items()}


def test_stored_prefix_tables_support_queries_without_retokenizing(spark, tmp_path):
    texts, limits = [
        None,
        "",
        "internationalization " * 3,
        "😀😀😀",
        generate_text(2, 40),
    ], (0, 1, 3, 50)
    docs = make_documents_df(spark, texts)
    token_counts.compute_prefix_tables(docs, VOCABULARY, docs.columns).write.parquet(
        f"{tmp_path}/tables"
    )
    tables_df = spark.read.parquet(f"{tmp_path}/tables")
    texts = [text or "" for text in texts]

    def truncate_to_limit(text, limit):
        return text[
            : max(end for end, n in enumerate(every_prefix(text)) if n <= limit)
        ]

    result_df = tables_df.select(
        token_counts.tokens_in_prefix(F.col("doc_id") + 5),
        *map(token_counts.truncated, limits),
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (n_tokens(text[: n + 5]), *(truncate_to_limit(text, limit) for limit in limits))
        for n, text in enumerate(texts)
    )
    report_df = token_counts.build_truncation_report(tables_df, limits, by=["lang"])
    for row in report_df.collect():
        truncated_texts = [truncate_to_limit(text, row.token_limit) for text in texts]
        totals = [
            sum(map(size_fn, corpus))
            for size_fn in (n_tokens, len)
            for corpus in (texts, truncated_texts)
        ]
        assert row == (
            "en",
            row.token_limit,
            5,
            sum(map(str.__ne__, texts, truncated_texts)),
            *totals,
        )
    assert (
        report_df.count()
        == token_counts.build_truncation_report(tables_df, limits).count()
        == len(limits)
    )
    assert "Arrow" not in get_executed_plan(result_df) + get_executed_plan(report_df)
