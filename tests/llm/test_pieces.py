"""Test the prefix-table encoder and the decoder against the sentencepiece library."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import jobs
from starcast.llm.pieces import ID_TYPE, decode_ids, encode_texts
from starcast.llm.texts import read_corpus
from starcast.session import create_small_df
from tests.llm.corpora import make_edge_case_rows, make_df_with_colliding_columns

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", " " * 15, "▁", "\n", "\r", "a", "aa", "the", "ing", "=", "--", "<s>"]
)
TEXTS = st.lists(TEXT_FRAGMENTS | st.text(max_size=4), max_size=30).map("".join)
TOKEN_IDS = st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=20)


@pytest.fixture(scope="module")
def model():
    return jobs.load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )


@given(TEXTS, TOKEN_IDS)
@settings(deadline=None, max_examples=400)
def test_encoder_matches_sentencepiece(model, library, text, ids):
    for sample in (text, library.decode(ids), library.decode(ids).replace(" ", "")):
        assert np.frombuffer(
            model.encoder.encode(sample), ID_TYPE
        ).tolist() == library.encode(sample)


@given(TOKEN_IDS)
@settings(deadline=None, max_examples=400)
def test_decoder_matches_sentencepiece(model, library, ids):
    assert model.decoder.decode(np.array(ids, ID_TYPE).tobytes()) == library.decode(ids)


def test_encode_texts_matches_sentencepiece_on_corpus_and_edge_cases(
    spark, small_tables, library
):
    texts = [row.text for row in read_corpus(spark, small_tables).collect()]
    rows = make_edge_case_rows(
        [*texts, "ab" * 20_000, *(" " * n + "x" + " " * n for n in range(40))]
    )
    actual = encode_texts(
        make_df_with_colliding_columns(spark, rows), jobs.load_piece_model(), ["text"]
    ).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        expected = library.encode(text or "")
        assert (np.frombuffer(ids, ID_TYPE).tolist(), decoded) == (
            expected,
            library.decode(expected),
        )


def test_decode_ids_restores_original_text(spark, model):
    encoded_df = create_small_df(
        spark,
        [(1, model.encoder.encode(" é 𒀀\n")), (2, None)],
        "doc_id int, ids binary",
    )
    assert sorted(decode_ids(encoded_df, jobs.load_piece_model()).collect()) == [
        (1, " é 𒀀\n"),
        (2, ""),
    ]
