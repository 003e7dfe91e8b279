"""End-to-end pipeline test and empty-input tests for every job."""

import numpy as np
import pytest

import corpus_pipeline
from starcast.llm import jobs
from starcast.session import create_small_df
from starcast.storage import materialize
from tests.llm.corpora import (
    LABEL_SCHEMA,
    DOCUMENT_SCHEMA,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    make_df_with_colliding_columns,
)
from tests.llm.test_secret_scan import find_pattern_spans

pytestmark = pytest.mark.filterwarnings("ignore:Anyone can undo")

JOBS = [
    jobs.secret_report,
    jobs.pseudonym_preview,
    jobs.close_copy_classes,
    jobs.repeat_report,
    jobs.toxicity_scores,
    jobs.page_texts,
    jobs.piece_round_trip,
    jobs.quality_verdicts,
    jobs.temperature_mix,
    jobs.successive_likeness,
    jobs.token_count_report,
    jobs.filter_interactions,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    page_schema = "page_id bigint, url string, html string"
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "pages": page_schema,
        "labels": LABEL_SCHEMA,
    }.items():
        create_small_df(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_each_stage_transforms_previous_stage_output(spark):
    # The email address, the credential and the corrupted text are fake test data.
    email, corrupted_text = "jo.doe@example.org", generate_text(2, 100).replace(
        " ", "### "
    )
    texts = [
        generate_text(1, 200),
        replace_random_words(generate_text(1, 200), 1, 1),
        corrupted_text,
        f"{generate_text(3, 100)} {email}",
    ]
    texts[3] += f' token = "{"9f3a" * 10}"'
    outputs = [make_df_with_colliding_columns(spark, make_edge_case_rows(texts))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    filtered, deduplicated, redacted, mixed, encoded = (
        output.collect() for output in outputs[1:]
    )

    def get_sorted_ids(rows):
        return sorted((row.doc_id for row in rows), key=str)

    assert get_sorted_ids(filtered) == [0, 1, 1003, 1004, 1004, 1004, 3, None]
    assert (
        get_sorted_ids(deduplicated)
        == get_sorted_ids(redacted)
        == [0, 1003, 1004, 1004, 3, None]
    )
    assert any(find_pattern_spans(row.text) for row in deduplicated)
    assert not any(
        email in row.text or find_pattern_spans(row.text) for row in redacted
    )
    assert get_sorted_ids(mixed).count(0) > 1 and get_sorted_ids(
        encoded
    ) == get_sorted_ids(mixed)
    decoder = jobs.load_piece_model().decoder
    assert sorted(decoder.decode(row.ids) for row in encoded) == sorted(
        row.text for row in mixed
    )
    assert all(len(np.frombuffer(row.ids, "<u4")) == row.n_tokens for row in encoded)
