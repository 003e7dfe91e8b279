"""Test the filter audit against a reference that runs every document through every filter order."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm import jobs
from starcast.llm.filter_audit import (
    EXACT_COPY,
    audit_filters,
    positional_popcount,
    compute_survival_masks,
)
from starcast.llm.filter_audit_sql import FILTER_INTERACTIONS_SQL
from starcast.llm.texts import read_corpus
from starcast.session import create_small_df
from tests.llm.corpora import (
    LABEL_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import session_settings


def assert_audit_matches_sql(spark, corpus_dir):
    actual_df = jobs.filter_interactions(spark, corpus_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.register(name, read_corpus(spark, corpus_dir, name).toArrow())
        expected = connection.sql(FILTER_INTERACTIONS_SQL)
        rows = sorted(actual_df.collect())
        assert actual_df.columns == expected.columns and rows == sorted(
            expected.fetchall()
        )
    return rows


@pytest.mark.parametrize("n_words", [0, 1, 2, 3, 4, 17, 81, 10_000])
def test_positional_popcount_matches_naive_count(n_words):
    words = (
        np.random.default_rng(n_words).integers(0, 1 << 32, n_words, np.uint32)
        | 1 << 31
    )
    expected = [sum(word >> bit & 1 for word in words.tolist()) for bit in range(32)]
    assert positional_popcount(words).tolist() == expected


def test_survival_mask_sets_bit_for_each_passed_filter_subset(spark):
    filters = {
        name: F.expr(f"getbit(doc_id, {bit}) = 1") for bit, name in enumerate("ABCDE")
    }
    docs = make_documents_df(spark, [""] * 32)
    labels = create_small_df(spark, [], LABEL_SCHEMA)
    for row in compute_survival_masks(docs, labels, filters, F.col("lang")).collect():
        assert row.word == sum(
            1 << subset for subset in range(32) if not subset & row.doc_id
        )


def test_audit_matches_sql_on_sample_corpus(spark, medium_tables):
    assert len(assert_audit_matches_sql(spark, medium_tables)) == 4 * 120 * 5


def test_audit_matches_sql_on_edge_cases_and_threshold_boundaries(spark, tmp_path):
    def make_text(n):
        return " ".join(map(str, range(n)))

    rng = random.Random(5)
    texts = [
        make_text(199),
        make_text(200),
        f"{make_text(100)}\v" * 2,
        f"{make_text(100)} " * 2 + "7",
    ]
    texts += ["ABC" + "😀" * 97, "ABC" + "😀" * 96, "ÉÉÉ", "a A a A", None, ""]
    texts += [
        generate_text(seed, 260) + rng.choice(["", "", "|", " A" * 400])
        for seed in range(30)
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "de", "", None]), "web", 0)
        for doc_id, text in enumerate(texts + rng.choices(texts, k=60))
    ]
    rows += [(None, texts[1], "en", "web", 0), *make_edge_case_rows()]
    ids = [None, 1004, 5000, *range(100)]
    label_values = [0, 1, 1, None]
    labels = [(rng.choice(ids), *rng.choices(label_values, k=2)) for _ in range(150)]
    actual_rows = assert_audit_matches_sql(
        spark, write_corpus(spark, tmp_path, rows, labels)
    )
    assert {row.part for row in actual_rows} == {"", "de", "en", "fr"}
    assert all(map(any, list(zip(*actual_rows))[3:]))


def test_supports_fewer_filters_and_multi_character_names(spark):
    docs = make_documents_df(spark, ["a", "a", "bb", "bb", None])
    labels = [(2, 1, 0), (3, 1, 1)]
    filters = {"short": F.length("text") < 2, "copy": EXACT_COPY}
    actual_df = audit_filters(
        docs, create_small_df(spark, labels, LABEL_SCHEMA), filters, F.lit("all")
    )
    assert sorted(row[1:] for row in actual_df.collect()) == [
        ("copy,short", 1, 3, 2, 0, 1, 1, 1, 3),
        ("copy,short", 2, 2, 1, 1, 1, 0, 0, 3),
        ("short,copy", 1, 3, 2, 0, 1, 0, 0, 3),
        ("short,copy", 2, 2, 1, 1, 1, 1, 1, 3),
    ]


@pytest.mark.parametrize(
    "filters", [{}, dict.fromkeys("ABCDEF", EXACT_COPY), {"A": "text = ''"}]
)
def test_rejects_invalid_filters(spark, filters):
    with pytest.raises(ValueError):
        audit_filters(
            make_documents_df(spark, []),
            create_small_df(spark, [], LABEL_SCHEMA),
            filters,
            F.col("lang"),
        )


def test_large_duplicate_group_does_not_skew_partitions(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id * (id % 2)) AS text"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        masks = compute_survival_masks(
            docs, create_small_df(spark, [], LABEL_SCHEMA), {"E": EXACT_COPY}, F.lit("")
        )
        partition_stats = (
            masks.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.min("word"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 5000 and {
        row[2] for row in partition_stats
    } == {0x55555555}
