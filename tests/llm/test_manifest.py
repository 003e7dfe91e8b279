"""Test the manifest against a reference Merkle tree built level by level."""

import pytest
from pyspark.sql import functions as F

from starcast.llm.butterfly import PROOF_SCHEMA, butterfly_reduce
from starcast.llm.manifest import (
    TreeShape,
    audit_version,
    build_manifest,
    diff_against_manifest,
    leaf_digest,
    verify_rows,
)
from starcast.session import create_small_df
from starcast.storage import materialize
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    sha256,
    make_df_with_colliding_columns,
)
from tests.llm.merkle_tree import (
    build_expected_audit,
    build_merkle_proofs,
    leaf_of,
    build_expected_manifest,
)

# The last two source names sort in opposite orders in UTF-8 and UTF-16.
SOURCE_SIZES = {
    "hot": 250,
    "a": 1,
    "B": 2,
    "b": 3,
    "ab": 4,
    "é": 9,
    "z": 10,
    "～": 27,
    "😀": 28,
}


def make_multi_source_rows():
    sources = [name for name, size in SOURCE_SIZES.items() for _ in range(size)]
    return [
        (n * 37 % 400 - 50, f"text\n{n}", "en", source, n)
        for n, source in enumerate(sources)
    ]


def test_butterfly_reduce_computes_root_and_proof_for_every_rank_and_width(spark):
    trees = {
        width: [sha256(f"{width}/{n}") for n in range(width)] for width in range(1, 31)
    }
    rows = [
        (w, rank, w, True, node, [])
        for w in trees
        for rank, node in enumerate(trees[w])
    ]
    schema = f"tree int, rank long, width long, speaks boolean, node string, proof {PROOF_SCHEMA}"
    actual = butterfly_reduce(
        create_small_df(spark, rows, schema), 3, max(trees)
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        root, proofs = build_merkle_proofs(trees[row.tree], 3)
        assert (row.node, row.proof) == (root, proofs[row.rank])


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(3, 1), TreeShape(4, 2)], ids=str
)
def test_roots_and_proofs_are_independent_of_partitioning(spark, shape):
    rows = make_multi_source_rows() + make_edge_case_rows()
    actual = build_manifest(
        make_df_with_colliding_columns(spark, rows).repartition(5), shape
    ).collect()
    expected = [
        (row[0], row[3], *rest)
        for row, *rest in build_expected_manifest(rows, shape.fanout)
    ]
    assert sort_rows(
        (*row[:-1], list(map(tuple, row.proof))) for row in actual
    ) == sort_rows(expected)


def test_single_row_is_its_own_root_and_empty_input_yields_empty_manifest(spark):
    row = (7, "only", None, None, 4)
    actual = audit_version(
        make_df_with_colliding_columns(spark, [row]), "text"
    ).collect()
    assert actual == [(7, *[leaf_of(row)] * 3, sha256(""), leaf_of(row), True)]
    assert build_manifest(make_documents_df(spark, [])).collect() == []


def test_audit_flags_exactly_the_modified_rows(spark):
    rows = make_multi_source_rows()[240:] + make_edge_case_rows()
    docs_df = make_df_with_colliding_columns(spark, rows).withColumn(
        "later", F.expr("replace(text, '7', '')")
    )
    actual = audit_version(docs_df, "later").collect()
    expected = build_expected_audit(
        rows, lambda row: row[1] and row[1].replace("7", "")
    )
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        sum(not row.verified for row in actual)
        == sum("7" in (row[1] or "") for row in rows)
        > 0
    )


def test_row_verification_trusts_only_the_root_hash(spark):
    manifest_df = materialize(
        build_manifest(make_documents_df(spark, ["a", "b", None, "d"]))
    )
    root = manifest_df.first().root
    copy_df = make_documents_df(spark, ["a", "changed", "", "d", "added"])
    actual_df = verify_rows(copy_df, manifest_df, root).select("doc_id", "verified")
    assert sorted(actual_df.collect()) == list(
        enumerate([True, False, False, True, False])
    )
    new_leaves_df = copy_df.select("doc_id", leaf_digest().alias("leaf"))
    forged_manifest_df = manifest_df.drop("leaf").join(new_leaves_df, "doc_id")
    assert (
        verify_rows(copy_df, forged_manifest_df, root).filter("verified").count() == 2
    )


def test_diff_reports_missing_extra_and_changed_rows(spark):
    def make_rows(*entries):
        return [(doc_id, text, "en", "web", 1) for doc_id, text in entries]

    original_rows = make_rows(
        (901, "lost"), (902, "twice"), (902, "twice"), (903, "once"), (904, None)
    )
    copied_rows = make_rows(
        (902, "twice"), (903, "once"), (903, "once"), (904, ""), (None, "new")
    )
    original_df = make_df_with_colliding_columns(
        spark, original_rows + make_edge_case_rows()
    )
    manifest_df = materialize(build_manifest(original_df))
    assert diff_against_manifest(original_df, manifest_df).collect() == []
    assert set(
        diff_against_manifest(
            make_df_with_colliding_columns(spark, copied_rows + make_edge_case_rows()),
            manifest_df,
        ).collect()
    ) == {
        (901, "missing", 1, 0),
        (902, "missing", 1, 0),
        (903, "extra", 0, 1),
        (904, "changed", 1, 1),
        (None, "extra", 0, 1),
    }
    missing_rows = diff_against_manifest(
        make_documents_df(spark, []), manifest_df
    ).collect()
    assert sum(row.n_missing for row in missing_rows) == original_df.count()


@pytest.mark.parametrize("wrong", [(1, 5), (3, 0), (3, 11)])
def test_rejects_invalid_tree_shapes(wrong):
    with pytest.raises(ValueError):
        TreeShape(*wrong)
