"""Merkle manifest for a dataset: a root hash over all rows and an inclusion proof for each row.

Leaves are sorted by ``doc_id`` within each source. Each group of ``fanout`` consecutive nodes is
replaced by the SHA-256 of their concatenated hex digests, including a trailing group of one, until
a single node remains: the source's *subroot*. The subroots, sorted by source, are reduced to the
root in the same way.

Leaves are split into aligned *partitions* of bounded size, so a large source does not cause skew.
Each partition hashes its own subtree, and ``butterfly_reduce`` computes the remaining path to the
root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.butterfly import (
    PROOF_SCHEMA,
    butterfly_reduce,
    parent_digest_sql,
    proof_step_sql,
)
from starcast.operators.joins import lookup_join
from starcast.operators.keyed import with_running_total
from starcast.storage import (
    materialize_and_cleanup,
    materialize,
    materialize_with_metrics,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MAX_PARTITION_LEAVES = 1 << 16


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree fanout and levels per partition. ``local_levels`` does not affect any digest."""

    fanout: int = 3
    local_levels: int = 5

    def __post_init__(self) -> None:
        if (
            self.fanout < 2
            or self.local_levels < 1
            or self.partition_leaves > MAX_PARTITION_LEAVES
        ):
            raise ValueError(
                f"A partition must hold from 2 to {MAX_PARTITION_LEAVES} leaves"
            )

    @property
    def partition_leaves(self) -> int:
        """Number of leaves in a full partition."""
        return self.fanout**self.local_levels


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, level by level and left to right."""
    levels = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(levels, ""), 256)


def build_manifest(
    docs: DataFrame,
    shape: TreeShape = TreeShape(),
    fields: Sequence[str] = LEAF_FIELDS,
    keep: Sequence[str | Column] = ("doc_id", "source"),
) -> DataFrame:
    """Return each row's ``keep`` columns with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    The leaf hashes ``fields`` without truncation and distinguishes null from empty; other columns
    do not affect it. Null sources and ids sort first, and sources are compared bytewise. Ties on
    id are broken by leaf digest, and each duplicate row gets its own leaf. A source with a single
    leaf uses it as its subroot, and a single subroot is the root. Empty input returns no rows.
    """
    leaves = docs.select(
        F.col("source").cast("string").cast("binary").alias("source"),
        "doc_id",
        leaf_digest(fields).alias("leaf"),
        F.struct(*keep).alias("carried"),
    )
    subtrees = materialize_and_cleanup(
        docs.sparkSession, lambda: _build_subtrees(_add_leaf_positions(leaves), shape)
    )
    partitions = _with_upper_proofs(subtrees, shape)
    steps_sql = ", ".join(
        proof_step_sql(
            f"level{level}", f"place div {shape.fanout**level}", shape.fanout
        )
        for level in range(shape.local_levels)
    )
    leaf_proof_sql = f"struct(carried, level0[place] AS leaf, slice(array({steps_sql}), 1, n_levels) AS lower)"
    return (
        lookup_join(subtrees, partitions, ["source", "number"])
        .selectExpr(
            "*", f"inline(transform(members, (carried, place) -> {leaf_proof_sql}))"
        )
        .selectExpr(
            "carried.*", "leaf", "subroot", "root", "concat(lower, proof) AS proof"
        )
    )


def verify_rows(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return ``doc_id``, ``leaf`` and a ``verified`` flag for each row of a copy or sample.

    Only ``root`` needs to be trusted: a row is verified if ``manifest`` has a valid proof from its
    leaf to that root. Modified or unknown rows have none. Duplicate rows each get a result.
    """
    valid_entries = manifest.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    )
    verified_leaves = (
        valid_entries.select("leaf").distinct().withColumn("proven", F.lit(True))
    )
    leaves = docs.select("doc_id", leaf_digest(fields).alias("leaf"))
    return lookup_join(leaves, verified_leaves, "leaf").selectExpr(
        "doc_id", "leaf", "proven <=> true verified"
    )


def diff_against_manifest(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return one row per ``doc_id`` that differs between a full copy and a trusted manifest.

    Proofs alone cannot detect dropped or duplicated rows. For each id, ``n_missing`` counts the
    manifest rows absent from the copy, and ``n_extra`` counts the copy's surplus rows.
    ``difference`` is ``missing``, ``extra``, or ``changed`` if both apply. Null ids are grouped
    as a single id.
    """
    actual_leaves = docs.select(
        "doc_id", leaf_digest(fields).alias("leaf"), F.lit(1).alias("surplus")
    )
    difference_sql = "CASE 0 WHEN n_extra THEN 'missing' WHEN n_missing THEN 'extra' ELSE 'changed' END"
    return (
        actual_leaves.union(manifest.select("doc_id", "leaf", F.lit(-1)))
        .groupBy("doc_id", "leaf")
        .agg(F.expr("sum(surplus) AS surplus"))
        .filter("surplus <> 0")
        .groupBy("doc_id")
        .agg(
            F.expr("sum(greatest(-surplus, 0)) AS n_missing"),
            F.expr("sum(greatest(surplus, 0)) AS n_extra"),
        )
        .selectExpr("doc_id", f"{difference_sql} AS difference", "n_missing", "n_extra")
    )


def audit_version(
    docs: DataFrame, version_col: str, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Build the manifest and verify each row against it, using ``version_col`` as the row's text.

    Returns the manifest digests, the ``folded_root`` recomputed from the alternate text, and a
    ``verified`` flag that is true when it equals the root.
    """
    version_leaf = leaf_digest(
        [version_col if name == "text" else name for name in LEAF_FIELDS]
    )
    manifest = build_manifest(
        docs, shape, keep=["doc_id", version_leaf.alias("other_leaf")]
    )
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        compute_root_from_proof(F.col("other_leaf"), F.col("proof")).alias(
            "folded_root"
        ),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _add_leaf_positions(leaves: DataFrame) -> DataFrame:
    """Add each leaf's zero-based ``position`` within its source, and the source's ``n_leaves``.

    Leaves are range-partitioned and numbered in parallel, offset by the preceding row counts.
    """
    # Prefix non-null sources with a byte so null can map to an empty join key that sorts first.
    source_key = F.expr("coalesce(concat(X'01', source), X'')")
    leaves = leaves.withColumns(
        {"source": source_key, "copy": F.monotonically_increasing_id()}
    )
    sort_cols = ["doc_id", "leaf", "copy"]
    range_partitioned = materialize(leaves).repartitionByRange("source", *sort_cols)
    sliced = materialize(range_partitioned.withColumn("slice", F.spark_partition_id()))
    counts = sliced.groupBy("source", "slice").agg(F.expr("count(*) AS n"))
    offsets = counts.selectExpr(
        "source",
        "slice",
        "sum(n) OVER (PARTITION BY source ORDER BY slice) - n AS start",
        "sum(n) OVER (PARTITION BY source) AS n_leaves",
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("source", "slice").orderBy(*sort_cols)
    )
    with_offsets = sliced.join(offsets, ["source", "slice"])
    return with_offsets.withColumn("position", F.col("start") + local_row_number - 1)


def _build_subtrees(indexed_leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per partition, with its ``members`` and nodes in ``level0``, ``level1``, etc.

    Only the first ``n_levels`` levels are hashed, since a small source reaches its subroot early.
    """
    partition_size = shape.partition_leaves
    fanout = shape.fanout
    n_levels_sql = " + ".join(
        f"int(n_leaves > {fanout**level})" for level in range(shape.local_levels)
    )
    entries_sql = "collect_list(struct(position, leaf, carried))"
    subtrees = (
        indexed_leaves.groupBy(
            "source", "n_leaves", F.expr(f"position div {partition_size} AS number")
        )
        .agg(
            F.expr(
                f"array_sort({entries_sql}, (a, b) -> int(a.position - b.position)) AS entries"
            )
        )
        .selectExpr(
            "source",
            "number",
            f"(n_leaves + {partition_size - 1}) div {partition_size} AS n_partitions",
            f"{n_levels_sql} AS n_levels",
            "entries.carried AS members",
            "entries.leaf AS level0",
        )
    )
    for level in range(shape.local_levels):
        level_col = f"level{level}"
        parent_sql = parent_digest_sql(f"slice({level_col}, first, {fanout})")
        next_level_sql = f"transform(sequence(1, size({level_col}), {fanout}), first -> {parent_sql})"
        subtrees = subtrees.selectExpr(
            "*",
            f"if({level} < n_levels, {next_level_sql}, {level_col}) level{level + 1}",
        )
    return subtrees


def _with_upper_proofs(subtrees: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each partition's ``subroot``, ``root`` and the ``proof`` from its subtree to the root."""
    partitions = subtrees.selectExpr(
        "source", "number", "n_partitions", f"level{shape.local_levels}[0] AS node"
    )
    partitions, metrics = materialize_with_metrics(
        with_running_total(
            partitions, ["source", "number"], F.expr("int(number = 0)"), "source_no"
        ),
        n_sources="coalesce(max(source_no), 0)",
        widest="coalesce(max(n_partitions), 0)",
    )
    base_cols = ("source", "number", "source_no", "node")
    within_sources = partitions.selectExpr(
        *base_cols,
        f"cast(array() AS {PROOF_SCHEMA}) AS proof",
        "source_no AS tree",
        "number AS rank",
        "n_partitions AS width",
        "true AS speaks",
    )
    across_sources = butterfly_reduce(
        within_sources, shape.fanout, metrics["widest"]
    ).selectExpr(
        *base_cols,
        "node AS subroot",
        "proof",
        "0 AS tree",
        "source_no - 1 AS rank",
        f"{metrics['n_sources']}L AS width",
        "number = 0 AS speaks",
    )
    reduced = butterfly_reduce(across_sources, shape.fanout, metrics["n_sources"])
    return reduced.selectExpr("source", "number", "subroot", "node AS root", "proof")
