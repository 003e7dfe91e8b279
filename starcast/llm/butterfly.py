"""Butterfly all-reduce that gives each partition of a Merkle tree the root and its inclusion proof.

A partition's *rank* is the index of its subtree. In round ``r``, partitions whose ranks differ only
in digit ``r`` (in base ``fanout``) form a group and exchange their subtree roots. Each appends the
sibling roots to its proof and computes the parent hash locally. Every partition under a node
therefore holds that node's digest, so no top-down pass from the root is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.storage import materialize

# One entry per level: the concatenated digests of a node's left siblings and of its right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"

GROUP_KEYS = ("tree", "parent", "lane")


def parent_digest_sql(children: str) -> str:
    """Build SQL that hashes an array of child digests into the parent digest."""
    return f"sha2(array_join({children}, ''), 256)"


def proof_step_sql(nodes: str, index: str, fanout: int) -> str:
    """Build SQL for the siblings of the node at 0-based ``index``.

    ``nodes`` must be an array of complete sibling groups.
    """
    offset = f"({index}) % {fanout}"
    before = f"slice({nodes}, int({index} - {offset} + 1), int({offset}))"
    after = f"slice({nodes}, int({index} + 2), int({fanout - 1} - {offset}))"
    return (
        f"struct(array_join({before}, '') AS before, array_join({after}, '') AS after)"
    )


def butterfly_reduce(partitions: DataFrame, fanout: int, max_width: int) -> DataFrame:
    """Replace each partition's ``node`` with the root of its ``tree`` and extend its ``proof``.

    A tree's ranks run from 0 to ``width`` - 1, and no width may exceed ``max_width``. Several
    partitions may share a ``rank`` and node. All of them receive digests, but exactly one, flagged
    by ``speaks``, is the sender.
    """
    stride = 1
    while stride < max_width:
        partitions = materialize(run_exchange_round(partitions, fanout, stride))
        stride *= fanout
    return partitions


def run_exchange_round(partitions: DataFrame, fanout: int, stride: int) -> DataFrame:
    """Run one exchange round on partitions that each hold the root of ``stride`` aligned ranks.

    A partition's *lane* is its offset within that subtree. The last subtree of a tree may be
    incomplete, in which case the missing lanes are assigned round-robin to its existing senders.
    """
    indexed = partitions.selectExpr(
        "*",
        f"rank div {stride * fanout} AS parent",
        f"rank div {stride} % {fanout} AS digit",
        f"rank % {stride} AS lane",
    )
    subtree_width = f"least({stride}, width - (rank - lane))"
    sibling_groups = (
        indexed.filter(f"speaks AND width > {stride}")
        .withColumn(
            "lane", F.expr(f"explode(sequence(lane, {stride - 1}L, {subtree_width}))")
        )
        .groupBy(*GROUP_KEYS)
        .agg(F.expr("sort_array(collect_list(struct(digit, node))).node AS run"))
    )
    proof_step = proof_step_sql("run", "digit", fanout)
    updates = {
        "node": F.expr(f"if(run IS NULL, node, {parent_digest_sql('run')})"),
        "proof": F.expr(f"if(run IS NULL, proof, concat(proof, array({proof_step})))"),
    }
    return (
        lookup_join(indexed, sibling_groups, GROUP_KEYS)
        .withColumns(updates)
        .select(partitions.columns)
    )
