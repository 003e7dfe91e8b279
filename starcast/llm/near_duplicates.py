"""Near-duplicate detection using an exact metric-space Jaccard join on word shingles.

Exact duplicates are collapsed before the join, and texts with too many unique shingles to match any
other are pruned. ``assign_pivot_cells`` partitions the rest into Voronoi cells, replicating sets
near cell boundaries, and ``metric_join`` finds the matches within each cell, splitting large cells
further. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.metric_join import MEMBER_COLUMNS, REGION_BYTES, metric_join
from starcast.llm.pivot_cells import assign_pivot_cells
from starcast.llm.shingles import build_shingle_sets
from starcast.llm.texts import (
    TEXT_COMPRESSION,
    WORD_PATTERN,
    text_key,
    row_struct,
    text_or_empty,
)
from starcast.operators.components import find_component_roots
from starcast.operators.joins import lookup_join
from starcast.storage import (
    materialize_and_cleanup,
    materialize,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class JoinSettings:
    """Configuration for near-duplicate matching.

    Attributes:
        n_words: number of words per shingle. A shorter text forms a single shingle.
        percent: minimum Jaccard similarity for a match, inclusive.
        region_bytes: limit on the bytes a task joins at once. Does not affect the result.
    """

    n_words: int = 5
    percent: int = 80
    region_bytes: int = REGION_BYTES

    def __post_init__(self) -> None:
        if min(self.n_words, self.region_bytes) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "n_words and region_bytes must be positive, and percent in (0, 100]"
            )


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its cluster's smallest id.

    Clusters are the connected components of the matches. A null, empty or blank text has no
    shingles and matches nothing, not even identical texts. Long texts are not truncated. Duplicate
    rows each produce an output row, and rows that share an id are matched only by text. A null id
    is used as ``component_id`` only if the component has no other id. Empty input returns no rows.

    ``text_id`` is the smallest id with identical text, as used by ``find_similar_pairs``.
    """
    components = materialize_and_cleanup(
        docs.sparkSession, lambda: _compute_components(docs, settings)
    )
    keyed_docs = docs.select("doc_id", text_key(text_or_empty()).alias("key"))
    return lookup_join(keyed_docs, components, "key").select(
        "doc_id",
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("text_id", "doc_id").alias("text_id"),
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return all matching pairs of distinct texts by ``text_id``, with a null id last in its pair."""

    def build_pairs() -> DataFrame:
        texts, shingle_sets = _build_texts_and_sets(docs, settings)
        shingle_sets = _filter_candidates(shingle_sets)
        regions = _build_regions(
            assign_pivot_cells(shingle_sets, settings.percent), shingle_sets
        )
        edges = metric_join(
            regions, settings.percent, True, settings.region_bytes
        ).distinct()
        for side in "ab":
            edges = lookup_join(
                edges, texts.selectExpr(f"node AS {side}", f"doc_id AS {side}_id"), side
            )
        return edges.selectExpr(
            "least(a_id, b_id) AS doc_id",
            "if(a_id IS NULL OR b_id IS NULL, NULL, greatest(a_id, b_id)) AS other_id",
            "similarity",
        )

    return materialize_and_cleanup(docs.sparkSession, build_pairs)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the full row with the smallest id in each component, plus all rows without words.

    Long texts are not truncated, and duplicate rows are collapsed to one. Null ids sort last. Ties
    on id are broken by the smallest text digest, then by the remaining columns. Empty input returns
    no rows.
    """
    components = materialize_and_cleanup(
        docs.sparkSession, lambda: _compute_components(docs, settings)
    )
    has_words = text_or_empty().rlike(WORD_PATTERN)
    tiebreaker = F.col("row").dropFields("text").cast("string")
    representatives = (
        docs.filter(has_words)
        .select(text_key(text_or_empty()).alias("key"), row_struct())
        .groupBy("key")
        .agg(
            F.min_by(
                "row", F.struct(F.isnull("row.doc_id"), "row.doc_id", tiebreaker)
            ).alias("row")
        )
        .join(components.filter("key = first.key"), "key", "semi")
    )
    return representatives.select("row.*").union(docs.filter(~has_words))


def _build_texts_and_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts containing words, each with a ``node`` id, and their shingle sets."""
    texts, metrics = materialize_with_metrics(
        docs.select(text_or_empty().alias("text"), "doc_id")
        .filter(F.col("text").rlike(WORD_PATTERN))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumns(
            {"key": text_key(F.col("text")), "node": F.monotonically_increasing_id()}
        ),
        TEXT_COMPRESSION,
        n_bytes="coalesce(sum(octet_length(text)), 0)",
    )
    shingle_sets = build_shingle_sets(
        texts, metrics["n_bytes"], settings.n_words, settings.percent
    )
    return texts.drop("text"), materialize(shingle_sets)


def _filter_candidates(shingle_sets: DataFrame) -> DataFrame:
    """Keep only the shingle sets that could have a match."""
    return materialize(shingle_sets.filter("elements IS NOT NULL"))


def _build_regions(cells: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    members = cells.selectExpr("pivot AS region", "node", "at_home")
    return lookup_join(members, shingle_sets.select(*MEMBER_COLUMNS), "node")


def _find_spanning_edges(shingle_sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return edges that span each component. Cells whose pivot matches every member skip the join."""
    cells = materialize(assign_pivot_cells(shingle_sets, settings.percent))
    unresolved_cells = lookup_join(
        cells, cells.filter("NOT linked").select("pivot").distinct(), "pivot", "semi"
    )
    edges = metric_join(
        _build_regions(unresolved_cells, shingle_sets),
        settings.percent,
        False,
        settings.region_bytes,
    )
    return edges.select("a", "b").union(cells.filter("linked").select("pivot", "node"))


def _compute_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each text ``key`` with its set ``size``, id, and its component's ``first`` id and key."""
    texts, shingle_sets = _build_texts_and_sets(docs, settings)
    edges = _find_spanning_edges(_filter_candidates(shingle_sets), settings)
    roots = find_component_roots(edges).selectExpr("old AS node", "new AS root")
    nodes = lookup_join(
        lookup_join(texts, shingle_sets.select("node", "size"), "node"), roots, "node"
    )
    nodes = materialize(nodes.withColumn("root", F.coalesce("root", "node")))
    representative = F.expr(
        "min(struct(isnull(doc_id) AS unnamed, doc_id, key)) AS first"
    )
    labeled_nodes = lookup_join(
        nodes, nodes.groupBy("root").agg(representative), "root"
    )
    return labeled_nodes.selectExpr("key", "size", "doc_id AS text_id", "first")
