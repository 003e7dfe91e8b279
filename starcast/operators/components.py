"""Connected components of the bipartite user-business rating graph.

The graph is contracted iteratively: each node takes the label with the smallest hash among itself
and its neighbours (randomised contraction; Boegeholz, Brand and Todor, ICDE 2020). Each iteration
removes a constant fraction of the nodes, so even a long chain needs only O(log n) iterations. Every
other iteration uses the smallest label instead, which collapses a star centred on its smallest node
in one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.ratings import filter_labelled
from starcast.storage import materialize, materialize_with_metrics


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return each user and business with its component's ID (the smallest user ID) and sizes."""
    labelled_ratings = filter_labelled(ratings)
    # Linking each of a business's raters to the one with the smallest ID preserves connectivity.
    representatives = materialize(
        labelled_ratings.groupBy("business_id").agg(F.expr("min(user_id) AS node"))
    )
    edges = lookup_join(labelled_ratings, representatives, "business_id").selectExpr(
        "user_id AS a", "node AS b"
    )
    users = labelled_ratings.select("user_id").distinct()
    nodes = users.selectExpr(
        "'user' AS node_kind", "user_id AS node_id", "user_id AS node"
    ).union(representatives.selectExpr("'business'", "business_id", "node"))
    members = materialize(_relabel_nodes(nodes, find_component_roots(edges), "node"))
    components = members.groupBy("node").agg(
        F.expr("min(node_id) FILTER (WHERE node_kind = 'user') AS component_id"),
        F.expr("count_if(node_kind = 'user') AS n_users"),
        F.expr("count_if(node_kind = 'business') AS n_businesses"),
    )
    return lookup_join(members, components, "node").drop("node")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge (``old``) to the label shared by its component (``new``)."""
    label_mappings = []
    for iteration in count():
        edges, metrics = materialize_with_metrics(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct(),
            n_edges="count(*)",
        )
        if metrics["n_edges"] == 0:
            break
        sort_key = (f"xxhash64({{}}, '{iteration}')" if iteration % 2 else "{}").format
        min_endpoint_expr = f"if({sort_key('a')} < {sort_key('b')}, a, b) AS lower"
        label_mapping = materialize(
            edges.selectExpr("explode(array(a, b)) AS old", min_endpoint_expr)
            .groupBy("old")
            .agg(F.expr(f"min_by(lower, {sort_key('lower')}) AS new"))
        )
        label_mappings.append(label_mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, label_mapping, "a"), label_mapping, "b"
        )
    # Compose the mappings in reverse order so that the smallest tables are joined first.
    roots = edges.toDF("old", "new")
    for label_mapping in reversed(label_mappings):
        roots = _relabel_nodes(label_mapping, roots, "new")
    return roots


def _relabel_nodes(df: DataFrame, label_mapping: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(
        df, label_mapping.selectExpr(f"old AS {column}", "new AS renamed"), column
    )
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
