"""Top-k recommendations of open, unrated businesses in each user's home city, by predicted rating.

The cross join of a city's users and businesses is never materialized. The forest is decomposed into
a user-only term and an upper bound (the ``ceiling`` column) on what a business can add to it. Each
city's businesses are sorted by upper bound into buckets of limited size (the ``shelf`` column).
Every user probes the first bucket, and then only those whose upper bound could still beat their
current top k. A task scores a bounded batch of users against one bucket at a time and keeps the top
k for each. The result is exact.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models import trees
from starcast.models.forest import Forest
from starcast.models.rating_model import RatingModel, with_vectors
from starcast.models.trees import BoostingSettings
from starcast.operators.features import FEATURES, USER_FEATURES, FeatureTables
from starcast.operators.joins import lookup_join
from starcast.operators.keyed import (
    get_latest_per_key,
    with_running_total,
    get_top_k_per_key,
)
from starcast.operators.ratings import filter_labelled
from starcast.schema import PAIR_KEY
from starcast.storage import materialize, materialize_with_metrics

# A few strongly regularised trees rank as well as many deep ones, with much tighter upper bounds.
RANKING_SETTINGS = BoostingSettings(rounds=128, depth=6, learning_rate=0.05, l2=50.0)
BUCKET_SIZE = 1024
USERS_PER_BATCH = 256
PROBES_PER_TASK = 100_000
# Allows for floating-point rounding error in the upper bound.
UPPER_BOUND_MARGIN = 1e-9


def recommend(
    model: RatingModel,
    tables: FeatureTables,
    ratings: DataFrame,
    businesses: DataFrame,
    k: int = 10,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return up to ``k`` ranked businesses per user, with the ``city`` and the candidate count.

    A user's home city is the one in which they rated the most businesses.
    """
    user_forest, bound_forest = split_forest(model.forest)
    records = businesses.select("seq", "business_id", "city", "is_open")
    locations = get_latest_per_key(records, ["business_id"]).filter("city IS NOT NULL")
    candidates = locations.filter("is_open = 1").select("business_id", "city")
    candidates = with_vectors(tables.attach_businesses(candidates), model.scaler)
    bucketed = _assign_buckets(
        candidates.withColumn("ceiling", bound_forest.predict(F.col("vector"))),
        bucket_size,
    )
    buckets = bucketed.groupBy("city", "shelf").agg(
        F.expr("sort_array(collect_list(struct(business_id, vector))) AS businesses")
    )

    business_lookup = locations.join(
        bucketed.select("business_id", "shelf"), "business_id", "left"
    )
    rated_pairs = filter_labelled(ratings).select(*PAIR_KEY).distinct()
    rated = materialize(
        lookup_join(rated_pairs, business_lookup, "business_id", "inner")
    )
    users, metrics = materialize_with_metrics(
        with_vectors(
            tables.attach_users(_get_users_with_candidates(rated, bucketed)),
            model.scaler,
        ),
        n="count(*)",
    )

    def score_probes(probes: DataFrame, n_probes: int) -> DataFrame:
        return _score_bucket_probes(model.forest, probes, n_probes, rated, buckets, k)

    scored = materialize(
        score_probes(users.selectExpr("*", "0 AS shelf"), metrics["n"])
    )
    incomplete_users, metrics = materialize_with_metrics(
        _find_incomplete_users(users, scored, user_forest, k),
        n="coalesce(sum(last_shelf), 0)",
    )
    if metrics["n"]:
        remaining_probes = incomplete_users.selectExpr(
            "*", "explode(sequence(1, last_shelf)) AS shelf"
        )
        scored = scored.union(score_probes(remaining_probes, metrics["n"]))
    top_k = get_top_k_per_key(
        scored, ["user_id"], [F.desc("prediction"), "business_id"], k, "list_rank"
    )
    return top_k.join(users, "user_id").select(
        "user_id", "list_rank", "city", "n_candidates", "business_id", "prediction"
    )


def split_forest(forest: Forest) -> tuple[Forest, Forest]:
    """Return a user-only and a business-only forest whose sum is an upper bound on ``forest``."""
    is_user_split = np.isin(
        forest.features, [FEATURES.index(name) for name in USER_FEATURES]
    )
    leaf_tensors = forest.leaves.reshape(-1, *[2] * forest.features.shape[1])
    user_leaves = np.empty_like(leaf_tensors)
    bound_leaves = np.empty_like(leaf_tensors)
    for tree, leaf_tensor in enumerate(leaf_tensors):
        user_levels, business_levels = (
            tuple(np.flatnonzero(mask))
            for mask in (is_user_split[tree], ~is_user_split[tree])
        )
        user_leaves[tree] = leaf_tensor.mean(axis=business_levels, keepdims=True)
        bound_leaves[tree] = (leaf_tensor - user_leaves[tree]).max(
            axis=user_levels, keepdims=True
        )
    return (
        replace(forest, leaves=user_leaves.reshape(forest.leaves.shape)),
        replace(
            forest,
            base=UPPER_BOUND_MARGIN,
            leaves=bound_leaves.reshape(forest.leaves.shape),
        ),
    )


def _assign_buckets(businesses: DataFrame, bucket_size: int) -> DataFrame:
    """Add each business's bucket (``shelf``) within its city; bucket 0 has the highest bounds."""
    order = ["city", F.desc("ceiling"), "business_id"]
    ranked = with_running_total(businesses, order, F.lit(1), "position")
    city_starts = ranked.groupBy("city").agg(F.expr("min(position) AS first"))
    return materialize(
        lookup_join(ranked, city_starts, "city").selectExpr(
            *businesses.columns, f"int((position - first) div {bucket_size}) AS shelf"
        )
    )


def _get_users_with_candidates(rated: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Return the users who have candidates, with their home city and a summary of its buckets."""
    user_city_counts = rated.groupBy("user_id", "city").agg(
        F.expr("count(*) AS n_rated"), F.expr("count(shelf) AS n_rated_open")
    )
    home_cities = get_top_k_per_key(
        user_city_counts, ["user_id"], [F.desc("n_rated"), "city"], 1, "choice"
    )
    # Keep only the upper bounds of buckets 1, 2, 4, 8 and so on, so that the array stays small.
    bounds_expr = (
        "collect_list(struct(shelf, ceiling)) FILTER (WHERE bit_count(shelf) = 1)"
    )
    city_stats = (
        bucketed.groupBy("city", "shelf")
        .agg(F.expr("count(*) AS n_open"), F.expr("max(ceiling) AS ceiling"))
        .groupBy("city")
        .agg(
            F.expr("sum(n_open) AS n_open"),
            F.expr("max(shelf) + 1 AS n_shelves"),
            F.expr(f"{bounds_expr} AS milestones"),
        )
    )
    return (
        lookup_join(home_cities, city_stats, "city", "inner")
        .withColumn("n_candidates", F.expr("n_open - n_rated_open"))
        .filter("n_candidates > 0")
        .select("user_id", "city", "n_candidates", "n_shelves", "milestones")
    )


def _find_incomplete_users(
    users: DataFrame, scored: DataFrame, user_forest: Forest, k: int
) -> DataFrame:
    """Return users whose top k could still change, with ``last_shelf``, the last bucket to probe."""
    thresholds = scored.groupBy("user_id").agg(
        F.expr(f"if(count(*) = {k}, min(prediction), NULL) AS bar")
    )
    first_pruned_bucket = (
        "array_min(filter(milestones, m -> own + m.ceiling < bar).shelf)"
    )
    return (
        users.filter("n_shelves > 1")
        .join(thresholds, "user_id", "left")
        .withColumn("own", user_forest.predict(F.col("vector")))
        .withColumn(
            "last_shelf", F.expr(f"coalesce({first_pruned_bucket}, n_shelves) - 1")
        )
        .filter("last_shelf > 0")
        .select("user_id", "city", "vector", "last_shelf")
    )


def _score_bucket_probes(
    forest: Forest,
    probes: DataFrame,
    n_probes: int,
    rated: DataFrame,
    buckets: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top ``k`` unrated businesses for each (user, bucket) probe."""
    bucket_key = ["city", "shelf"]
    seen = (
        rated.filter("shelf IS NOT NULL")
        .groupBy("user_id", *bucket_key)
        .agg(F.expr("collect_list(business_id) AS seen"))
    )
    batch_counts = probes.groupBy(*bucket_key).agg(
        F.expr(f"ceil(count(*) / {USERS_PER_BATCH}) AS n_batches")
    )
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    batches = (
        lookup_join(
            probes.join(seen, ["user_id", *bucket_key], "left"),
            batch_counts,
            bucket_key,
        )
        .groupBy(*bucket_key, F.expr("pmod(xxhash64(user_id), n_batches) AS batch"))
        .agg(F.expr("collect_list(struct(user_id, vector, seen)) AS users"))
    )
    # Tiles are small but CPU-intensive, so set the partition count explicitly, not by data size.
    n_partitions = max(parallelism, math.ceil(n_probes / PROBES_PER_TASK))
    tiles = lookup_join(batches, buckets, bucket_key).repartition(
        n_partitions, F.xxhash64(*bucket_key, "batch")
    )
    base = forest.base
    broadcast_trees = forest.shipped

    def score_partition(record_batches):
        for record_batch in record_batches:
            for users, businesses in zip(
                record_batch["users"], record_batch["businesses"]
            ):
                user_ids, user_vectors, seen_ids = users.values.flatten()
                business_ids, business_vectors = businesses.values.flatten()
                scores = base + trees.predict_grid(
                    trees.to_feature_matrix(user_vectors),
                    trees.to_feature_matrix(business_vectors),
                    broadcast_trees.value,
                )
                scores[
                    seen_ids.value_parent_indices().to_numpy(),
                    pc.index_in(seen_ids.flatten(), business_ids).to_numpy(),
                ] = -np.inf
                # Each bucket is sorted by id, so a stable sort breaks ties by the smaller id.
                top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                rows, ranks = np.nonzero(
                    np.take_along_axis(scores, top_indices, axis=1) > -np.inf
                )
                columns = top_indices[rows, ranks]
                yield pa.record_batch(
                    {
                        "user_id": user_ids.take(rows),
                        "business_id": business_ids.take(columns),
                        "prediction": scores[rows, columns],
                    }
                )

    return tiles.select("users", "businesses").mapInArrow(
        score_partition, "user_id string, business_id string, prediction double"
    )
