"""Jobs for neighbourhood-based collaborative filtering predictions and their explanation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import approximate, filtering, similarity
from starcast.operators.approximate import MAX_RATERS
from starcast.operators.filtering import DEFAULT_NEIGHBOURS, Requests, SearchConfig
from starcast.operators.joins import lookup_join
from starcast.operators.rater_classes import POPULAR_RATERS
from starcast.operators.rating_index import (
    BY_BUSINESS,
    BY_USER,
    Axis,
    RatingIndex,
    index_ratings,
)
from starcast.schema import PAIR_KEY
from starcast.sources.tables import read_table
from starcast.sources.text_output import read_predictions, write_predictions
from starcast.storage import (
    materialize_and_cleanup,
    materialize,
    new_shared_path,
    scratch_scope,
)


def load_index(spark: SparkSession, data_dir: str, axis: Axis = BY_USER) -> RatingIndex:
    """Index the ratings table along ``axis``."""
    return index_ratings(read_table(spark, data_dir, "ratings"), axis)


def load_unlabelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoring pairs without their held-out stars, to prevent label leakage."""
    return read_table(spark, data_dir, "score_pairs").drop("stars")


def cf_predict_user(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Predict each pair from the ``k`` most similar users who rated the business."""
    return materialize_and_cleanup(
        spark, lambda: _predict_pairs(spark, data_dir, BY_USER, k)
    )


def cf_predict_item(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Predict each pair from the ``k`` most similar businesses that the user rated."""
    return materialize_and_cleanup(
        spark, lambda: _predict_pairs(spark, data_dir, BY_BUSINESS, k)
    )


def cf_predict_by_classes(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NEIGHBOURS,
    hot_raters: int = POPULAR_RATERS,
) -> DataFrame:
    """Compute user-based predictions, searching the raters of all popular businesses by class.

    ``cf_predict_user`` selects this strategy automatically when it saves most of the work.
    """
    pairs = load_unlabelled_pairs(spark, data_dir)
    search_config = SearchConfig(hot_raters=hot_raters)
    return materialize_and_cleanup(
        spark,
        lambda: filtering.predict(
            pairs, load_index(spark, data_dir), k, search=search_config
        ),
    )


def saved_index_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Build and save the rating index, then predict every pair using only the saved index."""
    output = output or new_shared_path(spark, "rating-index")
    with scratch_scope(spark):
        load_index(spark, data_dir).save(output)
    pairs = load_unlabelled_pairs(spark, data_dir)
    return materialize_and_cleanup(
        spark, lambda: filtering.predict(pairs, RatingIndex.load(spark, output), k)
    )


def approx_cf_predict(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NEIGHBOURS,
    max_raters: int = MAX_RATERS,
) -> DataFrame:
    """Compute approximate user-based predictions.

    For businesses with more than ``max_raters`` raters, only a shortlist of candidates is scored.
    """
    pairs = load_unlabelled_pairs(spark, data_dir)
    return materialize_and_cleanup(
        spark,
        lambda: approximate.predict(pairs, load_index(spark, data_dir), k, max_raters),
    )


def prediction_file_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the user-based predictions to CSV in input order and read them back."""
    output = output or new_shared_path(spark, "predictions")
    write_predictions(cf_predict_user(spark, data_dir), output)
    return read_predictions(spark, output)


def neighbour_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business's raters and their stars for each distinct pair with a known user."""
    index, requests = _load_index_and_requests(spark, data_dir)
    candidates = filtering.get_candidates(requests, index, named=True)
    return candidates.select(*PAIR_KEY, "neighbour_id", "stars")


def user_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight and weighting method for each pair of users compared during scoring."""
    index, requests = _load_index_and_requests(spark, data_dir)
    candidate_pairs = filtering.get_candidates(requests, index).selectExpr(
        *similarity.UNORDERED_PAIR
    )
    overlaps = filtering.compute_required_overlaps(requests, index)
    weights = similarity.compute_pair_weights(
        index, candidate_pairs.distinct(), overlaps, named=True
    )
    return weights.withColumnsRenamed({"a": "user_a", "b": "user_b"})


def top_user_neighbours(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return the ranked neighbours used for each user-based prediction, with weights and stars."""
    index, requests = _load_index_and_requests(spark, data_dir)
    neighbours = filtering.top_neighbours(requests, index, k)
    request_ids = requests.rows.selectExpr(
        "entity", "pivot", "entity AS asker", "pivot AS asked"
    )
    request_ids = index.name_pivots(index.name_entities(request_ids, asker="user_id"))
    with_ids = index.name_entities(neighbours, neighbour="neighbour_id")
    return lookup_join(
        with_ids,
        request_ids.withColumnRenamed("asked", "pivot"),
        filtering.REQUEST_KEYS,
    ).select(*PAIR_KEY, "neighbour_rank", "neighbour_id", "weight", "stars")


def neighbour_co_ratings(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return one row per user, selected neighbour and co-rated business, with both users' stars."""
    index, neighbours = _select_neighbours(spark, data_dir, k)
    return similarity.get_co_ratings(index, neighbours, named=True).selectExpr(
        "entity_id AS user_id",
        "neighbour_id",
        "business_id",
        "entity_stars AS user_stars",
        "neighbour_stars",
    )


def neighbour_shared_ratings(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NEIGHBOURS,
    max_entries: int | None = None,
) -> DataFrame:
    """Return the co-rated businesses and stars of each user and neighbour as parallel arrays."""
    index, neighbours = _select_neighbours(spark, data_dir, k)
    pairs = neighbours.selectExpr("*", "entity AS own", "neighbour AS other")
    pairs = index.name_entities(pairs, own="user_id", other="neighbour_id")
    return similarity.collect_shared_ratings(index, pairs, max_entries).selectExpr(
        "user_id",
        "neighbour_id",
        *(["chunk"] if max_entries else []),
        "bigint(size(entries)) AS n_common",
        "entries.business_id AS business_ids",
        "entries.entity_stars AS user_stars",
        "entries.neighbour_stars AS neighbour_stars",
    )


def _predict_pairs(spark: SparkSession, data_dir: str, axis: Axis, k: int) -> DataFrame:
    index = load_index(spark, data_dir, axis)
    return filtering.predict(load_unlabelled_pairs(spark, data_dir), index, k)


def _load_index_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[RatingIndex, Requests]:
    index = load_index(spark, data_dir)
    return index, filtering.build_requests(
        load_unlabelled_pairs(spark, data_dir), index
    )


def _select_neighbours(
    spark: SparkSession, data_dir: str, k: int
) -> tuple[RatingIndex, DataFrame]:
    index, requests = _load_index_and_requests(spark, data_dir)
    neighbours = filtering.top_neighbours(requests, index, k).select(
        "entity", "neighbour"
    )
    return index, materialize(neighbours.distinct())
