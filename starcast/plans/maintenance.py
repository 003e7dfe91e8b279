"""Jobs that incrementally update stored tables from a delivery.

Each job creates its table under ``output`` if it does not exist, then applies the delivery in a
single commit that writes only the changed rows. Deliveries that were already applied are skipped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.text import AS_OF_DATE, parse_calendar_date
from starcast.operators import activity, filtering
from starcast.operators.features import (
    PROFILE_FEATURES,
    build_business_profile_features,
)
from starcast.operators.keyed import union_in_order, get_latest_per_key
from starcast.operators.rating_index import BY_BUSINESS, RatingIndex, index_ratings
from starcast.operators.ratings import filter_by_raters_of, current_ratings
from starcast.operators.recent_ratings import with_recent
from starcast.plans.ingest import load_delivery
from starcast.plans.similarity import (
    BUSINESS_PAIR_KEY,
    build_business_similarity_matrix,
)
from starcast.schema import PAIR_KEY, USER_NUMERIC_COLUMNS
from starcast.session import run_concurrently
from starcast.sources.csv_feeds import PAIRS, RATINGS
from starcast.sources.json_feeds import ACTIVITY_FEEDS, BUSINESSES, USERS
from starcast.sources.merged_table import MergedTable
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_table
from starcast.sources.text_output import resolve_output_path, write_predictions
from starcast.storage import (
    materialize_and_cleanup,
    exists,
    materialize,
    new_shared_path,
    scratch_scope,
)

# Correlations that differ by at most this tolerance are treated as unchanged.
WEIGHT_TOLERANCE = 1e-9


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered users into the stored user table, keeping the latest record per user."""
    output = output or new_shared_path(spark, "users")
    table = MergedTable(spark, f"{output}/users", ["user_id"])
    profiles = read_table(spark, data_dir, "user_profiles").select(
        "seq",
        "user_id",
        *(F.expr(f"double({name}) AS {name}") for name in USER_NUMERIC_COLUMNS),
        parse_calendar_date(F.col("member_since")).alias("member_since"),
    )
    table.start(get_latest_per_key(profiles, ["user_id"]))
    delivery = load_delivery(spark, data_dir, [USERS], f"{output}/landing")
    changes = get_latest_per_key(
        delivery.accepted(USERS).select(profiles.columns), ["user_id"]
    )
    table.merge(changes, delivery.label)
    return table.read(delivery.label).select("user_id", "merge_action", *USERS.required)


def upsert_businesses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the six profile features of each delivered business into the stored table."""
    output = output or new_shared_path(spark, "businesses")
    table = MergedTable(spark, f"{output}/businesses", ["business_id"])
    table.start(
        build_business_profile_features(read_table(spark, data_dir, "businesses"))
    )
    delivery = load_delivery(spark, data_dir, [BUSINESSES], f"{output}/landing")
    table.merge(
        build_business_profile_features(delivery.accepted(BUSINESSES)), delivery.label
    )
    return table.read(delivery.label).select(
        "business_id", "merge_action", *PROFILE_FEATURES
    )


def merge_rating_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered ratings into the stored matrix and return current and previous values."""
    output = output or new_shared_path(spark, "rating-matrix")
    table = MergedTable(spark, f"{output}/rating_matrix", PAIR_KEY, tracked=["stars"])
    table.start(
        current_ratings(read_table(spark, data_dir, "ratings")).select(
            *PAIR_KEY, "stars"
        )
    )
    delivery = load_delivery(spark, data_dir, [RATINGS], f"{output}/landing")
    table.merge(
        current_ratings(delivery.accepted(RATINGS)).select(*PAIR_KEY, "stars"),
        delivery.label,
    )
    return table.read(delivery.label)


def refresh_activity_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Update the review, check-in, tip and photo features from stored totals and a delivery."""
    output = output or new_shared_path(spark, "activity")
    state_table = StoredTable(spark, f"{output}/activity", ["business_id"])
    if not state_table.exists():
        history = (read_table(spark, data_dir, feed.table) for feed in ACTIVITY_FEEDS)
        state_table.replace(activity.build_activity_state(*history))
    delivery = load_delivery(spark, data_dir, ACTIVITY_FEEDS, f"{output}/landing")
    delta = materialize(
        activity.build_activity_state(*map(delivery.accepted, ACTIVITY_FEEDS))
    )
    state_table.add(
        activity.update_activity_state(state_table.read_around(delta), delta),
        delivery.label,
    )
    return activity.compute_activity_features(state_table.read(), as_of)


def refresh_business_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored business correlations from delivered ratings and return the changed rows.

    Only pairs that include a business with a delivered rating are recomputed, and only ratings
    from users who rated those businesses are indexed.
    """
    output = output or new_shared_path(spark, "business-similarity")
    similarity_table = StoredTable(spark, f"{output}/correlations", BUSINESS_PAIR_KEY)
    ratings_table = StoredTable(spark, f"{output}/correlated_ratings", PAIR_KEY)
    ratings = read_table(spark, data_dir, "ratings")

    def initialize_similarity_table() -> None:
        if not similarity_table.exists():
            initial_matrix = build_business_similarity_matrix(
                index_ratings(ratings, BY_BUSINESS)
            )
            null_columns = (
                "bigint(NULL) AS old_n_common",
                "double(NULL) AS old_weight",
            )
            similarity_table.replace(initial_matrix.selectExpr("*", *null_columns))

    def recompute_affected_pairs() -> tuple[DataFrame, str]:
        if not ratings_table.exists():
            ratings_table.replace(current_ratings(ratings))
        delivery = load_delivery(spark, data_dir, [RATINGS], f"{output}/landing")
        new_ratings = delivery.accepted(RATINGS)
        ratings_table.add(current_ratings(new_ratings), delivery.label)
        affected_ids = materialize(new_ratings.select("business_id").distinct())
        rater_history = filter_by_raters_of(
            ratings_table.read().withColumnRenamed("last_seq", "seq"), affected_ids
        )
        index = index_ratings(materialize(rater_history), BY_BUSINESS)
        target_entities = index.entities.join(affected_ids, "business_id")
        return (
            materialize(build_business_similarity_matrix(index, target_entities)),
            delivery.label,
        )

    _, (recomputed, label) = run_concurrently(
        spark, initialize_similarity_table, recompute_affected_pairs
    )
    previous = similarity_table.read_around(recomputed).selectExpr(
        *BUSINESS_PAIR_KEY, "n_common AS old_n_common", "weight AS old_weight"
    )
    has_changed = f"NOT n_common <=> old_n_common OR abs(weight - old_weight) > {WEIGHT_TOLERANCE}"
    similarity_table.add(
        recomputed.join(previous, list(BUSINESS_PAIR_KEY), "left").filter(has_changed),
        label,
    )
    return similarity_table.read_labelled(label)


def score_delivered_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score delivered pairs with user-based CF over the historical and delivered ratings."""
    output = output or new_shared_path(spark, "delivered-pairs")
    delivery = load_delivery(spark, data_dir, [RATINGS, PAIRS], f"{output}/landing")
    all_ratings = union_in_order(
        read_table(spark, data_dir, "ratings"), delivery.accepted(RATINGS)
    )
    pairs = delivery.accepted(PAIRS).select("seq", *PAIR_KEY)
    predictions = materialize(filtering.predict(pairs, index_ratings(all_ratings)))
    write_predictions(predictions, f"{output}/predictions")
    return predictions


def saved_index_delivery_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the ``score_delivered_pairs`` predictions from only a saved index and the delivery.

    Only the first run reads the ratings table. Later runs read the parts of the index needed to
    score their pairs.
    """
    output = output or new_shared_path(spark, "delivery-scoring")
    index_path = f"{output}/index"
    if not exists(spark, resolve_output_path(spark, index_path)):
        with scratch_scope(spark):
            index_ratings(read_table(spark, data_dir, "ratings")).save(index_path)
    delivery = load_delivery(spark, data_dir, [RATINGS, PAIRS], f"{output}/landing")
    pairs = delivery.accepted(PAIRS).select("seq", *PAIR_KEY)
    new_ratings = delivery.accepted(RATINGS)
    saved_index = RatingIndex.load(spark, index_path)
    return materialize_and_cleanup(
        spark,
        lambda: filtering.predict(pairs, with_recent(saved_index, new_ratings, pairs)),
    )
