"""Streaming jobs that replay stored tables as their input.

Each table is split into ``waves`` batches. The job stops after each wave and restarts from its
checkpoint for the next. Results are read back from ``output``, which must be a new or empty
directory. To run a job on a live source, start it from ``starcast.streaming`` with that source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast import storage
from starcast.functions.text import AS_OF_DATE
from starcast.models.hybrid import DEFAULT_HYBRID, HybridSettings
from starcast.models.rating_model import RatingModel
from starcast.operators import activity
from starcast.operators.features import FeatureTables
from starcast.operators.keyed import stack
from starcast.operators.ratings import current_ratings
from starcast.plans.filtering import load_index, load_unlabelled_pairs
from starcast.plans.modelling import load_training_set
from starcast.schema import PAIR_KEY, VOTE_COLUMNS
from starcast.session import run_concurrently
from starcast.sources.ingest import LandingZone
from starcast.sources.json_feeds import JSON_FEEDS
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_table
from starcast.streaming import jobs
from starcast.streaming.aggregates import (
    REVIEW_DEDUP_KEY,
    monthly_reviews,
    visit_features,
)
from starcast.streaming.replay import StreamReplay
from starcast.streaming.sinks import start_aggregate_upsert

DEFAULT_NUM_WAVES = 2


def stream_review_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    waves: int = DEFAULT_NUM_WAVES,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Incrementally update each business's review features from the review stream."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "business_id", "review_date", *VOTE_COLUMNS
    )
    aggregate = partial(activity.review_stats, as_of=as_of)
    return _run_streaming_aggregation(
        StreamReplay(reviews, waves=waves), aggregate, ["business_id"], output
    )


def stream_activity_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    waves: int = DEFAULT_NUM_WAVES,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Incrementally update a single feature table from the check-in, tip and photo streams."""
    replay = StreamReplay(
        read_table(spark, data_dir, "checkins"),
        read_table(spark, data_dir, "tips").select("seq", "business_id", "tip_date"),
        read_table(spark, data_dir, "photos").select("business_id"),
        waves=waves,
    )
    return _run_streaming_aggregation(
        replay, partial(visit_features, as_of=as_of), ["business_id"], output
    )


def stream_rating_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    waves: int = DEFAULT_NUM_WAVES,
) -> DataFrame:
    """Upsert ratings into the matrix, keeping the highest ``seq`` regardless of arrival order."""
    replay = StreamReplay(read_table(spark, data_dir, "ratings"), waves=waves)
    return _run_streaming_aggregation(replay, current_ratings, PAIR_KEY, output)


def stream_monthly_reviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    waves: int = DEFAULT_NUM_WAVES,
) -> DataFrame:
    """Update each business's monthly review aggregates, handling late and duplicate reviews."""
    replay = StreamReplay(
        read_table(spark, data_dir, "reviews").select(*REVIEW_DEDUP_KEY), waves=waves
    )
    return _run_streaming_aggregation(
        replay, monthly_reviews, ["business_id", "review_month"], output
    )


def stream_json_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    waves: int = DEFAULT_NUM_WAVES,
) -> DataFrame:
    """Route incoming JSON lines to typed tables or quarantine and return counts per feed."""
    landing = LandingZone(spark, _prepare_empty_output_dir(spark, output))
    replay = StreamReplay(read_table(spark, data_dir, "json_lines"), waves=waves)
    replay.run(lambda lines: jobs.start_json_ingest(lines, landing))
    accepted = (
        landing.table(feed)
        .read()
        .selectExpr(f"'{feed.name}' AS feed", f"{feed.id_field} AS id")
        for feed in JSON_FEEDS
    )
    return (
        stack([*accepted, landing.quarantine.read().select("feed")])
        .groupBy("feed")
        .agg(
            F.expr("count(id) AS n_accepted"),
            F.expr("count(DISTINCT id) AS n_ids"),
            F.expr("count_if(id IS NULL) AS n_quarantined"),
        )
    )


def stream_cf_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    waves: int = DEFAULT_NUM_WAVES,
) -> DataFrame:
    """Score incoming pairs with user-based CF, reusing an index that is built once."""
    predictions_table = StoredTable(spark, _prepare_empty_output_dir(spark, output))
    scorer = jobs.make_cf_scorer(load_index(spark, data_dir))
    replay = StreamReplay(load_unlabelled_pairs(spark, data_dir), waves=waves)
    replay.run(lambda pairs: jobs.start_scoring(pairs, scorer, predictions_table))
    return predictions_table.read()


def stream_hybrid_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    waves: int = DEFAULT_NUM_WAVES,
    settings: HybridSettings = DEFAULT_HYBRID,
) -> DataFrame:
    """Serve hybrid predictions for incoming pairs, loading the same saved model on every start."""
    output_dir = _prepare_empty_output_dir(spark, output)
    predictions_table = StoredTable(spark, f"{output_dir}/predictions")

    def train_and_save_model() -> FeatureTables:
        training_set = load_training_set(spark, data_dir)
        training_set.fit(settings.boosting).save(spark, f"{output_dir}/model")
        return training_set.tables

    feature_tables, index = run_concurrently(
        spark, train_and_save_model, partial(load_index, spark, data_dir, settings.axis)
    )

    def start_query(pairs: DataFrame) -> StreamingQuery:
        model = RatingModel.load(spark, f"{output_dir}/model")
        scorer = jobs.make_hybrid_scorer(index, model, feature_tables, settings)
        return jobs.start_scoring(pairs, scorer, predictions_table)

    StreamReplay(load_unlabelled_pairs(spark, data_dir), waves=waves).run(start_query)
    return predictions_table.read()


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    waves: int = DEFAULT_NUM_WAVES,
) -> DataFrame:
    """Update the RMSE and five-bin error histogram of user-based CF as labels arrive."""
    report_table = StoredTable(spark, _prepare_empty_output_dir(spark, output))
    scorer = jobs.make_cf_scorer(load_index(spark, data_dir))
    replay = StreamReplay(read_table(spark, data_dir, "score_pairs"), waves=waves)
    replay.run(lambda pairs: jobs.start_error_monitor(pairs, scorer, report_table))
    return report_table.read().select("error_bin", "n_errors", "n_labelled", "rmse")


def _run_streaming_aggregation(
    replay: StreamReplay,
    aggregate: Callable[..., DataFrame],
    key_columns: Sequence[str],
    output: str | None,
) -> DataFrame:
    table = StoredTable(
        replay.spark, _prepare_empty_output_dir(replay.spark, output), key_columns
    )
    replay.run(lambda *streams: start_aggregate_upsert(aggregate(*streams), table))
    return table.read()


def _prepare_empty_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return an empty output directory, since reusing a checkpoint would double-count rows."""
    if output and storage.list_names(spark, output):
        raise FileExistsError(
            f"A replay needs a new output folder, but {output} is not empty"
        )
    return output or storage.new_shared_path(spark, "stream")
