"""Streaming jobs that ingest deliveries, score incoming pairs and monitor prediction error."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.models.hybrid import HybridSettings, blend_with_model
from starcast.models.rating_model import RatingModel
from starcast.models.releases import Release, ReleaseStore
from starcast.operators.evaluation import absolute_errors, error_report, error_totals
from starcast.operators.features import FeatureTables
from starcast.operators.filtering import DEFAULT_NEIGHBOURS, predict
from starcast.operators.rating_index import RatingIndex
from starcast.operators.ratings import filter_labelled
from starcast.sources.ingest import LandingZone
from starcast.sources.json_feeds import JSON_FEEDS
from starcast.sources.stored_table import StoredTable
from starcast.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, start_foreach_batch

# Adds a ``prediction`` column to a batch of pairs, using a prebuilt index or a trained model.
Scorer = Callable[[DataFrame], DataFrame]


def make_cf_scorer(
    index: RatingIndex, k: int = DEFAULT_NEIGHBOURS, column: str = "prediction"
) -> Scorer:
    """Build a k-NN collaborative filtering scorer. Incoming pairs are never added as ratings."""
    return partial(predict, index=index.for_top(k), k=k, column=column)


def make_hybrid_scorer(
    index: RatingIndex,
    model: RatingModel,
    feature_tables: FeatureTables,
    settings: HybridSettings,
) -> Scorer:
    """Build a scorer that blends collaborative filtering and model predictions.

    Features are scaled using the model's ranges, never per-batch ranges.
    """
    cf_scorer = make_cf_scorer(index, settings.neighbours, "cf_prediction")
    return lambda pairs: blend_with_model(
        cf_scorer(pairs), model, feature_tables, settings.alpha
    )


def make_release_scorer(
    index: RatingIndex, store: ReleaseStore, feature_tables: FeatureTables
) -> Scorer:
    """Build a scorer that uses the live release and records its number in ``release_no``.

    The release is resolved at the start of each batch, so a running stream picks up new releases
    and rollbacks without a restart.
    """

    @lru_cache(maxsize=1)
    def get_scorer(release_no: int) -> Scorer:
        release = store.releases()[release_no - 1]
        if release.blend().axis != index.axis:
            raise ValueError(
                f"Release {release_no} needs an index along the other axis"
            )
        return make_hybrid_scorer(
            index, release.model(), feature_tables, release.blend()
        )

    def score(pairs: DataFrame) -> DataFrame:
        release_no = store.live().record.release_no
        return get_scorer(release_no)(pairs).withColumn("release_no", F.lit(release_no))

    return score


def make_live_scorer(store: ReleaseStore) -> Scorer:
    """Like ``make_release_scorer``, but model, ratings and features all come from the release."""

    @lru_cache(maxsize=1)
    def load_release(release_no: int) -> Release:
        return store.releases()[release_no - 1]

    def score(pairs: DataFrame) -> DataFrame:
        release_no = store.live().record.release_no
        return (
            load_release(release_no)
            .score(pairs)
            .withColumn("release_no", F.lit(release_no))
        )

    return score


def start_json_ingest(
    lines: DataFrame, landing: LandingZone, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Load each batch of JSON lines as a delivery into the six typed tables and the quarantine."""
    return start_foreach_batch(
        lines,
        landing.folder,
        lambda batch_df, label: landing.load(batch_df, JSON_FEEDS, label),
        trigger,
    )


def start_scoring(
    pairs: DataFrame,
    scorer: Scorer,
    predictions: StoredTable,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append the predictions for each batch of pairs to a table."""
    return start_foreach_batch(
        pairs,
        predictions.path,
        lambda batch_df, label: predictions.add(scorer(batch_df), label),
        trigger,
    )


def start_error_monitor(
    pairs: DataFrame,
    scorer: Scorer,
    report: StoredTable,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Merge the errors from each batch of labelled pairs into a stored five-bin report."""

    def update_report(batch_df: DataFrame, label: str) -> None:
        totals = error_totals(absolute_errors(scorer(filter_labelled(batch_df))))
        if report.exists():
            totals = totals.union(report.read().select(totals.columns))
        report.replace(error_report(totals), label)

    return start_foreach_batch(pairs, report.path, update_report, trigger)
