"""Training, scoring and persistence of the rating model: boosted trees on 32 scaled features."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.weights import DEFAULT_RATING
from starcast.models.boosting import ProgressCallback, train_forest
from starcast.models.forest import Blocks, Forest, pack_blocks
from starcast.models.trees import BoostingSettings
from starcast.operators.feature_statistics import compute_feature_ranges
from starcast.operators.features import (
    BUSINESS_FEATURES,
    FEATURES,
    USER_FEATURES,
    FeatureTables,
)
from starcast.operators.ratings import filter_labelled
from starcast.operators.scaling import Scaler
from starcast.schema import PAIR_KEY
from starcast.session import SharedResultCache
from starcast.sources.stored_table import StoredTable

DEFAULT_SETTINGS = BoostingSettings()
# Indices of the features that are constant across all ratings of one user, or of one business.
FEATURE_INDICES_BY_SIDE = [
    [FEATURES.index(name) for name in side]
    for side in (USER_FEATURES, BUSINESS_FEATURES)
]


def with_vectors(
    df: DataFrame, scaler: Scaler, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble the feature columns into a scaled ``vector``, with nulls for missing columns."""
    feature_exprs = (
        f"float({name if name in df.columns else 'NULL'})" for name in features
    )
    other_columns = (name for name in df.columns if name not in features)
    return scaler.transform(df).selectExpr(
        *other_columns, f"array({', '.join(feature_exprs)}) AS vector"
    )


def build_labelled_blocks(
    df: DataFrame, tables: FeatureTables, scaler: Scaler
) -> Blocks:
    """Pack the ratings or labelled pairs in ``df`` into blocks of scaled features."""
    labelled = filter_labelled(df).selectExpr("seq", *PAIR_KEY, "stars AS label")
    summary = labelled.selectExpr(
        "count(*)", f"coalesce(avg(label), {DEFAULT_RATING})"
    ).first()
    return pack_blocks(with_vectors(tables.attach(labelled), scaler), *summary)


@dataclass(frozen=True)
class RatingModel:
    """A trained forest with its fitted scaler and the reference date for age features."""

    forest: Forest
    scaler: Scaler
    as_of: date
    settings: BoostingSettings

    def score(
        self, pairs: DataFrame, tables: FeatureTables, column: str = "prediction"
    ) -> DataFrame:
        """Add the unclipped predicted rating to every row of ``pairs``."""
        if tables.as_of != self.as_of:
            raise ValueError(
                f"The model counts ages to {self.as_of}, not to {tables.as_of}"
            )
        vectors = with_vectors(tables.attach(pairs), self.scaler)
        return vectors.withColumn(column, self.forest.predict(F.col("vector"))).drop(
            "vector"
        )

    def first_rounds(self, n_rounds: int) -> RatingModel:
        """Return a copy of the model truncated to its first ``n_rounds`` trees."""
        forest = self.forest.first_trees(n_rounds)
        settings = replace(self.settings, rounds=len(forest.leaves))
        return replace(self, forest=forest, settings=settings)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` atomically; readers always see the last complete version."""
        metadata = {
            "features": FEATURES,
            "ranges": dict(self.scaler.ranges),
            "as_of": self.as_of.isoformat(),
            "base": self.forest.base,
            "settings": asdict(self.settings),
        }
        metadata_col = F.when(F.col("tree") == 0, json.dumps(metadata))
        model_df = self.forest.to_table(spark).withColumn("description", metadata_col)
        StoredTable(spark, path).replace(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load the model most recently saved at ``path``."""
        model_df = StoredTable(spark, path).read()
        metadata = json.loads(
            model_df.filter("tree = 0").select("description").collect()[0][0]
        )
        if tuple(metadata["features"]) != FEATURES:
            raise ValueError(f"The model at {path} was trained on other features")
        return cls(
            Forest.from_table(metadata["base"], model_df.drop("description")),
            Scaler(
                {name: tuple(bounds) for name, bounds in metadata["ranges"].items()}
            ),
            date.fromisoformat(metadata["as_of"]),
            BoostingSettings(**metadata["settings"]),
        )


@dataclass(frozen=True)
class TrainingSet:
    """All ratings with their scaled features, prepared once and reusable across models."""

    blocks: Blocks
    scaler: Scaler
    tables: FeatureTables

    @classmethod
    def prepare(cls, ratings: DataFrame, tables: FeatureTables) -> TrainingSet:
        """Fit the scaler on the ratings, including duplicates, and pack them into blocks."""
        scaler = Scaler.from_table(compute_feature_ranges(ratings, tables))
        return cls(build_labelled_blocks(ratings, tables, scaler), scaler, tables)

    def fit(
        self,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        excluded_features: tuple[str, ...] = (),
        journal: str | None = None,
        on_progress: ProgressCallback | None = None,
        shared: SharedResultCache | None = None,
        unrestricted: RatingModel | None = None,
    ) -> RatingModel:
        """Train a model on all features except ``excluded_features``.

        A ``journal`` folder lets an interrupted run resume. ``on_progress`` is called for each
        pass. Fits of this training set that use the same ``shared`` cache bin the rows only once.
        ``unrestricted`` is a model trained on this set with all features; its passes are reused
        wherever the result would be identical.
        """
        if unrestricted and unrestricted.settings != settings:
            raise ValueError("The unrestricted model was trained with other settings")
        feature_indices = [
            idx for idx, name in enumerate(FEATURES) if name not in excluded_features
        ]
        forest = train_forest(
            self.blocks,
            settings,
            feature_indices,
            journal=journal,
            watch=on_progress,
            groups=FEATURE_INDICES_BY_SIDE,
            shared=shared,
            unrestricted=unrestricted and unrestricted.forest,
        )
        return RatingModel(forest, self.scaler, self.tables.as_of, settings)


def train_model(
    ratings: DataFrame,
    tables: FeatureTables,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    journal: str | None = None,
) -> RatingModel:
    """Train the rating model on all ratings."""
    return TrainingSet.prepare(ratings, tables).fit(settings, journal=journal)
