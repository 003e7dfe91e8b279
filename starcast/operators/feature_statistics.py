"""Feature ranges, drift, correlations and quantiles over ratings or pairs.

Each feature depends only on the user or only on the business, so rows are first aggregated by id
and each id's values are weighted by its row count. This avoids building the full ratings-by-features
matrix and reduces a hot key to a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.features import (
    BUSINESS_FEATURES,
    FEATURES,
    USER_FEATURES,
    FeatureTables,
)
from starcast.operators.keyed import with_running_total
from starcast.operators.ratings import filter_labelled
from starcast.session import create_small_df

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _unpivot_weighted_features(
    df: DataFrame, tables: FeatureTables, *agg_exprs: str
) -> DataFrame:
    """Return one row per id and ``feature``, with its ``value``, row count ``n`` and ``agg_exprs``."""
    aggregates = [F.expr(sql) for sql in ("count(*) AS n", *agg_exprs)]
    unpivoted_dfs = []
    for key, attach_features, feature_names in (
        ("user_id", tables.attach_users, USER_FEATURES),
        ("business_id", tables.attach_businesses, BUSINESS_FEATURES),
    ):
        per_id = df.groupBy(key).agg(*aggregates)
        unpivoted_dfs.append(
            attach_features(per_id).unpivot(
                per_id.columns[1:], list(feature_names), "feature", "value"
            )
        )
    return unpivoted_dfs[0].union(unpivoted_dfs[1])


def fill_missing_features(stats: DataFrame, on: str = "feature") -> DataFrame:
    """Add a row of null statistics for each feature missing from ``stats``.

    ``stats`` must have at most one row per feature, keyed by ``feature`` or ``feature_index``.
    """
    all_features = create_small_df(
        stats.sparkSession, enumerate(FEATURES), "feature_index int, feature string"
    )
    return all_features.join(F.broadcast(stats), on, "left")


def compute_feature_ranges(ratings: DataFrame, tables: FeatureTables) -> DataFrame:
    """Return each feature's minimum, maximum, and null and non-null counts over the training rows."""
    ranges = (
        _unpivot_weighted_features(filter_labelled(ratings), tables)
        .groupBy("feature")
        .agg(
            F.expr("sum(n) FILTER (WHERE value IS NOT NULL) AS n_values"),
            F.expr("sum(n) FILTER (WHERE value IS NULL) AS n_nulls"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    return fill_missing_features(ranges).fillna(0, ["n_values", "n_nulls"])


def compute_feature_drift(
    ratings: DataFrame, pairs: DataFrame, tables: FeatureTables
) -> DataFrame:
    """Compare training and scoring null rates and means, and count pairs outside the training range."""

    def build_summary_aggs(prefix: str) -> list:
        return [
            F.expr(f"sum(if(value IS NULL, n, 0)) / sum(n) AS {prefix}_null_share"),
            F.expr(
                f"sum(n * double(value)) / sum(if(value IS NULL, NULL, n)) AS {prefix}_mean"
            ),
        ]

    train_stats = (
        _unpivot_weighted_features(filter_labelled(ratings), tables)
        .groupBy("feature")
        .agg(
            *build_summary_aggs("train"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    train_stats = _materialize_feature_stats(train_stats)
    score_stats = (
        _unpivot_weighted_features(pairs, tables)
        .join(F.broadcast(train_stats), "feature", "left")
        .groupBy("feature")
        .agg(
            *build_summary_aggs("score"),
            F.expr("sum(n) FILTER (WHERE value < low) AS n_below"),
            F.expr("sum(n) FILTER (WHERE value > high) AS n_above"),
        )
    )
    report = fill_missing_features(score_stats).join(
        F.broadcast(train_stats), "feature", "left"
    )
    return report.selectExpr(
        "feature",
        "train_null_share",
        "score_null_share",
        "train_mean",
        "score_mean",
        "coalesce(n_below, 0) AS n_below",
        "coalesce(n_above, 0) AS n_above",
    )


def compute_label_correlations(ratings: DataFrame, tables: FeatureTables) -> DataFrame:
    """Return each feature's Pearson correlation with ``stars``, ignoring null feature values.

    Means are computed in a first pass for numerical stability: raw sums of squares lose precision
    for features such as latitude, whose magnitude is large relative to their spread.
    """
    feature_values = _unpivot_weighted_features(
        filter_labelled(ratings).withColumn("stars", F.expr("double(float(stars))")),
        tables,
        "avg(stars) AS stars",
        "var_pop(stars) AS stars_variance",
        "min(stars) AS fewest",
        "max(stars) AS most",
    ).filter("value IS NOT NULL")
    means = feature_values.groupBy("feature").agg(
        F.expr("sum(n * double(value)) / sum(n) AS mean_value"),
        F.expr("sum(n * stars) / sum(n) AS mean_stars"),
        F.expr("min(value) < max(value) AND min(fewest) < max(most) AS varies"),
    )
    denominator = "sqrt(sum(n * dx * dx) * sum(n * (dy * dy + stars_variance)))"
    correlations = (
        feature_values.join(F.broadcast(_materialize_feature_stats(means)), "feature")
        .selectExpr("*", "double(value) - mean_value AS dx", "stars - mean_stars AS dy")
        .groupBy("feature")
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr(
                f"try_divide(sum(n * dx * dy) FILTER (WHERE varies), {denominator}) AS correlation"
            ),
        )
    )
    return (
        fill_missing_features(correlations)
        .drop("feature_index")
        .fillna(0, ["n_values"])
    )


def compute_feature_quantiles(
    ratings: DataFrame,
    tables: FeatureTables,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Return the nearest-rank percentile for each feature and ``pct``, ignoring nulls.

    Most features have low cardinality, so counting rows per distinct value is exact and cheaper
    than quantile sketches, which would process every row and be merged in a single task.
    """
    value_counts = (
        _unpivot_weighted_features(filter_labelled(ratings), tables)
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(F.expr("sum(n) AS n"))
    )
    cumulative_counts = with_running_total(
        value_counts, ["feature", "value"], F.col("n"), "reached"
    )
    feature_offsets = cumulative_counts.groupBy("feature").agg(
        F.expr("min(reached - n) AS start"), F.expr("sum(n) AS n_values")
    )
    quantile_exprs = ", ".join(
        f"min(value) FILTER (WHERE 100 * (reached - start) >= {percentile} * n_values)"
        for percentile in percentiles
    )
    quantiles = (
        cumulative_counts.join(F.broadcast(feature_offsets), "feature")
        .groupBy("feature", "n_values")
        .agg(F.expr(f"array({quantile_exprs}) AS found"))
    )
    explode_expr = (
        f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, pct)"
    )
    return (
        fill_missing_features(quantiles)
        .fillna(0, ["n_values"])
        .selectExpr("*", explode_expr)
        .selectExpr("feature", "pct", "n_values", "found[place] AS quantile_value")
    )


def _materialize_feature_stats(stats: DataFrame) -> DataFrame:
    """Collect a one-row-per-feature table and rebuild it, so later passes do not recompute it."""
    return create_small_df(stats.sparkSession, stats.collect(), stats.schema.toDDL())
