"""Cross-validation of neighbourhood-based collaborative filtering, with all folds in one search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.filtering import DEFAULT_NEIGHBOURS, predict
from starcast.operators.rating_index import BY_USER, Axis, index_ratings
from starcast.operators.ratings import current_ratings
from starcast.schema import PAIR_KEY
from starcast.storage import materialize


def cross_validate(
    ratings: DataFrame,
    axis: Axis = BY_USER,
    n_folds: int = 5,
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Return the number of current ratings, the number of cold starts and the RMSE for each fold.

    A rating's fold is its ``seq`` modulo ``n_folds``. Prefixing the ids with the fold makes the
    training sets disjoint blocks of one matrix, so all folds are evaluated in a single run.
    """
    ratings_with_fold = materialize(
        current_ratings(ratings).selectExpr(
            "last_seq AS seq",
            *PAIR_KEY,
            "stars",
            f"int(pmod(last_seq, {n_folds})) AS own_fold",
        )
    )

    def prefix_ids_with_fold(fold_expr: str) -> DataFrame:
        id_exprs = (f"concat(fold, ':', {name}) AS {name}" for name in PAIR_KEY)
        return ratings_with_fold.selectExpr("*", f"{fold_expr} AS fold").selectExpr(
            "fold", "seq", *id_exprs, "stars"
        )

    train_folds_expr = f"explode(array_remove(sequence(0, {n_folds - 1}), own_fold))"
    index = index_ratings(prefix_ids_with_fold(train_folds_expr), axis)
    fold_metrics = (
        index.encode(predict(prefix_ids_with_fold("own_fold"), index, k))
        .groupBy("fold")
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("count_if(entity IS NULL OR pivot IS NULL) AS n_cold"),
            F.expr("sqrt(avg(pow(stars - prediction, 2))) AS rmse"),
        )
    )
    all_folds = ratings.sparkSession.range(n_folds).selectExpr("int(id) AS fold")
    return all_folds.join(F.broadcast(fold_metrics), "fold", "left").fillna(
        0, ["n_ratings", "n_cold"]
    )
