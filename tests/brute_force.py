"""Brute-force reference implementations that run on dense in-memory tables."""

from __future__ import annotations

import numpy as np
import pandas as pd


def compute_neighbour_lists(
    ratings: list[tuple], pairs: list[tuple], k: int
) -> list[tuple]:
    """Return ``(user, business, rank, neighbour, weight, stars)`` using all-pairs similarity."""
    ratings_pdf = pd.DataFrame(ratings, columns=["user", "business", "stars"]).dropna()
    means = ratings_pdf.groupby("user").stars.mean()
    matrix = ratings_pdf.pivot_table(
        "stars", index="business", columns="user", aggfunc="last"
    )
    rated_mask = matrix.notna().astype(int)
    fallback_weights = (
        5 - np.abs(np.subtract.outer(means.to_numpy(), means.to_numpy()))
    ) / 5
    weights = (
        matrix.corr()
        .fillna(0.0)
        .where(rated_mask.T @ rated_mask >= 2, fallback_weights)
    )
    rows = []
    for user, business in {pair[:2] for pair in pairs}:
        if user in matrix.columns and business in matrix.index:
            stars = matrix.loc[business].dropna()
            ranked = (
                weights[user][stars.index]
                .round(9)
                .sort_values(ascending=False, kind="stable")
            )
            rows += [
                (
                    user,
                    business,
                    rank,
                    neighbour,
                    float(weights[user][neighbour]),
                    float(stars[neighbour]),
                )
                for rank, neighbour in enumerate(ranked.index[:k], 1)
            ]
    return rows


def compute_top_k_similar(ratings: list[tuple], k: int) -> list[tuple]:
    """Return ``(user, rank, neighbour, n_common, weight)`` using the full correlation matrix."""
    ratings_pdf = pd.DataFrame(ratings, columns=["user", "business", "stars"]).dropna()
    matrix = ratings_pdf.pivot_table(
        "stars", index="business", columns="user", aggfunc="last"
    )
    rated_mask = matrix.notna().to_numpy(float)
    users = list(matrix.columns)
    correlations = matrix.corr().fillna(0).to_numpy()
    rows = []
    for user, weights, n_common in zip(users, correlations, rated_mask.T @ rated_mask):
        order = np.lexsort((-n_common, -weights.round(9)))[: k + 1]
        top_indices = [
            idx for idx in order if users[idx] != user and weights[idx].round(9) > 0
        ]
        rows += [
            (user, rank, users[idx], int(n_common[idx]), float(weights[idx]))
            for rank, idx in enumerate(top_indices[:k], 1)
        ]
    return rows


def components(edges: list[tuple[str, str]]) -> list[tuple]:
    """Find connected components by merging node sets one edge at a time.

    Returns ``(kind, id, min user id, user count, business count)`` for each node.
    """
    node_sets: list[set] = []
    for user, business in edges:
        endpoints = {("user", user), ("business", business)}
        overlapping = [nodes for nodes in node_sets if nodes & endpoints]
        node_sets = [nodes for nodes in node_sets if not nodes & endpoints] + [
            endpoints.union(*overlapping)
        ]
    rows = []
    for nodes in node_sets:
        users = [node_id for kind, node_id in nodes if kind == "user"]
        rows += [
            (*node, min(users), len(users), len(nodes) - len(users)) for node in nodes
        ]
    return rows


def compute_ridge_predictions(
    ratings: pd.DataFrame, pairs: pd.DataFrame, penalty: float
) -> np.ndarray:
    """Predict the global mean plus user and business biases from the full normal equations."""
    ratings = ratings.dropna(subset="stars")
    train_design = pd.get_dummies(ratings[["user_id", "business_id"]], dtype=float)
    scoring_design = pd.get_dummies(pairs[["user_id", "business_id"]], dtype=float)
    x = train_design.to_numpy()
    mean = ratings.stars.mean()
    biases = np.linalg.solve(
        x.T @ x + penalty * np.eye(x.shape[1]), x.T @ (ratings.stars - mean)
    )
    return (
        mean
        + scoring_design.reindex(
            columns=train_design.columns, fill_value=0.0
        ).to_numpy()
        @ biases
    )


def tree_leaves(
    vectors: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index in a symmetric tree. NaN values take the false branch."""
    return (vectors[:, features] > thresholds) @ 2 ** np.arange(len(features))[::-1]
