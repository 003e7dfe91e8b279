"""Estimate the accuracy of labelling rules that vote or abstain, without ground-truth labels.

Each rule has separate accuracies on good and bad documents, and rule errors are assumed independent
(Dawid and Skene, 1979). Abstentions carry no information. Expectation-maximisation needs only the
document count for each vote pattern, so its cost is independent of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, and their weight as a pseudo-count of documents. A rule rarely rejects a good document,
# but detects only the kind of bad document it targets.
PRIOR_GOOD_FRACTION = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.995
PRIOR_ACCURACY_ON_BAD = 0.35
PRIOR_PSEUDO_COUNT = 20

MAX_ITERATIONS = 500
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote, clamped so no vote opposes its own label."""
        return [
            {
                GOOD: max(0.0, math.log(good_accuracy / (1 - bad_accuracy))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - good_accuracy) / bad_accuracy)),
            }
            for good_accuracy, bad_accuracy in zip(self.on_good, self.on_bad)
        ]

    @property
    def prior_odds(self) -> float:
        """The log-odds that a document is good when all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_odds)
        for rule_idx, weights in enumerate(self.evidence()):
            vote = votes[rule_idx]
            log_odds += (
                F.when(vote == GOOD, weights[GOOD])
                .when(vote == BAD, weights[BAD])
                .otherwise(0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    pattern_counts: Mapping[Sequence[int], int], n_rules: int
) -> LabelModel:
    """Fit the model to the document count of each vote pattern."""
    sorted_counts = sorted(pattern_counts.items())
    model = LabelModel(
        PRIOR_GOOD_FRACTION,
        (PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )
    for _ in range(MAX_ITERATIONS):
        prev_model, model = model, _run_em_step(model, sorted_counts)
        old_params, new_params = (
            (m.good_share, *m.on_good, *m.on_bad) for m in (prev_model, model)
        )
        if math.dist(old_params, new_params) < TOLERANCE:
            break
    return model


def _run_em_step(
    model: LabelModel, pattern_counts: list[tuple[Sequence[int], int]]
) -> LabelModel:
    """Split each pattern's count by its posterior (E-step), then re-estimate the model (M-step)."""
    rule_weights = model.evidence()
    good_counts = []
    bad_counts = []
    for votes, n in pattern_counts:
        log_odds = model.prior_odds + sum(
            weights[vote] for weights, vote in zip(rule_weights, votes)
        )
        good_counts.append((votes, n / (1 + math.exp(-log_odds))))
        bad_counts.append((votes, n / (1 + math.exp(log_odds))))

    def smooth_ratio(count: float, total: float, prior: float) -> float:
        return (count + PRIOR_PSEUDO_COUNT * prior) / (total + PRIOR_PSEUDO_COUNT)

    def estimate_accuracies(
        class_counts: list, label: int, prior: float
    ) -> tuple[float, ...]:
        return tuple(
            smooth_ratio(
                sum(n for votes, n in class_counts if votes[rule_idx] == label),
                sum(n for votes, n in class_counts if votes[rule_idx] != ABSTAIN),
                prior,
            )
            for rule_idx in range(len(rule_weights))
        )

    return LabelModel(
        smooth_ratio(
            sum(n for _, n in good_counts),
            sum(n for _, n in pattern_counts),
            PRIOR_GOOD_FRACTION,
        ),
        estimate_accuracies(good_counts, GOOD, PRIOR_ACCURACY_ON_GOOD),
        estimate_accuracies(bad_counts, BAD, PRIOR_ACCURACY_ON_BAD),
    )
