"""Weak supervision: estimate each rule's accuracy from its agreement with the other rules."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.sources.folders import materialize

# Prior accuracy and pseudo-count for every rule. The prior breaks the symmetry between the two
# classes, and keeps the accuracy of a rule that rarely votes away from 0 and 1.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.8, 10
_TOLERANCE = 1e-9

# Maps rule index to (expected correct votes, total votes), for rules that vote at least once.
_RuleStats = dict[int, tuple[float, int]]


@dataclass(frozen=True)
class LabelModel:
    """A model of rules that vote 1, -1 or 0 (abstain), independently given the true class.

    Attributes:
        accuracies: For each rule, the probability that its vote is correct.
        prior: The prior probability of class 1.
    """

    accuracies: tuple[float, ...]
    prior: float = 0.5

    @property
    def weights(self) -> list[float]:
        """Each rule's contribution to the log odds of the class it votes for."""
        return [_log_odds(accuracy) for accuracy in self.accuracies]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability of class 1, given an array with one vote per rule."""
        evidence = F.zip_with(
            votes, F.lit(self.weights), lambda vote, weight: vote * weight
        )
        log_odds = F.aggregate(
            evidence, F.lit(_log_odds(self.prior)), lambda acc, x: acc + x
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    df: DataFrame,
    votes: Sequence[Column],
    prior: float = 0.5,
    max_local_patterns: int = 20_000,
) -> LabelModel:
    """Estimate the rules' accuracies by expectation-maximisation over all rows, without labels.

    Vote pattern counts are a sufficient statistic, so Spark scans the rows once to count the
    patterns, and EM iterates on those counts until convergence. Any number of rules is supported.
    A rule that never votes keeps the prior accuracy.

    Args:
        max_local_patterns: Maximum number of patterns to collect to the driver, which saves a job
            per iteration. Above this limit Spark aggregates them. The model is the same either way.
    """
    if not votes:
        raise ValueError("The label model needs at least one rule")
    patterns = df.groupBy(F.array(*votes).alias("votes")).count()
    collected = patterns.take(max_local_patterns + 1)
    if len(collected) <= max_local_patterns:
        e_step = partial(_e_step_local, sorted(map(tuple, collected)))
    else:
        e_step = partial(_e_step_distributed, materialize(patterns))
    model = LabelModel((_ASSUMED_ACCURACY,) * len(votes), prior)
    while True:
        previous = model
        model = LabelModel(_m_step(e_step(model), len(votes)), prior)
        if math.dist(previous.accuracies, model.accuracies) < _TOLERANCE:
            return model


def _e_step_local(
    patterns: list[tuple[list[int], int]], model: LabelModel
) -> _RuleStats:
    weights, stats = model.weights, {}
    for votes, count in patterns:
        log_odds = _log_odds(model.prior) + sum(
            v * weight for v, weight in zip(votes, weights)
        )
        # The expected label is in [-1, 1], so unlike the odds it cannot overflow.
        expected_label = math.tanh(log_odds / 2)
        for rule, vote in enumerate(votes):
            if vote:
                correct, total = stats.get(rule, (0, 0))
                stats[rule] = (
                    correct + count * (1 + vote * expected_label) / 2,
                    total + count,
                )
    return stats


def _e_step_distributed(patterns: DataFrame, model: LabelModel) -> _RuleStats:
    p_correct = F.when(F.col("vote") > 0, F.col("posterior")).otherwise(
        1 - F.col("posterior")
    )
    per_rule = (
        patterns.withColumn("posterior", model.probability(F.col("votes")))
        .select("count", "posterior", F.posexplode("votes").alias("rule", "vote"))
        .filter("vote != 0")
        .groupBy("rule")
        .agg(F.sum(F.col("count") * p_correct), F.sum("count"))
    )
    return {rule: (correct, total) for rule, correct, total in per_rule.collect()}


def _m_step(stats: _RuleStats, n_rules: int) -> tuple[float, ...]:
    def smoothed_accuracy(correct: float, total: int) -> float:
        return (correct + _ASSUMED_ACCURACY * _ASSUMED_VOTES) / (total + _ASSUMED_VOTES)

    # Clamp at 0.5, so a rule that is no better than chance gets zero weight and is never inverted.
    return tuple(
        max(0.5, smoothed_accuracy(*stats.get(rule, (0, 0)))) for rule in range(n_rules)
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
