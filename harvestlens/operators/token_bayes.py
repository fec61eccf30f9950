"""Multinomial Naive Bayes for vocabularies too large to fit in a feature vector.

Features are in long format: an example's ``keys``, a ``token`` and its ``weight``. Labels consist
of ``keys`` and a 1-based ``class``; labelled features carry the example's class on every row. The
model is also a DataFrame, with one row per token, so neither an example nor the vocabulary has to
fit in a single task.
"""

import warnings
from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from harvestlens.functions.scores import array_sum, argmax_position
from harvestlens.functions.statistics import sum_if
from harvestlens.operators.skew import Lookup, lookup_join
from harvestlens.session import get_max_broadcast_bytes
from harvestlens.sources.folders import materialize

# Sum fixed-point integers so that results do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000

# Memory overhead per model row, excluding the token and its log probabilities.
_MODEL_ROW_BYTES = 64


def _to_fixed_point(value: Column) -> Column:
    return F.rint(value * _FIXED_POINT_SCALE).cast("bigint")


def _compute_token_masses(labelled_features: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum weights by token and class as ``mass``. The null token holds the example counts."""
    tokens = labelled_features.select("token", "class", "weight")
    examples = labels.select("class", F.lit(1.0).alias("weight"))
    return (
        tokens.unionByName(examples, allowMissingColumns=True)
        .groupBy("token", "class")
        .agg(F.sum(_to_fixed_point(F.col("weight"))).alias("mass"))
    )


def _update_token_masses(
    masses: DataFrame,
    features: DataFrame,
    label_changes: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Add relabelled examples' masses to ``class`` and subtract them from ``former``, if set."""
    mass = _to_fixed_point(F.col("weight"))
    mass_deltas = F.stack(F.lit(2), "class", mass, "former", -mass).alias(
        "class", "mass"
    )
    return (
        lookup_join(features, label_changes, keys)
        .unionByName(
            label_changes.withColumn("weight", F.lit(1.0)), allowMissingColumns=True
        )
        .select("token", mass_deltas)
        .filter(F.col("class").isNotNull())
        .unionByName(masses)
        .groupBy("token", "class")
        .agg(F.sum("mass").alias("mass"))
    )


def _estimate(masses: DataFrame, classes: int, smoothing: float) -> DataFrame:
    is_prior = F.col("token").isNull()
    class_masses = [
        sum_if(F.col("class") == c + 1, F.col("mass")) / _FIXED_POINT_SCALE
        for c in range(classes)
    ]
    vocab_size = F.count_distinct("token")
    totals = masses.filter(~is_prior).agg(
        F.array(*(m + smoothing * vocab_size for m in class_masses))
    )
    smoothed = (
        masses.groupBy("token")
        .agg(F.array(*(mass + smoothing for mass in class_masses)).alias("masses"))
        .withColumn("totals", totals.scalar())
    )
    prior_total = array_sum(F.col("masses"))
    log_probs = F.zip_with(
        "masses",
        "totals",
        lambda mass, total: F.log(
            mass / F.when(is_prior, prior_total).otherwise(total)
        ),
    )
    return smoothed.select("token", log_probs.alias("log_chances"))


def fit(
    labelled_features: DataFrame, keys: Sequence[str], classes: int, smoothing: float
) -> DataFrame:
    """Fit a model with one row per ``token`` and per-class log probabilities in ``log_chances``.

    An additional row with a null token holds the class log priors.
    """
    labels = labelled_features.select(*keys, "class").distinct()
    return _estimate(
        materialize(_compute_token_masses(labelled_features, labels)),
        classes,
        smoothing,
    )


def predict(
    features: DataFrame, model: DataFrame, keys: Sequence[str], classes: int
) -> DataFrame:
    """Return each example's most likely class as ``prediction``, with its ``probability``.

    Out-of-vocabulary tokens are ignored. The model is read more than once.
    """
    return _predict_from_log_probs(
        lookup_join(features, model, ["token"], "left"), model, keys, classes
    )


def _predict_from_log_probs(
    joined_features: DataFrame, model: DataFrame, keys: Sequence[str], classes: int
) -> DataFrame:
    """Predict from features that are already joined to their tokens' ``log_chances``."""
    priors = model.filter(F.col("token").isNull()).first()
    score_exprs = {}
    for class_index, log_prior in enumerate(
        priors["log_chances"] if priors else [0.0] * classes
    ):
        term = F.col("weight") * F.coalesce(
            F.col("log_chances")[class_index], F.lit(0.0)
        )
        score_exprs[f"_score{class_index}"] = (
            log_prior + F.sum(_to_fixed_point(term)) / _FIXED_POINT_SCALE
        )
    scored = joined_features.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in score_exprs.items())
    )
    scores = [F.col(name) for name in score_exprs]
    normalizer = reduce(add, (F.exp(score - F.greatest(*scores)) for score in scores))
    return scored.select(
        *keys,
        argmax_position(scores).alias("prediction"),
        (1 / normalizer).alias("probability"),
    )


def _make_log_prob_joiner(
    features: DataFrame, classes: int
) -> Callable[[Lookup], DataFrame]:
    """Return a reusable function that joins ``features`` to a given model's ``log_chances``.

    If the model is too large to broadcast, its most frequent tokens are broadcast up to the size
    limit. Only feature rows with the remaining tokens go through a shuffle join.
    """

    @cache
    def split_by_frequency() -> tuple[DataFrame, DataFrame]:
        token_counts = materialize(features.groupBy("token").count())
        max_token_bytes = (
            token_counts.agg(F.max(F.octet_length("token"))).first()[0] or 0
        )
        max_tokens = get_max_broadcast_bytes(token_counts.sparkSession) // (
            max_token_bytes + 8 * classes + _MODEL_ROW_BYTES
        )
        frequent_tokens = materialize(
            token_counts.orderBy(F.desc("count"), "token")
            .limit(max_tokens)
            .select("token")
        )
        rare_features = materialize(
            features.join(F.broadcast(frequent_tokens), "token", "left_anti")
        )
        return F.broadcast(frequent_tokens), rare_features

    def join_log_probs(model: Lookup) -> DataFrame:
        if model.is_small:
            return model.join(features, ["token"], "left")
        frequent_tokens, rare_features = split_by_frequency()
        frequent_lookup = Lookup(
            model.rows.join(frequent_tokens, "token", "left_semi"), is_small=True
        )
        rare_lookup = Lookup(
            model.rows.join(frequent_tokens, "token", "left_anti"), is_small=False
        )
        broadcast_joined = frequent_lookup.join(
            features.join(frequent_tokens, "token", "left_semi"), ["token"], "left"
        )
        return broadcast_joined.unionByName(
            rare_lookup.join(rare_features, ["token"], "left")
        )

    return join_log_probs


def self_train(
    labelled_features: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    classes: int,
    smoothing: float,
    tolerance: float,
) -> DataFrame:
    """Predict ``class`` and ``probability`` for examples with a null label by self-training.

    The initial model is fitted on the labelled examples. It is then refitted with its predictions
    as pseudo-labels until the fraction that change is at most ``tolerance``. Each refit increases
    the likelihood, so training converges; if rounding causes a cycle, it stops with a warning.
    Labelled examples are aggregated once. Each refit updates the masses only for examples that
    changed class, which is exact because the masses are integers.
    """
    is_labelled = F.col("class").isNotNull()
    label_changed = ~F.col("class").eqNullSafe(F.col("former"))
    masses = materialize(
        _compute_token_masses(
            labelled_features.filter(is_labelled), labels.filter(is_labelled)
        )
    )
    # Partition by example key so that each refit shuffles only one row per example.
    unlabelled = labelled_features.filter(~is_labelled).drop("class")
    unlabelled = materialize(unlabelled.hint("rebalance", *keys))
    join_log_probs = _make_log_prob_joiner(unlabelled, classes)

    predictions = labels.filter(~is_labelled)
    checksums = set()
    while True:
        model = Lookup.materialized(_estimate(masses, classes, smoothing))
        previous_labels = predictions.select(*keys, F.col("class").alias("former"))
        metrics = Observation()
        predictions = materialize(
            _predict_from_log_probs(join_log_probs(model), model.rows, keys, classes)
            .withColumnRenamed("prediction", "class")
            .join(previous_labels.hint("merge"), list(keys), "left")
            .observe(
                metrics,
                F.count("*").alias("examples"),
                F.count_if(label_changed).alias("moved"),
                F.bit_xor(F.xxhash64(*keys, "class")).alias("checksum"),
            )
        )
        if checksums and metrics.get["moved"] <= tolerance * metrics.get["examples"]:
            break
        if metrics.get["checksum"] in checksums:
            warnings.warn("The estimates circle and do not settle", RuntimeWarning, 2)
            break
        checksums.add(metrics.get["checksum"])
        label_changes = predictions.filter(label_changed).drop("probability")
        masses = materialize(
            _update_token_masses(masses, unlabelled, label_changes, keys)
        )
    return predictions.drop("former")
