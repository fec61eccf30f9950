"""L2-regularized multinomial logistic regression, fitted per group in parallel.

Class labels are 1-based. A model's ``weights`` are flattened by class: those of class 1 in input
order, then those of class 2, and so on.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from harvestlens.functions.scores import argmax_position

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-12


def fit(
    examples: DataFrame, by: Sequence[str], classes: int, penalty: float
) -> DataFrame:
    """Fit per-group ``weights`` that minimize mean log loss plus ``penalty * sum(weights ** 2)``.

    Each example has a ``class``, an array of ``inputs`` and a frequency weight, ``rows``. Each
    group is solved in a single task by Newton's method with step halving, so its examples must be
    pre-aggregated to a bounded size. A group that does not converge fails the job.
    """
    keys = list(by)

    # Nested so it is serialized with the job and executors need not import this package.
    def solve(group: pa.Table) -> pa.Table:
        inputs = np.stack(group["inputs"].to_numpy(zero_copy_only=False))
        labels = group["class"].to_numpy() - 1
        counts = group["rows"].to_numpy()
        order = np.lexsort((labels, *inputs.T))
        inputs, one_hot = inputs[order], np.eye(classes)[labels[order]]
        sample_weight = counts[order] / counts.sum()

        def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ weights.reshape(classes, -1).T
            log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            loss = -sample_weight @ (one_hot * log_probs).sum(axis=1)
            return loss + penalty * weights @ weights, np.exp(log_probs)

        n_features = inputs.shape[1]
        weights = np.zeros(classes * n_features)
        same_class_mask = np.kron(np.eye(classes), np.ones((n_features, n_features)))
        objective, probs = evaluate(weights)
        for _ in range(_MAX_NEWTON_STEPS):
            gradient = (
                ((probs - one_hot).T * sample_weight) @ inputs
            ).ravel() + 2 * penalty * weights
            outer_products = (probs[:, :, None] * inputs[:, None, :]).reshape(
                len(inputs), -1
            )
            weighted = outer_products.T * sample_weight
            hessian = (
                same_class_mask * np.tile(weighted @ inputs, classes)
                - weighted @ outer_products
            )
            step = np.linalg.solve(
                hessian + 2 * penalty * np.eye(len(weights)), gradient
            )
            while (
                gradient @ step > _TOLERANCE
                and evaluate(weights - step)[0] >= objective
            ):
                step /= 2
            if gradient @ step <= _TOLERANCE:
                break
            weights = weights - step
            objective, probs = evaluate(weights)
        else:
            raise ArithmeticError(
                f"No optimum for {group.select(keys).slice(0, 1).to_pylist()}"
            )
        return (
            group.select(keys).slice(0, 1).append_column("weights", pa.array([weights]))
        )

    training_data = examples.select(*keys, "class", "inputs", "rows")
    fields = [
        *training_data.select(*keys).schema,
        StructField("weights", ArrayType(DoubleType())),
    ]
    return training_data.groupBy(*keys).applyInArrow(solve, StructType(fields))


def score(df: DataFrame, inputs: Sequence[Column], classes: int) -> DataFrame:
    """Add ``prediction`` and the ``log_loss`` of the true ``class``, using the row's ``weights``."""
    weights = F.col("weights")
    logit_exprs = {
        f"_score{label}": reduce(
            add, (weights[label * len(inputs) + i] * x for i, x in enumerate(inputs))
        )
        for label in range(classes)
    }
    logits = [F.col(name) for name in logit_exprs]
    max_logit = F.greatest(*logits)
    log_sum_exp = max_logit + F.log(
        reduce(add, (F.exp(logit - max_logit) for logit in logits))
    )
    return df.withColumns(logit_exprs).select(
        *df.columns,
        argmax_position(logits).alias("prediction"),
        (log_sum_exp - F.element_at(F.array(*logits), F.col("class"))).alias(
            "log_loss"
        ),
    )
