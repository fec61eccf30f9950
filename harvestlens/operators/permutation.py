"""A classifier permutation test that needs only the marginals of the confusion matrix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.sources.folders import materialize

_TESTS_PER_GROUP = 64


def with_shuffle_p_value(
    tests: DataFrame, key: str, seed: int, shuffles: int = 2000
) -> DataFrame:
    """Add ``p_value``, the fraction of label permutations with at least ``correct`` matches.

    ``predicted`` and ``actual`` are arrays of row counts per class, and ``key`` must be unique.
    A permutation assigns true labels to predictions without replacement, which is a sequence of
    hypergeometric draws. These are exact, and cost about the same for a hundred rows as for a
    trillion. The standard error is at most ``0.5 / sqrt(shuffles)``.
    """

    # Nested functions are pickled by value, so executors do not need to import this package.
    def sample_hypergeometric(
        rng: np.random.Generator,
        ngood: np.ndarray,
        nbad: np.ndarray,
        nsample: np.ndarray,
    ):
        """Sample the number of successes in ``nsample`` draws without replacement, elementwise.

        Each round selects every item with the same probability. If too few are selected, they
        are all accepted and the remainder is drawn from the rest. If too many are selected, they
        become the new population. The remaining problem shrinks to about its square root per round.
        """
        successes, indices = np.zeros_like(ngood), np.arange(len(ngood))
        while (is_active := (ngood > 0) & (nsample > 0)).any():
            indices, ngood, nbad, nsample = (
                arr[is_active] for arr in (indices, ngood, nbad, nsample)
            )
            good_drawn, bad_drawn = rng.binomial(
                [ngood, nbad], nsample / (ngood + nbad)
            )
            is_accepted = good_drawn + bad_drawn <= nsample
            successes[indices] += good_drawn * is_accepted
            nsample = nsample - (good_drawn + bad_drawn) * is_accepted
            ngood, nbad = np.where(
                is_accepted,
                [ngood - good_drawn, nbad - bad_drawn],
                [good_drawn, bad_drawn],
            )
        return successes

    def estimate_p_values(group: pa.Table) -> pa.Table:
        group = group.sort_by(key)
        rng = np.random.default_rng([seed % 2**64, group["_group"][0].as_py()])
        predicted_counts, actual_counts = (
            np.stack(group[column].to_numpy()).T.repeat(shuffles, axis=1)
            for column in ("predicted", "actual")
        )
        # Only classes with predictions still to be processed need to be tracked individually.
        unassigned = actual_counts.sum(axis=0)
        remaining = actual_counts * (predicted_counts > 0)
        correct = 0
        for prediction, predicted_count in enumerate(predicted_counts):
            nbad, nsample = unassigned, predicted_count
            for label in range(prediction, len(remaining)):
                nbad = nbad - remaining[label]
                drawn = sample_hypergeometric(rng, remaining[label], nbad, nsample)
                remaining[label], nsample = remaining[label] - drawn, nsample - drawn
                correct = correct + drawn * (label == prediction)
            unassigned = unassigned - predicted_count
        is_as_extreme = (
            correct.reshape(-1, shuffles) >= group["correct"].to_numpy()[:, None]
        )
        return group.drop_columns("_group").append_column(
            "p_value", pa.array(is_as_extreme.mean(axis=1))
        )

    tests = materialize(tests)
    is_nonconstant = F.size(F.array_remove("predicted", 0)) > 1
    # A constant prediction has the same score under every permutation.
    constant = tests.filter(~is_nonconstant).withColumn("p_value", F.lit(1.0))
    nonconstant = tests.filter(is_nonconstant)

    # Assign groups by key hash so that the random draws do not depend on the input partitioning.
    num_groups = nonconstant.count() // _TESTS_PER_GROUP + 1
    num_partitions = min(
        num_groups, int(tests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucketed = nonconstant.withColumn("_group", F.pmod(F.xxhash64(key), num_groups))
    grouped = bucketed.repartition(num_partitions, "_group").groupBy("_group")
    return constant.unionByName(
        grouped.applyInArrow(estimate_p_values, constant.schema)
    )
