"""Holdout evaluation of per-group Naive Bayes models, using only aggregated counts.

A split counts table has one row per group, ``class``, ``change`` and ``band``, with the train and
test transaction counts in ``train_rows`` and ``test_rows``. That is at most forty rows per group,
so all downstream data is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.functions.features import FeatureSet, feature_vector, rainfall_band
from harvestlens.operators import naive_bayes
from harvestlens.operators.support import count_with_support

CELL_KEYS = ["class", "change", "band"]


def with_band(transactions: DataFrame) -> DataFrame:
    """Add the rainfall ``band`` of each row's ``zscore``."""
    return transactions.withColumn("band", rainfall_band(F.col("zscore")))


def count_train_test_rows(transactions: DataFrame, in_training: Column) -> DataFrame:
    """Compute the split counts of every named item, with the item's support on each row."""
    with_split = with_band(transactions).withColumn("in_training", in_training)
    counts = count_with_support(
        with_split, CELL_KEYS, train_rows=F.count_if("in_training")
    )
    return counts.withColumn("test_rows", F.col("rows") - F.col("train_rows")).drop(
        "rows"
    )


def fit_and_predict(
    counts: DataFrame, by: Sequence[str], features: FeatureSet, smoothing: float
) -> DataFrame:
    """Fit a model on each group's ``train_rows`` and add its ``prediction``.

    The counts are read twice, so they should be materialized.
    """
    examples = counts.withColumn("features", feature_vector(features))
    model = naive_bayes.fit(examples, by, len(features), "train_rows", smoothing)
    return naive_bayes.predict(examples, model, by)
