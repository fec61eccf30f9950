"""Tests for grouped multinomial Naive Bayes."""

from math import exp
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.mllib.classification import LabeledPoint, NaiveBayes

from harvestlens.operators import naive_bayes
from tests.helpers import assert_rows

EXAMPLE_SCHEMA = "item string, class int, features array<double>"


def fit_and_predict(spark, rows, num_features):
    examples_df = spark.createDataFrame(rows, EXAMPLE_SCHEMA)
    model = naive_bayes.fit(examples_df, ["item"], num_features)
    return model, naive_bayes.predict(examples_df.distinct(), model, ["item"])


def test_per_group_models_match_mllib(spark):
    rng = Random(6)
    rows = [
        (
            item,
            label,
            [rng.uniform(0, label), rng.uniform(0, 3), float(rng.randrange(2))],
        )
        for item, labels in {"a": (1, 2, 5), "b": (3, 4)}.items()
        for label in rng.choices(labels, k=60)
    ]
    model, predictions = (df.collect() for df in fit_and_predict(spark, rows, 3))
    for item in "ab":
        points = [
            LabeledPoint(label, features)
            for key, label, features in rows
            if key == item
        ]
        mllib_model = NaiveBayes.train(spark.sparkContext.parallelize(points, 1))
        class_rows = sorted(
            (row for row in model if row.item == item), key=lambda row: row["class"]
        )
        assert [row["class"] for row in class_rows] == list(mllib_model.labels)
        assert [row.log_prior for row in class_rows] == pytest.approx(mllib_model.pi)
        assert sum((row.log_theta for row in class_rows), []) == pytest.approx(
            mllib_model.theta.ravel()
        )
        assert all(
            r.prediction == mllib_model.predict(r.features)
            for r in predictions
            if r.item == item
        )


def test_binary_signal_requires_two_features(spark):
    rows = [("one", 1, [0.0])] * 3 + [("one", 5, [1.0])] * 2
    rows += [("two", 1, [0.0, 1.0])] * 3 + [("two", 5, [1.0, 0.0])] * 2
    rows += [("tied", label, [1.0]) for label in (5, 2, 4)]
    model, predictions_df = fit_and_predict(spark, rows, 2)
    (class_1_row,) = model.filter("item = 'two' AND class = 1").collect()
    assert exp(class_1_row.log_prior) == pytest.approx(4 / 7)
    assert list(map(exp, class_1_row.log_theta)) == pytest.approx([0.2, 0.8])
    assert_rows(
        predictions_df.drop("features"),
        [
            ("one", 1, 1, 4 / 7),
            ("one", 5, 1, 4 / 7),
            ("two", 1, 1, 3.2 / 3.95),
            ("two", 5, 5, 2.25 / 3.05),
            *(("tied", label, 2, 1 / 3) for label in (5, 2, 4)),
        ],
    )


@pytest.mark.parametrize("feature", [-1.0, None, float("nan")])
def test_fit_rejects_negative_null_and_nan_features(spark, feature):
    model, _ = fit_and_predict(spark, [("a", 1, [1.0, feature])], 2)
    with pytest.raises(SparkRuntimeException, match="not negative"):
        model.collect()
