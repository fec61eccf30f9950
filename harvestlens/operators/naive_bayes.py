"""Multinomial Naive Bayes with a separate model per group.

An example has a ``class`` and ``features``, an array of non-negative doubles. The sufficient
statistics are sums, so identical examples can be passed as one weighted row, and a single
aggregation fits the models for all groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.functions.scores import array_sum, best_class, class_score, dot
from harvestlens.functions.statistics import sum_if


def compute_class_statistics(
    examples: DataFrame,
    by: Sequence[str],
    num_features: int,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the total weight and the weighted feature sums per group and class.

    These are returned as ``class_rows`` and the array ``feature_rows``. ``num_features`` is the
    maximum feature count across groups. A negative, null or NaN feature fails the job.
    """
    is_valid = F.forall("features", lambda x: (x >= 0) & ~F.isnan(x))
    error = F.raise_error(
        "Naive Bayes needs features that are not negative, null or NaN"
    )
    validated = examples.withColumn(
        "features", F.when(is_valid, F.col("features")).otherwise(error)
    )
    weight = F.col(weight_col) if weight_col else F.lit(1)
    sums = F.array(
        *(F.sum(weight * F.get("features", index)) for index in range(num_features))
    )
    return validated.groupBy(*by, "class").agg(
        F.sum(weight).alias("class_rows"), F.array_compact(sums).alias("feature_rows")
    )


def estimate_parameters(
    statistics: DataFrame, by: Sequence[str], smoothing: float = 1.0
) -> DataFrame:
    """Add ``log_prior`` and the array ``log_theta``, dropping classes with no examples."""
    smoothed_count = F.col("class_rows") + smoothing
    smoothed_features = F.transform("feature_rows", lambda count: count + smoothing)
    return (
        statistics.filter(F.col("class_rows") > 0)
        .withColumn("_total", array_sum(smoothed_features))
        .select(
            *statistics.columns,
            F.log(
                smoothed_count / F.sum(smoothed_count).over(Window.partitionBy(*by))
            ).alias("log_prior"),
            F.transform(smoothed_features, lambda x: F.log(x / F.col("_total"))).alias(
                "log_theta"
            ),
        )
    )


def fit(
    examples: DataFrame,
    by: Sequence[str],
    num_features: int,
    weight_col: str | None = None,
    smoothing: float = 1.0,
) -> DataFrame:
    """Fit a model per group, returning one row per group and observed class."""
    return estimate_parameters(
        compute_class_statistics(examples, by, num_features, weight_col), by, smoothing
    )


def predict(examples: DataFrame, model: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the most likely class as ``prediction``, along with its ``probability``.

    Both are null for groups without a model. The join is on the group key, so deduplicate the
    examples first to avoid skew from large groups.
    """
    parameters = F.struct("class", "log_prior", "log_theta")
    group_models = model.groupBy(*by).agg(
        F.sort_array(F.collect_list(parameters)).alias("_classes")
    )
    scores = F.transform(
        "_classes",
        lambda c: class_score(
            c["class"], c["log_prior"] + dot(F.col("features"), c["log_theta"])
        ),
    )
    odds = F.transform("_scores", lambda c: F.exp(c["score"] - F.col("_best.score")))
    return (
        examples.join(group_models, list(by), "left")
        .withColumn("_scores", scores)
        .withColumn("_best", best_class(F.col("_scores")))
        .select(
            *examples.columns,
            F.col("_best.class").alias("prediction"),
            (1 / array_sum(odds)).alias("probability"),
        )
    )


def sum_correct_weight(weight_col: str) -> Column:
    """Return an aggregate that sums the weights of correctly predicted examples."""
    return sum_if(F.col("prediction") == F.col("class"), F.col(weight_col))


def accuracy(weight_col: str) -> Column:
    """Return a weighted accuracy aggregate, which is null without a model or without examples."""
    predicted_weight = sum_if(F.col("prediction").isNotNull(), F.col(weight_col))
    return F.try_divide(sum_correct_weight(weight_col), predicted_weight)


def to_feature_rows(
    model: DataFrame, by: Sequence[str], feature_names: Sequence[str]
) -> DataFrame:
    """Flatten a model with binary features to one row per group, class and feature."""
    index = F.col("index")
    return model.select(
        "*", F.posexplode(F.lit(list(feature_names))).alias("index", "feature")
    ).select(
        *by,
        "class",
        "feature",
        "class_rows",
        F.col("feature_rows")[index].cast("bigint").alias("feature_rows"),
        "log_prior",
        F.col("log_theta")[index].alias("log_theta"),
    )


def from_feature_rows(
    df: DataFrame, by: Sequence[str], feature_names: Sequence[str]
) -> DataFrame:
    """Convert the output of ``to_feature_rows`` back into a model for ``predict``."""
    thetas = (
        F.max(F.when(F.col("feature") == name, F.col("log_theta")))
        for name in feature_names
    )
    return df.groupBy(*by, "class").agg(
        F.max("log_prior").alias("log_prior"), F.array(*thetas).alias("log_theta")
    )
