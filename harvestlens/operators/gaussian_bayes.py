"""Naive Bayes with one binary feature and one standardized Gaussian feature."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.functions.scores import best_class, class_score


def fit(
    examples: DataFrame,
    by: Sequence[str],
    flag_col: str,
    value_col: str,
    smoothing: float = 1.0,
) -> DataFrame:
    """Return one row per group, whose ``model`` lists the parameters of each observed ``class``.

    Each class's Gaussian is shrunk towards the standard normal with the weight of one example,
    which keeps its variance positive regardless of sample size.
    """
    x = F.col(value_col)
    class_stats = examples.groupBy(*by, "class").agg(
        F.count("*").alias("rows"),
        F.sum(flag_col).alias("flagged"),
        F.count(x).alias("values"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(x * x), F.lit(0.0)).alias("squares"),
    )
    n_rows, n_flagged, n_values, total = (
        F.col(name) for name in ("rows", "flagged", "values", "total")
    )
    mean = total / (n_values + 1)
    squared_deviations = F.col("squares") - 2 * mean * total + n_values * mean * mean
    prior = (n_rows + smoothing) / F.sum(n_rows + smoothing).over(
        Window.partitionBy(*by)
    )
    flag_probs = (
        (n + smoothing) / (n_rows + 2 * smoothing)
        for n in (n_rows - n_flagged, n_flagged)
    )
    parameters = F.struct(
        "class",
        F.log(prior).alias("log_prior"),
        F.array(*map(F.log, flag_probs)).alias("log_flag"),
        mean.alias("mean"),
        ((squared_deviations + 1) / (n_values + 1)).alias("variance"),
    )
    return (
        class_stats.select(*by, parameters.alias("parameters"))
        .groupBy(*by)
        .agg(F.collect_list("parameters").alias("model"))
    )


def prediction(model: Column, flag: Column, value: Column) -> Column:
    """Return the most probable class. A null ``value`` is omitted from the likelihood."""

    def score(params: Column) -> Column:
        deviation = value - params["mean"]
        log_density = (
            -(
                F.log(math.tau * params["variance"])
                + deviation * deviation / params["variance"]
            )
            / 2
        )
        log_likelihood = params["log_flag"][flag] + F.coalesce(log_density, F.lit(0.0))
        return class_score(params["class"], params["log_prior"] + log_likelihood)

    return best_class(F.transform(model, score))["class"]
