"""Cross-validation and backtesting of the per-commodity classifiers.

Each job needs many models per commodity. Naive Bayes sufficient statistics are additive, so all
models come from one pass over the transactions, using subtraction, running sums or per-split counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.features import CHANGE_AND_RAIN_FEATURES, feature_vector
from harvestlens.operators import naive_bayes
from harvestlens.operators.holdout import CELL_KEYS, fit_and_predict, with_band
from harvestlens.operators.series import year_ordered_window
from harvestlens.operators.skew import lookup_join
from harvestlens.operators.support import (
    filter_eligible_rows,
    is_eligible,
    count_with_support,
)
from harvestlens.plans.panels.transactions import (
    is_in_random_training_split,
    training_transactions,
)
from harvestlens.settings import DEFAULT_SETTINGS, INCOME_CLASSES, StudySettings
from harvestlens.sources.folders import materialize

_NUM_FEATURES = len(CHANGE_AND_RAIN_FEATURES)


@job
def leave_country_out_accuracy(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each commodity's accuracy with leave-one-country-out cross-validation.

    Countries rarely change class, so a random split rewards a model for memorising the producing
    countries. Here each country is scored by a model trained on all other countries.
    """
    fold_keys = ["item", "country"]
    transactions = with_band(training_transactions(spark, data_dir, settings))
    cell_counts = transactions.groupBy(*fold_keys, *CELL_KEYS).agg(
        F.count("*").alias("rows")
    )
    examples = filter_eligible_rows(cell_counts, settings, "rows").withColumn(
        "features", feature_vector(CHANGE_AND_RAIN_FEATURES)
    )
    item_stats = naive_bayes.compute_class_statistics(
        examples, ["item"], _NUM_FEATURES, "rows"
    )
    holdout_stats = naive_bayes.compute_class_statistics(
        examples, fold_keys, _NUM_FEATURES, "rows"
    ).withColumnsRenamed({"class_rows": "own_rows", "feature_rows": "own_features"})
    train_feature_counts = F.zip_with(
        "feature_rows", "own_features", lambda total, holdout: total - holdout
    )
    train_stats = (
        lookup_join(
            examples.select(*fold_keys).distinct(), materialize(item_stats), ["item"]
        )
        .join(holdout_stats, [*fold_keys, "class"], "left")
        .select(
            *fold_keys,
            "class",
            (F.col("class_rows") - F.coalesce("own_rows", F.lit(0))).alias(
                "class_rows"
            ),
            F.coalesce(train_feature_counts, "feature_rows").alias("feature_rows"),
        )
    )
    models = naive_bayes.estimate_parameters(train_stats, fold_keys, settings.smoothing)
    return (
        naive_bayes.predict(examples, models, fold_keys)
        .groupBy("item")
        .agg(
            F.sum("rows").alias("transactions"),
            naive_bayes.sum_correct_weight("rows").alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("transactions"))
    )


@job
def rolling_backtest(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each commodity's yearly accuracy, training on an expanding window of prior years."""
    fold_keys = ["item", "year"]
    transactions = with_band(training_transactions(spark, data_dir, settings))
    examples = materialize(
        count_with_support(transactions, ["year", *CELL_KEYS]).filter(
            is_eligible(settings)
        )
    ).withColumn("features", feature_vector(CHANGE_AND_RAIN_FEATURES))

    # Every class needs a row in every year so its running sums carry forward when it has no data.
    exploded_classes = F.explode(F.lit(list(INCOME_CLASSES)))
    grid = examples.select(*fold_keys).distinct().withColumn("class", exploded_classes)
    yearly_stats = naive_bayes.compute_class_statistics(
        examples, fold_keys, _NUM_FEATURES, "rows"
    )
    preceding_window = year_ordered_window(["item", "class"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    feature_sums = (
        F.sum(F.col("feature_rows")[i]).over(preceding_window)
        for i in range(_NUM_FEATURES)
    )
    train_stats = grid.join(yearly_stats, [*fold_keys, "class"], "left").select(
        *fold_keys,
        "class",
        F.sum("class_rows").over(preceding_window).alias("class_rows"),
        F.array(*feature_sums).alias("feature_rows"),
    )
    yearly_accuracy = (
        naive_bayes.predict(
            examples,
            naive_bayes.estimate_parameters(train_stats, fold_keys, settings.smoothing),
            fold_keys,
        )
        .groupBy(*fold_keys)
        .agg(
            F.sum("rows").alias("test_rows"),
            naive_bayes.accuracy("rows").alias("accuracy"),
        )
    )
    cumulative_rows = F.sum("test_rows").over(year_ordered_window(["item"]))
    return yearly_accuracy.select(
        *fold_keys,
        (cumulative_rows - F.col("test_rows")).alias("train_rows"),
        "test_rows",
        "accuracy",
    ).filter(F.col("train_rows") > 0)


@job
def repeated_split_accuracy(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    repeats: int = 20,
) -> DataFrame:
    """Compute the mean and spread of each commodity's accuracy over repeated random splits."""
    train_flags = {
        f"split_{repeat}": is_in_random_training_split(settings, repeat)
        for repeat in range(repeats)
    }
    transactions = with_band(
        training_transactions(spark, data_dir, settings)
    ).withColumns(train_flags)
    train_counts = F.expr(
        "array({})".format(", ".join(f"sum(int({flag}))" for flag in train_flags))
    )
    cell_counts = count_with_support(transactions, CELL_KEYS, trained=train_counts)
    splits = (
        materialize(cell_counts.filter(is_eligible(settings)))
        .select("*", F.posexplode("trained").alias("repeat", "train_rows"))
        .withColumn("test_rows", F.col("rows") - F.col("train_rows"))
        .repartition("item", "repeat")
    )
    return (
        fit_and_predict(
            splits, ["item", "repeat"], CHANGE_AND_RAIN_FEATURES, settings.smoothing
        )
        .groupBy("item", "transactions", "repeat")
        .agg(naive_bayes.accuracy("test_rows").alias("accuracy"))
        .groupBy("item", "transactions")
        .agg(
            F.avg("accuracy").alias("mean_accuracy"),
            F.stddev_pop("accuracy").alias("stddev_accuracy"),
            F.min("accuracy").alias("min_accuracy"),
            F.max("accuracy").alias("max_accuracy"),
        )
    )
