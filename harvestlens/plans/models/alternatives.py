"""Per-commodity classifiers that use the continuous rainfall z-score instead of rainfall bands."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.scores import dot
from harvestlens.operators import gaussian_bayes, logistic
from harvestlens.operators.skew import lookup_join
from harvestlens.operators.support import filter_eligible_rows
from harvestlens.plans.models.backtest import in_training_years
from harvestlens.plans.panels.transactions import training_transactions
from harvestlens.settings import DEFAULT_SETTINGS, INCOME_CLASSES, StudySettings
from harvestlens.sources.folders import materialize

RIDGE_PENALTY = 0.005

# The logistic fit approximates each anomaly by its bin mean. For bin width h, the relative error
# in the objective is at most h^2 / (8 * RIDGE_PENALTY), which is 0.04% here.
_BINS_PER_UNIT = 256


@job
def gaussian_bayes_backtest(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest Naive Bayes models with a Gaussian distribution of z-scores per class."""
    eligible_rows = filter_eligible_rows(
        training_transactions(spark, data_dir, settings), settings
    )
    is_train = in_training_years(settings)
    models = gaussian_bayes.fit(
        eligible_rows.filter(is_train), ["item"], "change", "zscore", settings.smoothing
    )
    prediction = gaussian_bayes.prediction(
        F.col("model"), F.col("change"), F.col("zscore")
    )
    is_correct = (prediction == F.col("class")).cast("int")
    return (
        lookup_join(eligible_rows, materialize(models), ["item"], "left")
        .groupBy("item")
        .agg(
            F.count_if(~is_train).alias("test_rows"),
            F.avg(F.when(~is_train, is_correct)).alias("accuracy"),
        )
    )


def _logistic_inputs() -> list[Column]:
    change = F.col("change").cast("double")
    anomaly = F.col("anomaly")
    return [F.lit(1.0), change, anomaly, change * anomaly]


@job
def logistic_indicator_goods(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest a logistic income model per commodity with a change-by-rainfall interaction.

    The features are an intercept, the change flag, the absolute rainfall anomaly, and the product
    of the last two. A z-score over n years is below sqrt(n), so a fine-grained histogram per
    commodity stays small regardless of row count. The weights are fitted on that histogram;
    ``objective`` and ``accuracy`` are then evaluated on the unbinned rows.
    """
    num_classes = len(INCOME_CLASSES)
    is_train = in_training_years(settings)
    eligible_rows = filter_eligible_rows(
        training_transactions(spark, data_dir, settings), settings
    ).withColumn("anomaly", F.coalesce(F.abs("zscore"), F.lit(0.0)))
    histogram = (
        eligible_rows.filter(is_train)
        .groupBy("item", "class", "change", F.floor(F.col("anomaly") * _BINS_PER_UNIT))
        .agg(F.count("*").alias("rows"), F.avg("anomaly").alias("anomaly"))
        .withColumn("inputs", F.array(*_logistic_inputs()))
    )
    models = materialize(logistic.fit(histogram, ["item"], num_classes, RIDGE_PENALTY))

    is_correct = (F.col("prediction") == F.col("class")).cast("int")
    metrics = (
        logistic.score(
            lookup_join(eligible_rows, models, ["item"]),
            _logistic_inputs(),
            num_classes,
        )
        .groupBy("item")
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(~is_train).alias("test_rows"),
            F.avg(F.when(is_train, F.col("log_loss"))).alias("log_loss"),
            F.avg(F.when(~is_train, is_correct)).alias("accuracy"),
        )
    )
    objective = F.col("log_loss") + RIDGE_PENALTY * dot(
        F.col("weights"), F.col("weights")
    )
    return metrics.join(models, "item").select(
        "item",
        "train_rows",
        "test_rows",
        "weights",
        objective.alias("objective"),
        "accuracy",
    )
