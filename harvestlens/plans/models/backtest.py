"""Per-commodity classifiers trained on earlier years and evaluated on later years."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.features import (
    RAINFALL_BANDS,
    CHANGE_FEATURES,
    CHANGE_AND_RAIN_FEATURES,
    CHANGE_BY_RAIN_FEATURES,
    RAIN_FEATURES,
    feature_vector,
)
from harvestlens.functions.scores import dot
from harvestlens.functions.statistics import sum_if
from harvestlens.operators import naive_bayes
from harvestlens.operators.holdout import (
    CELL_KEYS,
    fit_and_predict,
    count_train_test_rows,
    with_band,
)
from harvestlens.operators.permutation import with_shuffle_p_value
from harvestlens.operators.skew import Lookup
from harvestlens.operators.support import is_eligible
from harvestlens.plans.panels.transactions import training_transactions
from harvestlens.settings import DEFAULT_SETTINGS, INCOME_CLASSES, StudySettings
from harvestlens.sources.folders import materialize
from harvestlens.sources.outputs import Outputs, Table

FEATURE_NAMES = list(CHANGE_AND_RAIN_FEATURES)
COMPARED_FEATURES = {
    "change": CHANGE_FEATURES,
    "rain": RAIN_FEATURES,
    "both": CHANGE_AND_RAIN_FEATURES,
    "crossed": CHANGE_BY_RAIN_FEATURES,
}

_CUTOFF_METADATA_KEY = "last_training_year"


def in_training_years(settings: StudySettings) -> Column:
    """Return a predicate that matches rows in the backtest training period."""
    return F.col("year") <= settings.last_training_year


def _eligible_counts(transactions: DataFrame, settings: StudySettings) -> DataFrame:
    return count_train_test_rows(transactions, in_training_years(settings)).filter(
        is_eligible(settings)
    )


def _predicted_counts(
    spark: SparkSession, data_dir: str, settings: StudySettings
) -> DataFrame:
    counts = _eligible_counts(
        training_transactions(spark, data_dir, settings), settings
    )
    return fit_and_predict(
        materialize(counts), ["item"], CHANGE_AND_RAIN_FEATURES, settings.smoothing
    )


def build_model_table(
    counts: DataFrame, weight_col: str, smoothing: float
) -> DataFrame:
    """Fit models from counts by item, class, change and band, and return them in storage format."""
    examples = counts.withColumn("features", feature_vector(CHANGE_AND_RAIN_FEATURES))
    model = naive_bayes.fit(
        examples, ["item"], len(FEATURE_NAMES), weight_col, smoothing
    )
    return naive_bayes.to_feature_rows(model, ["item"], FEATURE_NAMES)


def with_cutoff_metadata(models: DataFrame, settings: StudySettings) -> DataFrame:
    """Record the training cutoff year in column metadata so that it is saved with the table."""
    return models.withMetadata(
        "class_rows", {_CUTOFF_METADATA_KEY: settings.last_training_year}
    )


def fit_models(transactions: DataFrame, settings: StudySettings) -> DataFrame:
    """Fit a model for each eligible item on the training years and return the model table."""
    return _fit_from_counts(_eligible_counts(transactions, settings), settings)


def _fit_from_counts(counts: DataFrame, settings: StudySettings) -> DataFrame:
    return with_cutoff_metadata(
        build_model_table(counts, "train_rows", settings.smoothing), settings
    )


def load_models(model_table: Table, settings: StudySettings) -> DataFrame:
    """Load the saved models, rejecting a mismatched training cutoff to prevent data leakage."""
    models = model_table.read()
    cutoff_year = models.schema["class_rows"].metadata.get(
        _CUTOFF_METADATA_KEY, "an unknown year"
    )
    if cutoff_year != settings.last_training_year:
        raise ValueError(
            f"{model_table.path} was fitted up to {cutoff_year}, not up to {settings.last_training_year}"
        )
    return models


def build_decision_table(models: DataFrame) -> Lookup:
    """Precompute each model's predictions for all eight combinations of ``change`` and ``band``.

    This reduces scoring to a lookup, with no arithmetic per transaction.
    """
    pairs = [
        F.struct(F.lit(change).alias("change"), F.lit(band).alias("band"))
        for change, band in product((0, 1), RAINFALL_BANDS)
    ]
    feature_grid = (
        models.select("item").distinct().select("item", F.inline(F.array(*pairs)))
    )
    predictions = naive_bayes.predict(
        feature_grid.withColumn("features", feature_vector(CHANGE_AND_RAIN_FEATURES)),
        naive_bayes.from_feature_rows(models, ["item"], FEATURE_NAMES),
        ["item"],
    )
    return Lookup.materialized(predictions.drop("features"))


def select_test_years(transactions: DataFrame, settings: StudySettings) -> DataFrame:
    """Select the transactions after the training period and add their rainfall band."""
    return with_band(transactions.filter(~in_training_years(settings)))


def score(df: DataFrame, decision_table: Lookup) -> DataFrame:
    """Look up each row's prediction, dropping rows whose item has no model."""
    return decision_table.join(df, ["item", "change", "band"]).select(
        "country", "year", "item", "change", "class", "prediction", "probability"
    )


def _prepare_counts_and_test_rows(
    transactions: DataFrame, settings: StudySettings
) -> tuple[DataFrame, DataFrame]:
    """Compute training counts and test rows in one pass, without materializing training rows.

    Training rows get a null country-year key, so they are aggregated into the counts.
    """
    test_key = F.when(~in_training_years(settings), F.struct("country", "year"))
    grouping_sets = [["item", "country"], ["item", "later", *CELL_KEYS]]
    aggregated = materialize(
        with_band(transactions.filter(F.col("item").isNotNull()))
        .withColumn("later", test_key)
        .groupingSets(grouping_sets, "item", "country", "later", *CELL_KEYS)
        .agg(
            (F.grouping("country") == 0).alias("is_producer"),
            F.count("*").alias("rows"),
        )
    )
    is_producer = F.col("is_producer")
    is_test = F.col("later").isNotNull()
    cell = F.struct(*CELL_KEYS, F.col("rows").alias("train_rows"))
    item_stats = (
        aggregated.filter(~is_test)
        .groupBy("item")
        .agg(
            F.sum(F.when(is_producer, F.col("rows"))).alias("transactions"),
            F.count_if(is_producer).alias("countries"),
            F.collect_list(F.when(~is_producer, cell)).alias("cells"),
        )
    )
    counts = item_stats.filter(is_eligible(settings)).select("item", F.inline("cells"))
    return counts, aggregated.filter(is_test).select("later.*", "item", *CELL_KEYS)


def backtest(
    transactions: DataFrame, model_table: Table, settings: StudySettings
) -> DataFrame:
    """Score the test years with the saved models, fitting and saving them first if none exist."""
    if model_table.location():
        models = load_models(model_table, settings)
        test_rows = select_test_years(transactions, settings)
    else:
        counts, test_rows = _prepare_counts_and_test_rows(transactions, settings)
        models = model_table.replace(_fit_from_counts(counts, settings))
    return score(test_rows, build_decision_table(models))


@job
def naive_bayes_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save one classifier per eligible commodity, using the training years.

    Overwrites the ``models`` table, which holds counts and log probabilities per item, observed
    class and feature.
    """
    models = fit_models(training_transactions(spark, data_dir, settings), settings)
    return Outputs(spark, output_dir).table("models").replace(models)


@job
def naive_bayes_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the years after the training period with the saved per-commodity models.

    Loads the ``models`` table from ``output_dir``, fitting it first if it is missing, and overwrites
    the ``predictions`` table. Fails if the models were fitted with another ``last_training_year``.
    """
    outputs = Outputs(spark, output_dir)
    transactions = training_transactions(spark, data_dir, settings)
    predictions = backtest(transactions, outputs.table("models"), settings)
    return outputs.table("predictions").replace(predictions)


@job
def backtest_accuracy(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each commodity's test accuracy with the majority-class baseline."""
    class_counts = (
        _predicted_counts(spark, data_dir, settings)
        .groupBy("item", "class")
        .agg(
            F.sum("train_rows").alias("learned"),
            F.sum("test_rows").alias("tested"),
            naive_bayes.sum_correct_weight("test_rows").alias("correct"),
        )
    )
    scored_count = F.when(F.sum("learned") > 0, F.sum("tested"))
    baseline_correct = F.max_by("tested", F.struct("learned", -F.col("class")))
    return class_counts.groupBy("item").agg(
        F.sum("learned").alias("train_rows"),
        F.sum("tested").alias("test_rows"),
        F.try_divide(F.sum("correct"), scored_count).alias("accuracy"),
        F.try_divide(baseline_correct, scored_count).alias("majority_accuracy"),
    )


@job
def confusion_matrix(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each commodity's test rows by true class and prediction.

    On the diagonal, ``class_share`` is the recall and ``prediction_share`` is the precision.
    """
    confusion_counts = (
        _predicted_counts(spark, data_dir, settings)
        .groupBy("item", "class", "prediction")
        .agg(F.sum("test_rows").alias("row_count"))
        .filter(F.col("prediction").isNotNull() & (F.col("row_count") > 0))
    )
    return confusion_counts.withColumns(
        {
            f"{col_name}_share": F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("item", col_name))
            for col_name in ("class", "prediction")
        }
    )


@job
def feature_set_comparison(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest four feature sets per commodity to check whether rainfall improves accuracy.

    The sets are production change only ('change'), rainfall band only ('rain'), the two as separate
    features ('both'), and their feature cross ('crossed'), which captures interactions such as a
    production decrease in a dry year.
    """
    counts = _eligible_counts(
        training_transactions(spark, data_dir, settings), settings
    )
    vectors = (
        F.struct(
            F.lit(name).alias("feature_set"), feature_vector(features).alias("features")
        )
        for name, features in COMPARED_FEATURES.items()
    )
    examples = materialize(counts).select("*", F.inline(F.array(*vectors)))
    group_cols = ["item", "feature_set"]
    num_features = max(map(len, COMPARED_FEATURES.values()))
    model = naive_bayes.fit(
        examples, group_cols, num_features, "train_rows", settings.smoothing
    )
    predictions = naive_bayes.predict(examples, model, group_cols)
    return predictions.groupBy(*group_cols).agg(
        naive_bayes.accuracy("test_rows").alias("accuracy")
    )


@job
def accuracy_permutation_test(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether each commodity's backtest accuracy exceeds chance for its class distribution.

    ``p_value`` estimates the probability that the same predictions score at least as well against
    randomly permuted labels. ``expected_correct`` is the exact expected number of correct
    predictions under permutation.
    """
    test_rows = F.col("test_rows")
    marginals = {
        col_name: F.array(
            *(sum_if(F.col(col_name) == label, test_rows) for label in INCOME_CLASSES)
        )
        for col_name in ("prediction", "class")
    }
    item_stats = (
        _predicted_counts(spark, data_dir, settings)
        .filter(F.col("prediction").isNotNull() & (test_rows > 0))
        .groupBy("item")
        .agg(
            F.sum(test_rows).alias("test_rows"),
            naive_bayes.sum_correct_weight("test_rows").alias("correct"),
            marginals["prediction"].alias("predicted"),
            marginals["class"].alias("actual"),
        )
    )
    predicted = F.col("predicted")
    actual = F.col("actual")
    return with_shuffle_p_value(item_stats, "item", settings.seed).select(
        "item",
        "test_rows",
        "correct",
        (dot(predicted.cast("array<double>"), actual) / test_rows).alias(
            "expected_correct"
        ),
        "p_value",
    )
