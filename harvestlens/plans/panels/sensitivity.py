"""Direct tests of the hypothesis that abnormal rainfall reduces production more in poor countries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.statistics import correlation, sum_if
from harvestlens.operators.holdout import CELL_KEYS, with_band
from harvestlens.operators.ranking import with_position
from harvestlens.operators.reshape import union_with_tag
from harvestlens.operators.skew import group_key
from harvestlens.operators.support import is_eligible, count_with_support
from harvestlens.plans.panels.production import crop_features, livestock_features
from harvestlens.plans.panels.transactions import training_transactions
from harvestlens.plans.weather.climate import precipitation_anomaly
from harvestlens.settings import DEFAULT_SETTINGS, StudySettings
from harvestlens.sources.folders import materialize

POOR_CLASSES = (1, 2)
RICH_CLASSES = (4, 5)


def _eligible_counts(
    spark: SparkSession, data_dir: str, settings: StudySettings
) -> DataFrame:
    transactions = with_band(training_transactions(spark, data_dir, settings))
    return count_with_support(transactions, CELL_KEYS).filter(is_eligible(settings))


@job
def weather_sensitivity_by_income(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how often production does not increase, by commodity, income class and rainfall band."""
    return (
        with_band(training_transactions(spark, data_dir, settings))
        .filter(F.col("item").isNotNull())
        .groupBy("item", "class", "band")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(F.col("change") == 0).alias("falls"),
        )
        .withColumn("fall_rate", F.col("falls") / F.col("transactions"))
    )


@job
def sensitivity_gap_ranking(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank commodities by the gap in rainfall effect between poor and rich countries.

    The effect is the production fall rate in dry and wet years minus the rate in normal years.
    """

    def compute_fall_rate(classes: Sequence[int], *bands: str) -> Column:
        in_group = F.col("class").isin(*classes) & F.col("band").isin(*bands)
        row_count = F.col("rows")
        return F.try_divide(
            sum_if(in_group & (F.col("change") == 0), row_count),
            sum_if(in_group, row_count),
        )

    def compute_effect(classes: Sequence[int]) -> Column:
        return compute_fall_rate(classes, "dry", "wet") - compute_fall_rate(
            classes, "normal"
        )

    gaps = materialize(
        _eligible_counts(spark, data_dir, settings)
        .groupBy("item")
        .agg(
            compute_effect(POOR_CLASSES).alias("poor_effect"),
            compute_effect(RICH_CLASSES).alias("rich_effect"),
        )
        .withColumn("gap", F.col("poor_effect") - F.col("rich_effect"))
    )
    ranked = with_position(gaps, [], [F.round("gap", 9).desc_nulls_last(), "item"])
    return ranked.select(*gaps.columns, F.col("position").cast("int").alias("rank"))


@job
def production_rain_correlation(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    min_pairs: int = 30,
) -> DataFrame:
    """Correlate each commodity's production z-scores with same-year rainfall z-scores.

    Each series is collected into one row, joined to its country's rainfall, then exploded by year.
    """
    features = {
        "crops": crop_features(spark, data_dir, settings),
        "livestock": livestock_features(spark, data_dir, settings),
    }
    has_zscore = F.col("zscore").isNotNull()
    series_aggs = (
        F.collect_list("year").alias("year"),
        F.collect_list("zscore").alias("zscore"),
    )
    series_by_source = {
        source: df.filter(has_zscore).groupBy("country", "item").agg(*series_aggs)
        for source, df in features.items()
    }
    # No other step requires partitioning by this key, so AQE can split a skewed country's partition.
    join_key = group_key(["country"]).alias("place")
    rainfall_by_country = (
        precipitation_anomaly(spark, data_dir)
        .filter(has_zscore)
        .groupBy("country", "year")
        .agg(F.collect_list("zscore").alias("scores"))
        .groupBy("country")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "scores"))).alias(
                "rain_in"
            )
        )
        .select(join_key, "rain_in")
    )
    return (
        union_with_tag(series_by_source, "source")
        .select("*", join_key)
        .join(rainfall_by_country.hint("merge"), "place")
        .select(
            "source",
            "item",
            "country",
            "rain_in",
            F.inline(F.arrays_zip("year", "zscore")),
        )
        .withColumn("rain", F.explode(F.col("rain_in")[F.col("year")]))
        .groupBy("source", "item")
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("country").alias("countries"),
            correlation(F.col("zscore"), F.col("rain"), decimals=9).alias(
                "correlation"
            ),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


@job
def feature_information(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the association between the features and income class per commodity, without a model.

    Returns the mutual information, in nats, between the (change, rainfall band) pair and the
    class, and Pearson's chi-square statistic with its degrees of freedom.
    """
    observed = F.col("rows")
    total = F.col("transactions")
    pattern_total = F.sum(observed).over(Window.partitionBy("item", "change", "band"))
    class_total = F.sum(observed).over(Window.partitionBy("item", "class"))
    lift = F.col("lift")
    num_patterns = F.array_size(F.collect_set(F.struct("change", "band")))
    num_classes = F.array_size(F.collect_set("class"))
    return (
        _eligible_counts(spark, data_dir, settings)
        .withColumn(
            "lift", observed / (pattern_total.cast("double") * class_total / total)
        )
        .groupBy("item")
        .agg(
            F.sum(observed / total * F.log(lift)).alias("mutual_information"),
            # Equivalent to the usual sum of (O - E)^2 / E, but needs no rows for empty cells.
            F.sum(observed * (lift - 1)).alias("chi_square"),
            ((num_patterns - 1) * (num_classes - 1)).alias("degrees"),
        )
    )
