"""Per-country climate statistics derived from the yearly weather table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.features import rainfall_band
from harvestlens.operators.clustering import with_cluster
from harvestlens.operators.series import (
    compute_trends,
    with_run_id,
    with_trailing_zscore,
    with_zscore,
)
from harvestlens.settings import DEFAULT_SETTINGS, WEATHER_MEASURES, StudySettings
from harvestlens.sources.inputs import read_table


@job
def weather_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries with weather data. Only these countries are eligible for the study."""
    return read_table(spark, data_dir, "weather").select("country").distinct()


@job
def precipitation_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's rainfall z-score against the country's full history."""
    rainfall_df = read_table(spark, data_dir, "weather").select(
        "country", "year", "prcp"
    )
    return with_zscore(rainfall_df, ["country"], "prcp")


@job
def past_only_anomaly(
    spark: SparkSession, data_dir: str, span: int = 30, min_years: int = 10
) -> DataFrame:
    """Compute rainfall z-scores against preceding years only, to avoid look-ahead bias."""
    weather_df = read_table(spark, data_dir, "weather")
    return with_trailing_zscore(
        weather_df, ["country"], "prcp", span, min_years
    ).select("country", "year", "baseline_years", "zscore")


@job
def weather_trends(
    spark: SparkSession, data_dir: str, min_years: int = 10
) -> DataFrame:
    """Fit linear temperature and rainfall trends for each country.

    A z-score against the full history only indicates an anomaly if rainfall has no trend.
    """
    weather_df = read_table(spark, data_dir, "weather")
    long_df = weather_df.unpivot(
        ["country", "year"], list(WEATHER_MEASURES), "measure", "value"
    )
    return compute_trends(long_df, ["country", "measure"], "value", min_years)


@job
def rainfall_spells(
    spark: SparkSession, data_dir: str, min_years: int = 2
) -> DataFrame:
    """Find each country's runs of consecutive dry or wet years, with their peak z-score."""
    anomalies_df = (
        precipitation_anomaly(spark, data_dir)
        .withColumn("kind", rainfall_band(F.col("zscore")))
        .filter(F.col("kind").isin("dry", "wet"))
    )
    return (
        with_run_id(anomalies_df, ["country", "kind"])
        .groupBy("country", "kind", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.round(F.max_by("zscore", F.abs("zscore")), 9).alias("peak_zscore"),
        )
        .filter(F.col("last_year") - F.col("first_year") + 1 >= min_years)
        .drop("run")
    )


@job
def climate_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    clusters: int = 5,
) -> DataFrame:
    """Cluster countries by mean temperature and rainfall, numbering the coldest cluster first."""
    mean_exprs = {f"mean_{measure}": F.avg(measure) for measure in WEATHER_MEASURES}
    climate_df = (
        read_table(spark, data_dir, "weather")
        .groupBy("country")
        .agg(*(expr.alias(name) for name, expr in mean_exprs.items()))
        .dropna()
    )
    return with_cluster(climate_df, list(mean_exprs), clusters, settings.seed)
