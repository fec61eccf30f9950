"""Station outlier detection and yearly means that are robust to stations opening or closing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.operators.backfitting import fit_adjusted_levels
from harvestlens.operators.ranking import with_median_and_spread
from harvestlens.operators.series import full_series_window, with_zscore
from harvestlens.plans.weather.feed import read_rainfall
from harvestlens.settings import WEATHER_MEASURES
from harvestlens.sources.inputs import read_table

# Compare scores at six decimal places, so floating-point error cannot push one over the threshold.
_SCORE_TOLERANCE = 5e-7


@job
def station_based_anomaly(
    spark: SparkSession, data_dir: str, min_years: int = 10
) -> DataFrame:
    """Average station-level rainfall z-scores per country and year.

    Adding a high-rainfall station raises the raw mean in millimetres even if the weather is the
    same. Averaging z-scores avoids this. Stations with a short or constant history are excluded.
    """
    station_keys = ["code", "station"]
    rainfall_df = read_rainfall(spark, data_dir)
    station_year_df = rainfall_df.groupBy(*station_keys, "year").agg(
        F.avg("value").alias("mm")
    )
    station_window = full_series_window(station_keys)
    # Round so that floating-point error from averaging duplicates does not count as variation.
    min_mm, max_mm = (
        F.round(agg_fn("mm").over(station_window), 6) for agg_fn in (F.min, F.max)
    )
    is_informative = (F.count("*").over(station_window) >= min_years) & (
        min_mm < max_mm
    )
    location_year_df = (
        with_zscore(
            station_year_df.withColumn("informative", is_informative),
            station_keys,
            "mm",
        )
        .filter("informative")
        .groupBy("code", "year")
        .agg(F.count("*").alias("stations"), F.sum("zscore").alias("total"))
    )
    return (
        location_year_df.join(read_table(spark, data_dir, "location_codes"), "code")
        .groupBy("country", "year")
        .agg(
            F.sum("stations").alias("stations"),
            (F.sum("total") / F.sum("stations")).alias("anomaly"),
        )
    )


@job
def station_outliers(
    spark: SparkSession, data_dir: str, min_readings: int = 10, max_score: float = 10.0
) -> DataFrame:
    """Find outliers in each station's readings, such as values with a misplaced decimal point.

    ``score`` is the deviation from the station's median divided by its median absolute deviation
    (MAD). Unlike the standard deviation, both statistics are robust to outliers.
    """
    columns = ["code", "station", "date", "datatype", "value"]
    readings_df = (
        read_table(spark, data_dir, "station_readings")
        .filter(F.col("datatype").isin(*WEATHER_MEASURES.values()))
        .select(*columns)
    )
    score = F.try_divide(F.col("value") - F.col("median"), F.col("spread"))
    return (
        with_median_and_spread(readings_df, ["code", "station", "datatype"], "value")
        .filter(F.col("group_rows") >= min_readings)
        .select(*columns, "median", score.alias("score"))
        .filter(F.abs("score") >= max_score + _SCORE_TOLERANCE)
    )


@job
def station_adjusted_rainfall(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Estimate each location's yearly rainfall, adjusted for changes in the reporting stations.

    Each station's value is modelled as a location-year level plus a fixed station offset.
    ``adjusted_prcp`` is the fitted level and ``plain_prcp`` is the unadjusted mean.
    """
    levels_df = fit_adjusted_levels(
        read_rainfall(spark, data_dir), "code", "station", "value", sweeps
    )
    return levels_df.withColumnsRenamed(
        {"members": "stations", "plain": "plain_prcp", "level": "adjusted_prcp"}
    )
