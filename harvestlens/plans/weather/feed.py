"""Transformations and coverage metrics for the feed of yearly station summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.statistics import distinct_sketch
from harvestlens.operators.observations import (
    STATION_DATE,
    is_requested,
    is_usable,
    station_means,
    yearly_weather,
)
from harvestlens.operators.skew import lookup_join
from harvestlens.settings import WEATHER_MEASURES
from harvestlens.sources.inputs import read_table

# Accuracy for percentile_approx: the maximum relative rank error per location is 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def _read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "station_readings"),
        read_table(spark, data_dir, "location_codes"),
    )


def read_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``code``, ``station``, ``year`` and ``value`` for each non-null rainfall reading."""
    return (
        read_table(spark, data_dir, "station_readings")
        .filter(
            (F.col("datatype") == WEATHER_MEASURES["prcp"]) & F.col("value").isNotNull()
        )
        .select("code", "station", F.year("date").alias("year"), "value")
    )


@job
def requested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the study's measures, dates and locations, and add country and year."""
    readings_df, locations_df = _read_feed(spark, data_dir)
    return lookup_join(
        readings_df.filter(is_requested()), locations_df, ["code"]
    ).select(
        "country", *STATION_DATE, F.year("date").alias("year"), "datatype", "value"
    )


@job
def pivot_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's yearly temperature and rainfall into columns, averaging duplicates."""
    readings_df, locations_df = _read_feed(spark, data_dir)
    return lookup_join(
        station_means(readings_df.filter(is_requested())), locations_df, ["code"]
    ).select("country", *STATION_DATE, *WEATHER_MEASURES)


@job
def country_year_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean temperature and rainfall for countries that report both."""
    return yearly_weather(*_read_feed(spark, data_dir))


@job
def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which locations have usable readings and why the others are excluded.

    ``status`` is 'unlisted' for a code without a country, 'no_data' for one without a usable
    reading, 'one_measure' if it lacks temperature or rainfall, and otherwise 'usable'.
    """
    readings_df, locations_df = _read_feed(spark, data_dir)
    # Null out unusable readings instead of dropping them, so their code stays in the output.
    detail_cols = {
        "station": F.col("station"),
        "datatype": F.col("datatype"),
        "year": F.year("date"),
    }
    masked_df = readings_df.withColumns(
        {name: F.when(is_usable(), c) for name, c in detail_cols.items()}
    )
    year_count_cols = {
        f"{measure}_years": datatype for measure, datatype in WEATHER_MEASURES.items()
    }
    coverage_df = (
        masked_df.groupingSets(
            [["code", "station"], ["code", "datatype", "year"]], "code", *detail_cols
        )
        .count()
        .groupBy("code")
        .agg(
            F.count("station").alias("stations"),
            *(
                F.count_if(F.col("datatype") == datatype).alias(c)
                for c, datatype in year_count_cols.items()
            ),
        )
    )
    status = (
        F.when(F.col("country").isNull(), "unlisted")
        .when(F.col("stations") == 0, "no_data")
        .when(F.least(*year_count_cols) == 0, "one_measure")
        .otherwise("usable")
    )
    return (
        locations_df.join(coverage_df, "code", "full")
        .fillna(0, ["stations", *year_count_cols])
        .select("code", "country", "stations", *year_count_cols, status.alias("status"))
    )


@job
def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and location counts for each datatype, per decade and overall.

    The overall row has a null ``decade``. It merges the per-decade HyperLogLog sketches, so the
    feed is scanned only once.
    """
    decade = F.year("date") - F.pmod(F.year("date"), F.lit(10))
    sketches_df = (
        read_table(spark, data_dir, "station_readings")
        .filter(F.col("value").isNotNull())
        .groupBy("datatype", decade.alias("decade"))
        .agg(
            F.count("*").alias("readings"),
            distinct_sketch("station").alias("stations"),
            distinct_sketch("code").alias("locations"),
        )
    )
    return sketches_df.groupingSets(
        [["datatype", "decade"], ["datatype"]], "datatype", "decade"
    ).agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations"),
        F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("locations"),
    )


@job
def approx_rainfall_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's 10th, 50th and 90th percentile of station rainfall."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        read_rainfall(spark, data_dir)
        .groupBy("code")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
