"""Features and summaries of the crop and livestock production tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.statistics import distinct_sketch
from harvestlens.operators import decades
from harvestlens.operators.names import exclude_names
from harvestlens.operators.reshape import union_with_tag
from harvestlens.operators.series import (
    year_ordered_window,
    compute_trends,
    with_change,
    with_zscore,
)
from harvestlens.operators.skew import repartition_by_size
from harvestlens.settings import DEFAULT_SETTINGS, PRODUCTION_SOURCES, StudySettings
from harvestlens.sources.inputs import read_table

SERIES_KEYS = ["source", "country", "item"]


def read_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both production tables, tagging each row with its ``source``."""
    return union_with_tag(
        {name: read_table(spark, data_dir, name) for name in PRODUCTION_SOURCES},
        "source",
    )


def _with_features(production: DataFrame) -> DataFrame:
    series_keys = ["country", "item"]
    flagged = with_change(
        repartition_by_size(production, *series_keys), series_keys, "production"
    )
    return with_zscore(flagged, series_keys, "production")


@job
def crop_features(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the change flag and the full-series z-score to crop production.

    Countries whose territory changed are excluded.
    """
    crops = read_table(spark, data_dir, "crops")
    return _with_features(exclude_names(crops, settings.excluded_from_crops))


@job
def livestock_features(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the change flag and the full-series z-score to livestock production."""
    livestock = read_table(spark, data_dir, "livestock")
    return _with_features(exclude_names(livestock, settings.excluded_from_livestock))


@job
def production_trends(
    spark: SparkSession, data_dir: str, min_years: int = 10
) -> DataFrame:
    """Fit a linear trend to the production series of each country and commodity.

    These trends are why the study uses the direction of change rather than production levels.
    """
    production = read_production(spark, data_dir).dropna(subset=SERIES_KEYS)
    r_squared = F.col("correlation") * F.col("correlation")
    return compute_trends(production, SERIES_KEYS, "production", min_years).select(
        *SERIES_KEYS, "years", "slope", r_squared.alias("r_squared")
    )


@job
def territorial_breaks(
    spark: SparkSession, data_dir: str, min_series: int = 3
) -> DataFrame:
    """Find the years in which most of a country's production series halve or double together.

    Such structural breaks suggest a border change rather than weather, so these countries are
    candidates for the exclusion lists.
    """
    production = F.col("production")
    series_window = year_ordered_window(SERIES_KEYS)
    prev_year_production = F.when(
        F.lag("year").over(series_window) + 1 == F.col("year"),
        F.lag(production).over(series_window),
    )
    positive_production = (
        read_production(spark, data_dir)
        .dropna(subset=SERIES_KEYS)
        .filter(production > 0)
    )

    def count_breaks(year_offset: int) -> Column:
        in_year = F.pmod("year", 10) == year_offset
        previous = F.col("before")
        return F.struct(
            F.max(F.when(in_year, F.col("year"))).alias("year"),
            F.count_if(in_year).alias("series"),
            F.count_if(in_year & (2 * production <= previous)).alias("halved"),
            F.count_if(in_year & (production >= 2 * previous)).alias("doubled"),
        )

    # Aggregate by decade so each task holds a tenth as many grouping keys.
    break_counts = (
        repartition_by_size(positive_production, "country", "item")
        .withColumn("before", prev_year_production)
        .filter(F.col("before").isNotNull())
        .groupBy("country", decades.decade())
        .agg(F.array(*map(count_breaks, range(10))).alias("years"))
        .select("country", F.inline("years"))
    )
    num_series = F.col("series")
    return break_counts.filter(
        (num_series >= min_series) & (2 * F.greatest("halved", "doubled") > num_series)
    )


@job
def approx_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct country and country-year counts per commodity in one pass, with no join."""
    return (
        read_production(spark, data_dir)
        .dropna(subset=["country", "item", "production"])
        .groupBy("item")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(distinct_sketch("country")).alias("countries"),
            F.hll_sketch_estimate(distinct_sketch("country", "year")).alias(
                "country_years"
            ),
        )
    )
