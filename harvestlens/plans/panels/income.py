"""Income classes: the quintiles of per-capita GDP in each year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.features import income_class_name
from harvestlens.operators.assemble import COUNTRY_YEAR, with_income_class
from harvestlens.operators.series import year_ordered_window
from harvestlens.settings import INCOME_CLASSES
from harvestlens.sources.folders import materialize
from harvestlens.sources.inputs import read_table

# Accuracy for percentile_approx: the maximum relative rank error within a year is 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def with_income(gdp: DataFrame) -> DataFrame:
    """Add each row's income ``class`` within its year, and the class name as ``income``."""
    return with_income_class(gdp).withColumn(
        "income", income_class_name(F.col("class"))
    )


@job
def gdp_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every GDP row with its quintile in that year and the name of that income class.

    These are the labels of the training table. Missing amounts rank lowest, and ties are broken
    by country. Quintile boundaries are exact regardless of the number of rows per year.
    """
    return with_income(read_table(spark, data_dir, "gdp"))


@job
def gdp_quintiles_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label only country-years with known GDP, so missing amounts are not ranked as poorest.

    Country-years are deduplicated by keeping the maximum amount.
    """
    known_gdp = read_table(spark, data_dir, "gdp").dropna(subset=["country", "amount"])
    deduplicated = known_gdp.groupBy(*COUNTRY_YEAR).agg(F.max("amount").alias("amount"))
    return with_income(materialize(deduplicated))


@job
def income_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries' transitions between known income classes in consecutive calendar years.

    ``share`` is the fraction of the year's transitions from ``from_class`` that end in ``to_class``.
    """
    country_window = year_ordered_window(["country"])
    prev_year_class = F.when(
        F.lag("year").over(country_window) + 1 == F.col("year"),
        F.lag("class").over(country_window),
    )
    transitions = (
        gdp_quintiles_known(spark, data_dir)
        .select(
            "year",
            prev_year_class.alias("from_class"),
            F.col("class").alias("to_class"),
        )
        .filter(F.col("from_class").isNotNull())
        .groupBy("year", "from_class", "to_class")
        .agg(F.count("*").alias("countries"))
    )
    from_class_total = F.sum("countries").over(Window.partitionBy("year", "from_class"))
    return transitions.withColumn("share", F.col("countries") / from_class_total)


@job
def approx_gdp_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's upper bounds for classes 1 to 4 from known amounts, without a sort."""
    percentiles = [label / len(INCOME_CLASSES) for label in INCOME_CLASSES[:-1]]
    yearly_bounds = (
        read_table(spark, data_dir, "gdp")
        .filter(F.col("amount").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("known_amounts"),
            F.percentile_approx("amount", percentiles, _QUANTILE_ACCURACY).alias(
                "limits"
            ),
        )
    )
    return yearly_bounds.select(
        "*", F.posexplode("limits").alias("index", "upper_limit")
    ).select(
        "year", (F.col("index") + 1).alias("class"), "known_amounts", "upper_limit"
    )
