"""Production loss and recovery time after abnormal rainfall."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.operators.assemble import COUNTRY_YEAR, select_study_production
from harvestlens.operators.holdout import with_band
from harvestlens.operators.skew import prepare_shuffle_join_side
from harvestlens.plans.panels.income import gdp_quintiles_known
from harvestlens.plans.panels.production import SERIES_KEYS
from harvestlens.plans.weather.climate import precipitation_anomaly
from harvestlens.settings import DEFAULT_SETTINGS, PRODUCTION_SOURCES, StudySettings
from harvestlens.sources.inputs import read_table


def _find_declines(production: DataFrame) -> DataFrame:
    """Return each year-over-year decline with its relative ``loss`` and ``years`` to recovery."""

    def detect_decline(record: Column, index: Column) -> Column:
        previous = F.get("history", index - 1)
        year = record["year"]
        amount = record["production"]
        baseline = previous["production"]
        recovered_records = F.filter(
            "history", lambda x: (x["year"] > year) & (x["production"] >= baseline)
        )
        decline = F.struct(
            year.alias("year"),
            (1 - F.try_divide(amount, baseline)).alias("loss"),
            (F.get(recovered_records, 0)["year"] - year).alias("years"),
        )
        return F.when(
            (previous["year"] == year - 1) & (baseline > 0) & (amount < baseline),
            decline,
        )

    return (
        production.dropna()
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("year", "production"))).alias(
                "history"
            )
        )
        .select(
            "country",
            "item",
            F.inline(F.array_compact(F.transform("history", detect_decline))),
        )
    )


@job
def weather_shock_recovery(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute production loss and recovery time for weather shocks, by commodity and income class.

    A shock is a decline in a dry or wet year in a country with a known income class. It counts as
    ``recovered`` once production returns to the level of the year before, with no time limit.
    """
    tables = (read_table(spark, data_dir, name) for name in PRODUCTION_SOURCES)
    abnormal_years = with_band(precipitation_anomaly(spark, data_dir)).filter(
        "band IN ('dry', 'wet')"
    )
    income_classes = gdp_quintiles_known(spark, data_dir).select(*COUNTRY_YEAR, "class")
    exposed_country_years = income_classes.join(
        abnormal_years.hint("merge"), COUNTRY_YEAR, "left_semi"
    )
    return (
        _find_declines(select_study_production(*tables, settings))
        .join(prepare_shuffle_join_side(exposed_country_years), COUNTRY_YEAR)
        .groupBy("item", "class")
        .agg(
            F.count("*").alias("shocks"),
            F.avg("loss").alias("mean_loss"),
            F.count("years").alias("recovered"),
            F.avg("years").alias("mean_years"),
        )
    )
