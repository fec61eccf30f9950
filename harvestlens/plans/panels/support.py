"""Minimum-support checks for commodities, and audits of rows dropped by exclusions and joins."""

from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.operators import decades
from harvestlens.operators.assemble import (
    COUNTRY_YEAR,
    Panels,
    assemble_transactions,
    join_weather_and_income,
    join_panels,
    pack_change_flags,
    select_study_gdp,
    select_study_production,
)
from harvestlens.operators.reshape import union_with_tag
from harvestlens.operators.skew import prepare_shuffle_join_side
from harvestlens.operators.support import (
    is_eligible,
    compute_majority_classes,
    find_rejected_items,
    compute_support,
)
from harvestlens.plans.panels.production import SERIES_KEYS, read_production
from harvestlens.plans.panels.transactions import read_panels, training_transactions
from harvestlens.settings import DEFAULT_SETTINGS, StudySettings
from harvestlens.sources.folders import materialize
from harvestlens.sources.inputs import read_table

# Support thresholds for the sweep, which evaluates every combination.
SWEPT_MIN_COUNTRIES = (1, 10, 25, 50, 100)
SWEPT_MIN_TRANSACTIONS = (1, 250, 500, 1000, 2000)


def get_candidate_items(panels: Panels, settings: StudySettings) -> DataFrame:
    """Return the distinct items across both production tables after dropping excluded countries."""
    return (
        select_study_production(panels.crops, panels.livestock, settings)
        .select("item")
        .distinct()
    )


@job
def item_universe(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every commodity that the study considers, before any join or support threshold."""
    return get_candidate_items(read_panels(spark, data_dir), settings)


@job
def item_support(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the eligible commodities: those with enough countries and transactions to fit a model."""
    return compute_support(training_transactions(spark, data_dir, settings)).filter(
        is_eligible(settings)
    )


@job
def insufficient_items(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the commodities with insufficient support, including those with no training rows."""
    panels = read_panels(spark, data_dir)
    support_counts = compute_support(assemble_transactions(panels, settings))
    return find_rejected_items(
        get_candidate_items(panels, settings), support_counts, settings
    )


@job
def join_loss_audit(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count production rows by join outcome: excluded, matched, or missing weather, GDP or both."""
    weather, gdp = (read_table(spark, data_dir, name) for name in ("weather", "gdp"))
    tables = {
        "weather": weather.select(*COUNTRY_YEAR),
        "gdp": select_study_gdp(gdp, settings).select(*COUNTRY_YEAR),
    }
    year_bit = decades.year_bit()
    coverage = (
        union_with_tag(tables, "table")
        .groupBy("country", decades.decade())
        .agg(
            *(
                F.bit_or(F.when(F.col("table") == name, year_bit)).alias(name)
                for name in tables
            )
        )
    )
    production_years = (
        read_production(spark, data_dir)
        .groupBy(*SERIES_KEYS, decades.decade())
        .agg(F.bit_or(year_bit).alias("years"))
    )

    # These columns are year bitmasks. Each expression selects the years counted under its outcome.
    outcome_masks = {
        "row_count": "years",
        "excluded": "years & ~studied",
        "matched": "studied & weather & gdp",
        "no_weather": "studied & ~weather & gdp",
        "no_gdp": "studied & weather & ~gdp",
        "neither": "studied & ~weather & ~gdp",
    }
    country = F.col("country")
    is_excluded = country.isNull() | F.when(
        F.col("source") == "crops", country.isin(*settings.excluded_from_crops)
    ).otherwise(country.isin(*settings.excluded_from_livestock))
    return (
        production_years.join(
            prepare_shuffle_join_side(coverage), ["country", "decade"], "left"
        )
        .fillna(0, list(tables))
        .withColumn("studied", F.when(is_excluded, 0).otherwise(F.col("years")))
        .groupBy("source", "item")
        .agg(
            *(
                F.sum(F.bit_count(F.expr(mask))).alias(outcome)
                for outcome, mask in outcome_masks.items()
            )
        )
    )


@job
def exclusion_effect(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare support and baseline accuracy across three exclusion scenarios for territorial change.

    Countries in ``settings.excluded_from_crops`` are kept everywhere ('none'), dropped from crops
    only ('crops'), or dropped from crops, livestock and the GDP ranking ('all').
    """
    panels = read_panels(spark, data_dir)
    production = read_production(spark, data_dir)
    excluded_countries = settings.excluded_from_crops
    is_excluded = F.col("country").isin(*excluded_countries)

    def build_weather_income(gdp_exclusions: tuple[str, ...]) -> DataFrame:
        gdp = select_study_gdp(
            panels.gdp, replace(settings, excluded_from_gdp=gdp_exclusions)
        )
        return join_weather_and_income(panels.weather, gdp)

    # Materialize for reuse: all scenarios share the other countries' flags, and two share the classes.
    shared_flags = materialize(pack_change_flags(production.filter(~is_excluded)))
    weather_income = materialize(build_weather_income(()))

    def build_scenario(include_filter: Column) -> DataFrame:
        return join_panels(
            shared_flags.unionByName(
                pack_change_flags(production.filter(include_filter))
            ),
            weather_income,
        )

    scenarios = {
        "none": build_scenario(is_excluded),
        "crops": build_scenario(is_excluded & (F.col("source") == "livestock")),
        "all": join_panels(shared_flags, build_weather_income(excluded_countries)),
    }
    baselines = {
        name: compute_majority_classes(transactions)
        for name, transactions in scenarios.items()
    }
    return union_with_tag(baselines, "scenario").filter(is_eligible(settings))


@job
def support_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sweep both support thresholds to compare commodity coverage against inflated accuracy.

    Class imbalance inflates accuracy for commodities with few producers. ``best_share`` and
    ``mean_share`` are the maximum and mean majority-class share of those meeting both thresholds.
    """
    threshold_cols = ["min_countries", "min_transactions"]
    threshold_grid = F.inline(
        F.array(
            *(
                F.struct(
                    *(
                        F.lit(value).alias(name)
                        for name, value in zip(threshold_cols, pair)
                    )
                )
                for pair in product(SWEPT_MIN_COUNTRIES, SWEPT_MIN_TRANSACTIONS)
            )
        )
    )
    eligible_items = (
        compute_majority_classes(training_transactions(spark, data_dir, settings))
        .select("*", threshold_grid)
        .filter("countries >= min_countries AND transactions >= min_transactions")
    )
    # Placeholder rows with a null item keep each threshold pair in the result, even if no item meets it.
    placeholders = spark.range(1, numPartitions=1).select(threshold_grid)
    return (
        eligible_items.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*threshold_cols)
        .agg(
            F.count("item").alias("item_count"),
            F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
            F.max("majority_share").alias("best_share"),
            F.avg("majority_share").alias("mean_share"),
        )
    )
