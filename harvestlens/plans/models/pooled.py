"""Pooled Naive Bayes model that predicts a country-year's income class from all commodities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.features import RAINFALL_BANDS, income_class_name
from harvestlens.operators import decades, token_bayes
from harvestlens.operators.assemble import COUNTRY_YEAR
from harvestlens.operators.holdout import with_band
from harvestlens.operators.series import with_change
from harvestlens.operators.skew import repartition_by_size, lookup_join
from harvestlens.operators.support import filter_eligible_rows
from harvestlens.plans.models.backtest import in_training_years
from harvestlens.plans.panels.income import gdp_quintiles_known
from harvestlens.plans.panels.production import SERIES_KEYS, read_production
from harvestlens.plans.panels.transactions import training_transactions
from harvestlens.plans.weather.climate import precipitation_anomaly
from harvestlens.settings import (
    DEFAULT_SETTINGS,
    GDP_YEARS,
    INCOME_CLASSES,
    StudySettings,
)
from harvestlens.sources.folders import materialize
from harvestlens.sources.inputs import read_table
from harvestlens.sources.outputs import Outputs

_NUM_CLASSES = len(INCOME_CLASSES)
_COUNTRY_DECADE = ["country", "decade"]


def _with_token(harvests: DataFrame) -> DataFrame:
    return harvests.withColumn("token", F.concat_ws(" ", "change", "band", "item"))


def build_harvest_evidence(transactions: DataFrame) -> DataFrame:
    """Return the distinct (change, rainfall band, item) tokens for each country-year.

    If the input has a ``class`` column, each token gets the minimum class of its country-year. No
    join is needed, because every harvest already appears with every class of its country-year.
    """
    label_aggs = (
        [F.min("class").alias("class")] if "class" in transactions.columns else []
    )
    grouped = _with_token(with_band(transactions)).groupBy(*COUNTRY_YEAR, "token")
    return grouped.agg(F.lit(1.0).alias("weight"), *label_aggs)


@job
def pooled_income_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit one model on all eligible commodities and classify country-years in the test period.

    Each country-year is treated as a document with its harvests as tokens. Unlike voting, this
    weights each commodity by how informative it is. Overwrites the ``pooled_model`` table, which
    ``token_bayes.predict`` can apply to any other output of ``build_harvest_evidence``.
    """
    eligible = filter_eligible_rows(
        training_transactions(spark, data_dir, settings), settings
    )
    evidence = build_harvest_evidence(eligible)
    is_training = in_training_years(settings)
    model = token_bayes.fit(
        evidence.filter(is_training), COUNTRY_YEAR, _NUM_CLASSES, settings.smoothing
    )
    saved_model = Outputs(spark, output_dir).table("pooled_model").replace(model)
    test_evidence = evidence.filter(~is_training)
    example_keys = [*COUNTRY_YEAR, "class"]
    return token_bayes.predict(
        test_evidence, saved_model, example_keys, _NUM_CLASSES
    ).drop("probability")


def _build_neighbour_evidence(labels: DataFrame) -> DataFrame:
    """Build tokens for each country-year's previous and next known class, where available."""
    neighbour_tokens = (
        F.concat(F.lit(f"{side} "), side) for side in ("before", "after")
    )
    token = F.explode(F.array(*neighbour_tokens)).alias("token")
    weight = F.lit(1.0).alias("weight")
    return labels.select("example", "class", token, weight).filter(
        F.col("token").isNotNull()
    )


def all_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all production in the GDP period, with or without weather, packed by decade.

    ``change`` and ``band`` are bitmasks with one bit per year and value. No downstream step requires
    partitioning by country and decade, so AQE can split skewed join partitions.
    """
    production = read_production(spark, data_dir).filter(F.col("country").isNotNull())
    flagged = with_change(
        repartition_by_size(production, "country", "item"), SERIES_KEYS, "production"
    )
    in_period = F.col("year").between(GDP_YEARS[0], GDP_YEARS[-1])
    changes = decades.pack(flagged.filter(in_period), ["country", "item"], "change")
    rainfall = with_band(precipitation_anomaly(spark, data_dir)).filter(in_period)
    band_index = (
        F.array_position(F.lit(list(RAINFALL_BANDS)), F.col("band")) - 1
    ).cast("int")
    bands = decades.pack(rainfall.withColumn("band", band_index), ["country"], "band")
    return changes.join(bands.hint("merge"), _COUNTRY_DECADE, "left")


def _unpack_harvests(harvests: DataFrame) -> DataFrame:
    """Unpack the output of ``all_harvests`` to one row per ``year`` and distinct ``token``."""
    band_cases = (
        F.when(F.col("band").bitwiseAND(decades.year_bit(str(band_index))) != 0, band)
        for band_index, band in enumerate(RAINFALL_BANDS)
    )
    yearly = decades.unpack_year_bits(
        decades.explode_decade(harvests), "change", (0, 1)
    )
    return _with_token(
        yearly.withColumn("band", F.coalesce(*band_cases, F.lit("unknown")))
    )


def _build_country_years(
    spark: SparkSession, data_dir: str, harvests: DataFrame
) -> DataFrame:
    """Build a ``years`` map per country and decade, covering years with a GDP row or a harvest.

    Each year maps to a unique ``example`` ID, its known ``class``, its ``harvests`` count, and
    the country's nearest known class ``before`` and ``after`` that year.
    """
    gdp = read_table(spark, data_dir, "gdp")
    year = F.col("year")
    missing_gdp = (
        gdp.filter(F.col("amount").isNull() | F.isnan("amount"))
        .select(*COUNTRY_YEAR)
        .dropna()
    )
    known_classes = gdp_quintiles_known(spark, data_dir).select(*COUNTRY_YEAR, "class")
    counts_array = F.array(
        *(F.count_if(year == F.col("decade") + offset) for offset in range(10))
    )
    packed_counts = (
        _unpack_harvests(harvests)
        .groupBy(*_COUNTRY_DECADE)
        .agg(counts_array.alias("counts"))
    )
    yearly_counts = decades.explode_decade(packed_counts).select(
        *COUNTRY_YEAR, F.col("counts")[F.pmod(year, 10)].alias("harvests")
    )
    country_years = known_classes.unionByName(
        missing_gdp, allowMissingColumns=True
    ).unionByName(yearly_counts.filter(F.col("harvests") > 0), allowMissingColumns=True)
    preceding_window = Window.partitionBy("country").rowsBetween(
        Window.unboundedPreceding, -1
    )
    nearest_classes = {
        side: F.last("class", ignorenulls=True).over(
            preceding_window.orderBy(sort_order("year"))
        )
        for side, sort_order in (("before", F.asc), ("after", F.desc))
    }
    map_entry = F.struct(
        year, F.struct("example", "class", "harvests", *nearest_classes)
    )
    return materialize(
        repartition_by_size(materialize(country_years), "country")
        .groupBy(*COUNTRY_YEAR)
        .agg(F.max("class").alias("class"), F.max("harvests").alias("harvests"))
        .withColumns(nearest_classes)
        .withColumn("example", F.monotonically_increasing_id())
        .groupBy("country", decades.decade())
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("years"))
    )


@job
def missing_income_labels(
    spark: SparkSession,
    data_dir: str,
    smoothing: float = DEFAULT_SETTINGS.smoothing,
    tolerance: float = 0.001,
) -> DataFrame:
    """Impute the income class of country-years with a missing GDP amount or no GDP row.

    The training table ranks the former as poorest and drops the latter. This job uses self-training:
    it fits a model on the labelled country-years, using their harvests and the country's nearest
    other known classes as features. It then labels the rest and refits on known and predicted labels
    until the fraction that changes is at most ``tolerance``. There is no iteration limit.
    ``probability`` is the final model's confidence in the predicted ``class``.

    Every country-year from 1968 to 2016 with production gets a class, with or without weather, and
    no country is excluded. A country-year in the GDP table stays null only if it has no production
    and its country has no known class in any year.
    """
    harvests = materialize(all_harvests(spark, data_dir))
    country_years = _build_country_years(spark, data_dir, harvests)
    labels = country_years.select("country", F.explode("years").alias("year", "label"))
    labels = labels.select(*COUNTRY_YEAR, "label.*")
    # Harvests in a country-year are strongly correlated, so normalise their weights to sum to 1.
    harvest_evidence = (
        _unpack_harvests(lookup_join(harvests, country_years, _COUNTRY_DECADE))
        .withColumn("label", F.col("years")[F.col("year")])
        .selectExpr(
            "label.example", "label.class", "token", "1 / label.harvests AS weight"
        )
    )
    evidence = _build_neighbour_evidence(labels).unionByName(harvest_evidence)
    predictions = token_bayes.self_train(
        evidence, labels, ["example"], _NUM_CLASSES, smoothing, tolerance
    )
    unlabelled = labels.filter(F.col("class").isNull()).select(*COUNTRY_YEAR, "example")
    return unlabelled.join(predictions, "example", "left").select(
        *COUNTRY_YEAR,
        "class",
        income_class_name(F.col("class")).alias("income"),
        "probability",
    )
