"""Join production, weather and GDP into the training table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.operators import decades
from harvestlens.operators.names import exclude_names
from harvestlens.operators.ranking import with_tile
from harvestlens.operators.reshape import union_with_tag
from harvestlens.operators.series import with_change, with_zscore
from harvestlens.operators.skew import repartition_by_size
from harvestlens.settings import INCOME_CLASSES, StudySettings

COUNTRY_YEAR = ["country", "year"]


class Panels(NamedTuple):
    """The four long-format tables. All but ``gdp`` have at most one row per series and year."""

    crops: DataFrame
    livestock: DataFrame
    weather: DataFrame
    gdp: DataFrame


def with_income_class(gdp: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add ``class``, the quintile of ``amount`` within each year. Null amounts rank lowest."""
    order_by = ["amount", "country", *tie_breakers]
    return with_tile(gdp, ["year"], order_by, len(INCOME_CLASSES), "class")


def select_study_production(
    crops: DataFrame, livestock: DataFrame, settings: StudySettings
) -> DataFrame:
    """Union crops and livestock, tagged by ``source``, dropping the excluded countries."""
    return union_with_tag(
        {
            "crops": exclude_names(crops, settings.excluded_from_crops),
            "livestock": exclude_names(livestock, settings.excluded_from_livestock),
        },
        "source",
    )


def select_study_gdp(gdp: DataFrame, settings: StudySettings) -> DataFrame:
    """Select the GDP rows to rank into income classes. Rows with a null country still count."""
    country = F.col("country")
    included = gdp.filter(country.isNull() | ~country.isin(*settings.excluded_from_gdp))
    return (
        included.filter(F.col("amount").isNotNull())
        if settings.drop_missing_gdp
        else included
    )


def pack_change_flags(production: DataFrame) -> DataFrame:
    """Bit-pack the ``change`` flags by country, item and decade, across all production sources.

    The window and the aggregation share one shuffle, which is the only shuffle of unaggregated
    production rows.
    """
    series_keys = ["country", "item"]
    flagged = with_change(
        repartition_by_size(production, *series_keys),
        [*series_keys, "source"],
        "production",
    )
    return decades.pack(flagged, series_keys, "change")


def join_weather_and_income(weather: DataFrame, gdp: DataFrame) -> DataFrame:
    """Inner join the rainfall ``zscore`` with each distinct income ``class`` by country and year.

    Both sides are shuffled by country once, and the join reuses that partitioning. Duplicate GDP
    rows are removed map-side, which bounds the number of rows shuffled per country.
    """
    classes = (
        with_income_class(gdp)
        .groupBy("country")
        .agg(F.collect_set(F.struct("year", "class")).alias("history"))
        .select("country", F.inline("history"))
    )
    joined = (
        with_zscore(weather, ["country"], "prcp")
        .join(decades.pack(classes, ["country"], "class").hint("merge"), "country")
        .filter("year BETWEEN decade AND decade + 9")
        .select("country", "decade", "year", "zscore", "class")
    )
    return decades.unpack_year_bits(joined, "class", INCOME_CLASSES)


def join_panels(changes: DataFrame, country_years: DataFrame) -> DataFrame:
    """Join the outputs of ``pack_change_flags`` and ``join_weather_and_income``.

    The result has no duplicates because neither input does. Both sides grow with the data, so
    neither is broadcast. Both come directly from a shuffle, which lets adaptive query execution
    split a skewed country (one with very many items) across several tasks.
    """
    joined = changes.join(country_years.hint("merge"), ["country", "decade"])
    transactions = decades.unpack_year_bits(joined, "change", (0, 1))
    return transactions.select("country", "year", "item", "change", "zscore", "class")


def assemble_transactions(panels: Panels, settings: StudySettings) -> DataFrame:
    """Build the training table, whose rows are called transactions."""
    return join_panels(
        pack_change_flags(
            select_study_production(panels.crops, panels.livestock, settings)
        ),
        join_weather_and_income(panels.weather, select_study_gdp(panels.gdp, settings)),
    )
