"""Jobs that unpivot the wide downloads (one column per year) into long tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.cells import parse_numeric_cell
from harvestlens.operators.names import NameHarmonizer
from harvestlens.operators.reshape import (
    deduplicate_keep_first,
    pack_years,
    union_with_tag,
    unpivot_years,
    with_line_numbers,
)
from harvestlens.session import write_concurrently
from harvestlens.settings import GDP_YEARS, PRODUCTION_ELEMENT, PRODUCTION_YEARS
from harvestlens.sources.inputs import read_raw_table, read_table, repartition_if_needed
from harvestlens.sources.outputs import Outputs


@dataclass(frozen=True)
class DownloadSpec:
    """Column layout of a wide source table and its long-format output."""

    table: str
    years: range
    labels: tuple[str, ...]
    long_keys: tuple[str, ...]
    value: str

    def pack(self, wide_df: DataFrame) -> DataFrame:
        """Pack the year columns into a ``cells`` array, keeping ``src_order`` and the labels."""
        packed_df = pack_years(wide_df, self.years, ["src_order", *self.labels])
        return packed_df.withColumn("src_order", F.col("src_order").cast("bigint"))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and pack the table, using line numbers for ``src_order`` if it is missing."""
        wide_df = read_raw_table(spark, data_dir, self.table)
        if "src_order" not in map(str.lower, wide_df.columns):
            wide_df = with_line_numbers(wide_df, "src_order")
        return repartition_if_needed(self.pack(wide_df), "src_order")

    def series(self, packed_df: DataFrame) -> DataFrame:
        """Filter to production rows and deduplicate them, if the table has an ``element`` column.

        All years of a row are kept or dropped together, so deduplication runs before the
        unpivot multiplies the row count.
        """
        if "element" not in self.labels:
            return packed_df
        production = packed_df.filter(F.col("element") == PRODUCTION_ELEMENT)
        return deduplicate_keep_first(
            production.drop("unit", "element"), ["country", "item"], "src_order"
        )

    def figures(self, packed_df: DataFrame) -> DataFrame:
        """Unpivot each packed row by ``year`` and parse the cells. Non-numeric cells become null."""
        cells = unpivot_years(packed_df, self.years)
        return cells.withColumn(self.value, parse_numeric_cell(F.col("cell"))).drop(
            "cell"
        )

    def to_long(self, packed_df: DataFrame) -> DataFrame:
        """Convert the packed table to long format."""
        return self.figures(self.series(packed_df)).select(*self.long_keys, self.value)


def _production_download_spec(table: str) -> DownloadSpec:
    labels = ("country", "item", "unit", "element")
    return DownloadSpec(
        table, PRODUCTION_YEARS, labels, ("country", "year", "item"), "production"
    )


DOWNLOAD_SPECS = {
    "crops": _production_download_spec("crops_raw"),
    "livestock": _production_download_spec("livestock_raw"),
    "gdp": DownloadSpec(
        "gdp_raw", GDP_YEARS, ("country",), ("country", "year"), "amount"
    ),
}


def read_harmonizer(spark: SparkSession, data_dir: str) -> NameHarmonizer:
    """Build a harmonizer from the country spelling rules and aliases in ``data_dir``."""
    return NameHarmonizer(
        read_table(spark, data_dir, "name_rules"),
        read_table(spark, data_dir, "country_aliases"),
    )


def read_harmonized_panel(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read one download in long format with canonical country names."""
    spec = DOWNLOAD_SPECS[source]
    return spec.to_long(read_harmonizer(spark, data_dir)(spec.read(spark, data_dir)))


def read_downloads(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all three downloads as packed tables, keyed by source."""
    return write_concurrently(
        spark,
        lambda source: DOWNLOAD_SPECS[source].read(spark, data_dir),
        DOWNLOAD_SPECS,
    )


def _reshape(
    spark: SparkSession, data_dir: str, output_dir: str | None, source: str
) -> DataFrame:
    spec = DOWNLOAD_SPECS[source]
    long_df = spec.to_long(spec.read(spark, data_dir))
    return Outputs(spark, output_dir).publish(source, long_df)


@job
def reshape_crops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshape the crop download into one row per country, year and item.

    Only production values are kept. Series are deduplicated by country and item, keeping the first
    in source order. Non-numeric cells become null. Overwrites the ``crops`` table and its CSV
    export.
    """
    return _reshape(spark, data_dir, output_dir, "crops")


@job
def reshape_livestock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshape the livestock download into one row per country, year and item.

    Uses the same rules as ``reshape_crops``. Overwrites the ``livestock`` table and its CSV export.
    """
    return _reshape(spark, data_dir, output_dir, "livestock")


@job
def reshape_gdp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshape the per-capita GDP download into one row per listed country and year.

    Countries are not deduplicated. Overwrites the ``gdp`` table and its CSV export.
    """
    return _reshape(spark, data_dir, output_dir, "gdp")


@job
def harmonize_panels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshape all three downloads with canonical country names so that they can be joined.

    Names are harmonized first, so production series that map to the same country and item are
    deduplicated. Overwrites the ``crops``, ``livestock`` and ``gdp`` tables and returns their union.
    """
    outputs = Outputs(spark, output_dir)
    harmonized_dfs = read_harmonizer(spark, data_dir).together(
        read_downloads(spark, data_dir)
    )

    def write_panel(source: str) -> DataFrame:
        panel = outputs.table(source).replace(
            DOWNLOAD_SPECS[source].to_long(harmonized_dfs[source])
        )
        item = F.col("item") if "item" in panel.columns else F.lit(None).cast("string")
        value = F.col(DOWNLOAD_SPECS[source].value)
        return panel.select("country", "year", item.alias("item"), value.alias("value"))

    return union_with_tag(
        write_concurrently(spark, write_panel, DOWNLOAD_SPECS), "source"
    )
