"""Streaming jobs for wide- and long-format production data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from harvestlens.catalog import job
from harvestlens.functions.features import change_flag
from harvestlens.operators.assemble import (
    COUNTRY_YEAR,
    select_study_gdp,
    select_study_production,
)
from harvestlens.operators.reshape import union_with_tag, find_year_columns
from harvestlens.operators.skew import Lookup, lookup_join
from harvestlens.operators.support import is_eligible
from harvestlens.plans.downloads.reshape import DOWNLOAD_SPECS, DownloadSpec
from harvestlens.plans.panels.production import SERIES_KEYS
from harvestlens.settings import DEFAULT_SETTINGS, PRODUCTION_SOURCES, StudySettings
from harvestlens.sources import schemas
from harvestlens.sources.folders import find_first_data_file
from harvestlens.sources.inputs import locate_table, read_raw_table, require_columns
from harvestlens.sources.upserts import UpsertTable
from harvestlens.streaming.histories import build_histories, with_ingestion_metadata
from harvestlens.streaming.runner import (
    CATCH_UP,
    StreamOptions,
    StreamRun,
    current_batch_timestamp,
)


def _read_download_stream(
    run: StreamRun, data_dir: str, spec: DownloadSpec
) -> DataFrame:
    """Read a wide table as a stream, packing its year columns into a ``cells`` array.

    The schema declares each year column under its name in the existing files, plus the ``1961``
    and ``y1961`` forms for future files. Fails if existing files lack a year or label column.
    """
    spark = run.outputs.spark
    label_cols = ["src_order", *spec.labels]
    year_aliases = [{f"y{year}", f"{year}"} for year in spec.years]
    types = {field.name: field.dataType for field in schemas.TABLES[spec.table]}
    file_format, path = locate_table(spark, data_dir, spec.table)
    if file_format == "parquet" and find_first_data_file(spark, path):
        require_columns(spark, path, label_cols)
        file_schema = read_raw_table(spark, data_dir, spec.table).schema
        types |= {field.name.lower(): field.dataType for field in file_schema}
        for aliases, name in zip(
            year_aliases, find_year_columns(file_schema.names, spec.years)
        ):
            aliases.add(name.lower())

    columns = [*label_cols, *sorted(set().union(*year_aliases))]
    schema = StructType(
        [StructField(name, types.get(name, schemas.TEXT)) for name in columns]
    )
    year_casts = (
        ", ".join(f"CAST(`{name}` AS STRING)" for name in sorted(aliases))
        for aliases in year_aliases
    )
    year_values = F.expr(
        f"array({', '.join(f'coalesce({casts})' for casts in year_casts)})"
    )
    return run.arriving(data_dir, spec.table, schema).select(
        F.col("src_order").cast("bigint"), *spec.labels, year_values.alias("cells")
    )


@job
def stream_reshape_crops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Unpivot wide crop files to long format as they arrive.

    The state holds the row with the lowest ``src_order`` per series. A later row with a lower
    ``src_order`` replaces all years of its series. Maintains the ``crops`` table.
    """
    run = StreamRun(spark, output_dir, "crops", options)
    spec = DOWNLOAD_SPECS["crops"]
    deduplicated_df = spec.series(_read_download_stream(run, data_dir, spec))
    keys = [*spec.long_keys, "unkeyed"]
    long_df = spec.figures(deduplicated_df).select(*keys, spec.value)
    return run.maintain(long_df, keys).drop("unkeyed")


@job
def stream_production_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update production change flags as yearly values arrive, possibly out of order.

    The state holds each series' values, and the latest value for a year wins. Each batch writes
    its own rows and the next row after each in the series, whose flag may have changed.
    Maintains the ``production_changes`` table.
    """
    run = StreamRun(spark, output_dir, "production_changes", options)
    streams = {
        name: with_ingestion_metadata(run.arriving(data_dir, name))
        for name in PRODUCTION_SOURCES
    }
    current = F.col("figure")
    previous = F.get("history", F.col("place") - 1)
    flags = (
        build_histories(union_with_tag(streams, "source"), SERIES_KEYS, "production")
        .select("*", F.posexplode("history").alias("place", "figure"))
        .filter(
            (current["batch"] == current_batch_timestamp())
            | (previous["batch"] == current_batch_timestamp())
        )
        .select(
            "source",
            "country",
            "figure.year",
            "item",
            "figure.production",
            change_flag(current["production"], previous["production"]).alias("change"),
        )
    )
    return run.maintain(flags, [*SERIES_KEYS, "year"])


def _build_covered_years_lookup(
    run: StreamRun, data_dir: str, settings: StudySettings
) -> Lookup:
    """Build a lookup from country to the ``covered`` array of years with both weather and GDP."""
    weather = run.fixed(data_dir, "weather")
    gdp = select_study_gdp(run.fixed(data_dir, "gdp"), settings).select(*COUNTRY_YEAR)
    joined = weather.join(gdp.distinct().hint("merge"), COUNTRY_YEAR)
    return Lookup.materialized(
        joined.groupBy("country").agg(F.collect_list("year").alias("covered"))
    )


@job
def stream_item_support(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Track which commodities have enough producers and history to model as data arrives.

    Only country-years with both weather and GDP count. The state holds the set of years per item
    and country, and each batch recomputes support for the affected items. Maintains the
    ``item_support`` table.
    """
    run = StreamRun(spark, output_dir, "item_support", options)
    run.depends_on("settings", settings)
    covered_years = _build_covered_years_lookup(run, data_dir, settings)
    streams = [run.arriving(data_dir, name) for name in PRODUCTION_SOURCES]
    producer_years = (
        select_study_production(*streams, settings)
        .dropna(subset=["item", "country"])
        .groupBy("item", "country")
        .agg(F.collect_set("year").alias("years"))
    )

    def compute_support(producers: DataFrame) -> DataFrame:
        return (
            covered_years.join(producers, ["country"])
            .select(
                "item",
                F.array_size(F.array_intersect("years", "covered")).alias("usable"),
            )
            .filter(F.col("usable") > 0)
            .groupBy("item")
            .agg(
                F.count("*").alias("countries"), F.sum("usable").alias("country_years")
            )
            .withColumn("ready", is_eligible(settings, "country_years"))
        )

    keys = ["item", "country"]
    producers_table = UpsertTable(
        run.outputs, "producer_years", producer_years.schema, keys, ["item"]
    )
    support_table = UpsertTable(
        run.outputs, "item_support", schemas.SUPPORT_MONITOR, ["item"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        items = producers_table.upsert(batch_df, batch_id).select("item").distinct()
        producers = lookup_join(
            producers_table.read_around(items), items, ["item"], "left_semi"
        )
        support_table.upsert(compute_support(producers), batch_id)

    run.each_batch(producer_years, process_batch)
    return support_table.read()
