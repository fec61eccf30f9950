"""Data quality audits for values that reshaping the downloads would silently drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.cells import is_missing_cell, parse_numeric_cell
from harvestlens.operators.reshape import union_with_tag, unpivot_years
from harvestlens.operators.skew import lookup_join
from harvestlens.plans.downloads.reshape import DOWNLOAD_SPECS
from harvestlens.settings import PRODUCTION_ELEMENT, PRODUCTION_SOURCES
from harvestlens.sources.folders import materialize
from harvestlens.sources.outputs import Outputs


@job
def wide_cell_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count numeric, missing, invalid and negative cells per download and year.

    Invalid cells, such as ``1,200.0``, become null in the long tables. They are written with their
    line numbers to the ``invalid_cells`` table for manual correction.
    """
    cells = union_with_tag(
        {
            source: unpivot_years(
                spec.read(spark, data_dir).select("src_order", "cells"), spec.years
            )
            for source, spec in DOWNLOAD_SPECS.items()
        },
        "source",
    ).withColumns(
        {
            "number": parse_numeric_cell(F.col("cell")),
            "missing": is_missing_cell(F.col("cell")),
        }
    )
    is_invalid = F.col("number").isNull() & ~F.col("missing")
    Outputs(spark, output_dir).table("invalid_cells").replace(
        cells.filter(is_invalid).select(
            "source", "src_order", "year", F.col("cell").alias("text")
        )
    )

    # Placeholder rows keep an empty download's years in the output without affecting the counts.
    year_spine = union_with_tag(
        {
            source: spark.range(spec.years.start, spec.years.stop, numPartitions=1)
            for source, spec in DOWNLOAD_SPECS.items()
        },
        "source",
    ).select("source", F.col("id").cast("int").alias("year"))
    return (
        cells.unionByName(year_spine, allowMissingColumns=True)
        .groupBy("source", "year")
        .agg(
            F.count("number").alias("numeric_cells"),
            F.count_if("missing").alias("missing_cells"),
            F.count_if(is_invalid).alias("invalid_cells"),
            F.count_if(F.col("number") < 0).alias("negative_cells"),
        )
    )


@job
def ignored_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each production series dropped by deduplication with the one retained.

    ``conflicting_years`` counts the years in which the two have different numeric values, and
    ``lost_years`` counts those in which only the dropped series has one.
    """
    series_keys = ["source", "country", "item"]
    packed_dfs = {
        source: DOWNLOAD_SPECS[source].read(spark, data_dir)
        for source in PRODUCTION_SOURCES
    }
    series = (
        union_with_tag(packed_dfs, "source")
        .filter(F.col("element") == PRODUCTION_ELEMENT)
        .dropna(subset=series_keys)
    )
    first_record = F.min_by(F.struct("src_order", "unit", "cells"), "src_order")
    retained_series = materialize(
        series.groupBy(*series_keys)
        .agg(first_record.alias("winner"), F.count("*").alias("rivals"))
        .filter(F.col("rivals") > 1)
    )
    dropped_series = lookup_join(series, retained_series, series_keys).filter(
        F.col("src_order") > F.col("winner.src_order")
    )
    comparison = dropped_series.withColumn(
        "years",
        F.zip_with(
            "cells",
            "winner.cells",
            lambda dropped, retained: F.struct(
                parse_numeric_cell(dropped).alias("own"),
                parse_numeric_cell(retained).alias("won"),
            ),
        ),
    )

    def has_conflict(pair: Column) -> Column:
        return pair["own"] != pair["won"]

    def is_only_in_dropped(pair: Column) -> Column:
        return pair["own"].isNotNull() & pair["won"].isNull()

    return comparison.select(
        "source",
        "src_order",
        "country",
        "item",
        F.col("winner.src_order").alias("winner_order"),
        F.col("unit").eqNullSafe(F.col("winner.unit")).alias("same_unit"),
        F.array_size(F.filter("years", has_conflict)).alias("conflicting_years"),
        F.array_size(F.filter("years", is_only_in_dropped)).alias("lost_years"),
    )
