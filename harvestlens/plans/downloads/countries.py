"""Jobs that reconcile country names across sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.operators.fuzzy import match_nearest_names
from harvestlens.operators.names import follow_aliases
from harvestlens.operators.reshape import union_with_tag
from harvestlens.operators.skew import lookup_join
from harvestlens.plans.downloads.reshape import DOWNLOAD_SPECS, read_harmonizer
from harvestlens.sources.folders import materialize
from harvestlens.sources.inputs import read_raw_table, read_table


def _spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``row_count`` and harmonized ``country`` per ``source`` and ``spelling``."""
    tables = {
        name: read_raw_table(spark, data_dir, spec.table)
        for name, spec in DOWNLOAD_SPECS.items()
    }
    tables["weather"] = read_table(spark, data_dir, "location_codes")
    spelling = F.col("country").alias("spelling")
    spelling_counts = (
        union_with_tag(
            {name: table.select(spelling) for name, table in tables.items()}, "source"
        )
        .dropna()
        .groupBy("source", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("country", F.col("spelling"))
    )
    return materialize(read_harmonizer(spark, data_dir)(spelling_counts))


@job
def country_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source's country spellings to canonical names and count the sources per country.

    A country with fewer than four ``sources`` is either missing from a source or has a spelling
    that the rules and aliases do not cover yet.
    """
    spellings = _spellings(spark, data_dir)
    source_counts = spellings.groupBy("country").agg(
        F.array_size(F.collect_set("source")).alias("sources")
    )
    return lookup_join(spellings, source_counts, ["country"]).select(
        "source", "spelling", "country", "row_count", "sources"
    )


@job
def country_alias_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest country in the weather data for each unmatched name in the downloads.

    Harmonized names are compared by case-insensitive edit distance. Review suggestions manually
    before adding them to the aliases.
    """
    names = materialize(
        _spellings(spark, data_dir)
        .groupBy(F.col("country").alias("name"))
        .agg(F.bool_or(F.col("source") == "weather").alias("known"))
    )
    matches = match_nearest_names(
        names.filter(~F.col("known")), names.filter("known"), max_distance
    )
    return matches.withColumnRenamed("name", "country")


@job
def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve country alias chains to the current name and flag cycles."""
    return follow_aliases(read_table(spark, data_dir, "country_aliases"))
