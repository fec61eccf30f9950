"""Jobs that export the long tables as CSV for other tools."""

from pyspark.sql import DataFrame, SparkSession

from harvestlens.catalog import job
from harvestlens.functions.cells import MISSING_TOKEN
from harvestlens.operators.reshape import union_with_tag
from harvestlens.session import write_concurrently
from harvestlens.settings import PRODUCTION_SOURCES
from harvestlens.sources.csv_files import read_csv, write_csv
from harvestlens.sources.inputs import read_table
from harvestlens.sources.outputs import Outputs


@job
def production_csv_exchange(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Export crops and livestock as CSV with headers, then read the files back.

    Writes the ``crops.csv`` and ``livestock.csv`` directories, and fails if either exists. With
    ``infer_types``, the files are read using schema inference instead of the source schema.
    """
    outputs = Outputs(spark, output_dir)
    paths = {
        source: outputs.unused_path(f"{source}.csv") for source in PRODUCTION_SOURCES
    }

    def round_trip_csv(source: str) -> DataFrame:
        df = read_table(spark, data_dir, source)
        write_csv(df, paths[source])
        schema = None if infer_types else df.schema
        return read_csv(spark, paths[source], schema, infer_types=infer_types)

    return union_with_tag(write_concurrently(spark, round_trip_csv, paths), "source")


@job
def gdp_csv_null_token(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export GDP as CSV with ``..`` for missing values, and read it back as numbers.

    This matches how statistical offices publish GDP. Writes the ``gdp.csv`` directory, and fails
    if it exists.
    """
    gdp = read_table(spark, data_dir, "gdp")
    path = Outputs(spark, output_dir).unused_path("gdp.csv")
    write_csv(gdp, path, MISSING_TOKEN)
    return read_csv(spark, path, gdp.schema, null_token=MISSING_TOKEN)
