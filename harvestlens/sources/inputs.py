"""Locate and read input tables by name from a data directory.

Table ``crops`` is stored as ``crops.parquet`` or ``crops.csv``, each of which may be a file, a
directory or another job's output. It may also be ``crops.batches``, maintained by a load job, or
``crops.upserts``, maintained by a stream. Pages may be in a ``weather_pages.json`` directory.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.functions.cells import MISSING_TOKEN
from harvestlens.sources import folders, schemas
from harvestlens.sources.csv_files import read_csv_in_splits
from harvestlens.sources.outputs import BatchTable, Table
from harvestlens.sources.pages import read_page_files
from harvestlens.sources.upserts import read_upserts

_FORMATS = ("parquet", "csv", "json", "batches", "upserts")


def _find_stored_formats(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[tuple[str, str]]:
    for fmt in _FORMATS:
        path = f"{data_dir}/{name}.{fmt}"
        if location := (
            path if folders.exists(spark, path) else Table(spark, path).location()
        ):
            yield fmt, location


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in the data directory."""
    return any(_find_stored_formats(spark, data_dir, name))


def locate_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Return a table's storage format and the path to its current data."""
    for format_and_path in _find_stored_formats(spark, data_dir, name):
        return format_and_path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def require_columns(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> None:
    """Raise if a Parquet table is missing a column, which an explicit schema would read as null.

    As in Spark's schema inference, a single file is assumed to be representative of the table.
    """
    if file := folders.find_first_data_file(spark, path):
        partition_cols = [
            part.partition("=")[0] for part in file.path.split("/") if "=" in part
        ]
        stored_cols = {
            name.lower()
            for name in folders.read_parquet_column_names(spark, file.path)
            + partition_cols
        }
        if missing_cols := [name for name in required_cols if name not in stored_cols]:
            raise ValueError(f"{path} lacks the columns {missing_cols}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. CSV columns match by name, ignoring case and order."""
    schema = schemas.TABLES[name]
    fmt, path = locate_table(spark, data_dir, name)
    if fmt == "parquet":
        require_columns(spark, path, schema.names)
        df = spark.read.schema(schema).parquet(path)
        return df if df.columns == schema.names else df.select(*schema.names)
    if fmt == "json":
        return read_page_files(spark, path).select(*schema.names)
    if fmt == "batches":
        return BatchTable(spark, path, schema).read()
    if fmt == "upserts":
        return read_upserts(spark, path).select(*schema.names)
    raw_df = read_csv_in_splits(spark, path, MISSING_TOKEN if name == "gdp" else "")
    if name == "location_codes" and "code" not in map(str.lower, raw_df.columns):
        # Location lists name their second column after the code scheme, so rename by position.
        raw_df = raw_df.toDF(*schema.names)
    return raw_df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without applying a declared schema. CSV columns are read as strings."""
    fmt, path = locate_table(spark, data_dir, name)
    return read_csv_in_splits(spark, path) if fmt == "csv" else spark.read.parquet(path)


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key only if it would otherwise leave most cores idle.

    Pages and wide tables compress so well that a single file split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
