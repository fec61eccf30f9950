"""Test helpers for writing small datasets and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from harvestlens.catalog import load_equivalent_sql
from harvestlens.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from harvestlens.sources.schemas import TABLES

Result = DataFrame | pa.Table

# Force the large-data code paths: no lookup is broadcast, and only tiny groups fit in one task.
TINY_LIMITS = {
    MAX_BROADCAST_BYTES: 0,
    MAX_GROUP_ROWS: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def make_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow input table from tuples or dicts. Missing columns are filled with null."""
    schema = to_arrow_schema(TABLES[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write the given tables as Parquet, along with empty files for all other source tables."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES.keys() - {"training_transactions"} | tables.keys():
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_sql_file(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return the rows as dicts."""
    return (
        connect_duckdb(data_dir)
        .sql(load_equivalent_sql(name))
        .to_arrow_table()
        .to_pylist()
    )


def collect_rows(result: Result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_with_shuffle_loss(df: DataFrame) -> list[Row]:
    """Collect a DataFrame, simulating executor loss after the first partition.

    All shuffle outputs are discarded, so upstream stages are recomputed for later partitions.
    """
    rows = df.toLocalIterator()
    first_row = next(rows)
    spark_env = df.sparkSession.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return [first_row, *rows]


def _sort_key(row: Sequence) -> tuple:
    exact_values = tuple(repr(value) for value in row if not isinstance(value, float))
    return exact_values, tuple(value for value in row if isinstance(value, float))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.5e-9)
    return left == right


def assert_rows(result: Result, expected: Iterable[Sequence]) -> None:
    """Assert that the rows equal the expected rows, ignoring order and within float tolerance."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: Result, data_dir: str, name: str) -> None:
    """Assert that the result's columns and rows match the output of the named SQL file."""
    relation = connect_duckdb(data_dir).sql(load_equivalent_sql(name))
    assert result.schema.names == relation.columns
    assert_rows(result, relation.fetchall())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
