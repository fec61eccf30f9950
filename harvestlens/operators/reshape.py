"""Wide-to-long unpivoting of year columns and other reshaping helpers."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.operators.ranking import with_position

_YEAR_COLUMN_PATTERN = re.compile(r"[A-Za-z]*([0-9]{4})")


def find_year_columns(columns: Sequence[str], years: range) -> list[str]:
    """Return the column name for each year, such as ``1961`` or ``Y1961``.

    Raises:
        ValueError: If a year has no column, or more than one.
    """
    cols_by_year = defaultdict(list)
    for name in columns:
        if match := _YEAR_COLUMN_PATTERN.fullmatch(name):
            cols_by_year[int(match[1])].append(name)
    if missing := [year for year in years if not cols_by_year[year]]:
        raise ValueError(f"The table has no column for the years {missing}")
    if ambiguous := [
        cols_by_year[year] for year in years if len(cols_by_year[year]) > 1
    ]:
        raise ValueError(f"The table has several columns for one year: {ambiguous}")
    return [cols_by_year[year][0] for year in years]


def pack_years(wide_df: DataFrame, years: range, id_cols: Sequence[str]) -> DataFrame:
    """Select ``id_cols`` and pack the year columns, in order, into the string array ``cells``."""
    cells = ", ".join(
        f"CAST(`{name}` AS STRING)"
        for name in find_year_columns(wide_df.columns, years)
    )
    id_exprs = (F.col(name).alias(name) for name in id_cols)
    return wide_df.select(*id_exprs, F.expr(f"array({cells})").alias("cells"))


def unpivot_years(packed_df: DataFrame, years: range) -> DataFrame:
    """Explode ``cells`` into rows of ``year`` and ``cell``, preserving null cells."""
    exploded = packed_df.select("*", F.posexplode("cells").alias("year", "cell")).drop(
        "cells"
    )
    return exploded.withColumn("year", F.col("year") * years.step + years.start)


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_col``, which must be unique.

    As with a SQL unique constraint, rows with a null in their key are never duplicates. Their
    ``order_col`` value is stored in ``unkeyed``, which together with ``keys`` uniquely identifies
    each output row. Using an aggregate instead of a window removes duplicates map-side before
    the shuffle and also supports streaming.
    """
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    non_key_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys, F.when(has_null_key, F.col(order_col)).alias("unkeyed"))
        .agg(F.min_by(F.struct(*non_key_cols), order_col).alias("first"))
        .select(*keys, "unkeyed", "first.*")
    )


def with_line_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file path and position in the file."""
    with_metadata = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    numbered = with_position(with_metadata, [], ["_file", "_block", "_line"])
    return numbered.select(F.col("position").alias(output_col), *df.columns)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, adding each one's mapping key as a leading ``tag_col``."""
    tagged = (df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, tagged)
