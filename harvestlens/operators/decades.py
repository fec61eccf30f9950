"""Bit-packing of small yearly values, such as flags and classes, into one row per decade.

Rows in a long-format table consist mostly of string keys. Packing values into bitmasks sends a
tenth as many rows through shuffles and joins, and deduplicates them at no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _place(value: str) -> str:
    """Return SQL for a value's bit position. Each year has six bits, for the values 0 to 5."""
    return f"6 * pmod(year, 10) + {value}"


def decade() -> Column:
    """Return the first year of the row's decade."""
    return F.expr("year - pmod(year, 10L) AS decade")


def explode_decade(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``year`` of its ``decade``."""
    year_offset = F.explode(F.lit(list(range(10))))
    return df.withColumn("year", year_offset).withColumn(
        "year", F.expr("int(decade + year)")
    )


def year_bit(value: str = "0") -> Column:
    """Return a single-bit mask that encodes the row's year and ``value``."""
    return F.expr(f"shiftleft(1L, {_place(value)})")


def pack(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Aggregate ``column`` by group and ``decade`` into a bitmask of its (year, value) pairs."""
    return df.groupBy(*by, decade()).agg(F.bit_or(year_bit(column)).alias(column))


def unpack_year_bits(df: DataFrame, column: str, values: Sequence[int]) -> DataFrame:
    """Emit a row for each of ``values`` whose bit is set in ``column`` for the row's ``year``."""
    return (
        df.withColumnRenamed(column, "_bits")
        .withColumn(column, F.expr(f"explode(array({', '.join(map(str, values))}))"))
        .filter(f"getbit(_bits, {_place(column)}) = 1")
        .drop("_bits")
    )
