"""Expressions for parsing string cells in downloaded tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for unreported values in the source data.
MISSING_TOKEN = ".."

# A cast alone would also accept 'NaN', 'Infinity', '1d' and hexadecimal floats.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_numeric_cell(cell: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces; null if invalid."""
    number = cell.try_cast("double")
    return F.when(
        cell.rlike(_NUMBER_PATTERN), F.when(F.abs(number) < float("inf"), number)
    )


def is_missing_cell(cell: Column) -> Column:
    """Check whether a cell is missing (null, blank or ``MISSING_TOKEN``) rather than malformed."""
    return cell.isNull() | F.trim(cell).isin("", MISSING_TOKEN)
