"""Aggregates that are well defined on constant or empty groups, including in ANSI mode.

Merging partial aggregates can give a constant group a variance slightly above zero, so
constant groups are detected by comparing the minimum and maximum instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column, decimals: int | None = None) -> Column:
    """Check for at least two distinct non-null values, optionally rounded to ``decimals``."""
    min_value, max_value = F.min(value), F.max(value)
    if decimals is None:
        return min_value < max_value
    return F.round(min_value, decimals) < F.round(max_value, decimals)


def correlation(x: Column, y: Column, decimals: int | None = None) -> Column:
    """Return the Pearson correlation of two non-null columns, or null unless both vary."""
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x, decimals) & has_multiple_values(y, decimals), pearson
    )


def slope(value: Column, time: Column) -> Column:
    """Return the least-squares slope of ``value`` over ``time``; exactly 0 for a constant value."""
    ols_slope = F.try_divide(F.covar_pop(value, time), F.var_pop(time))
    return F.when(has_multiple_values(value), ols_slope).otherwise(0.0)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the group's rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))


def distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HyperLogLog sketch of distinct value combinations (0.8% standard error)."""
    return F.hll_sketch_agg(F.xxhash64(*columns), 14)
