"""Expressions for selecting a class from per-class scores or votes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimals count as tied, regardless of summation order.
SCORE_DECIMALS = 9


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def class_score(label: Column, score: Column) -> Column:
    """Build a sortable struct for the array passed to ``best_class``."""
    sort_key = F.rint(score * -(10.0**SCORE_DECIMALS))
    return F.struct(sort_key.alias("order"), label.alias("class"), score.alias("score"))


def best_class(scores: Column) -> Column:
    """Return the ``class_score`` struct with the highest score, breaking ties by lowest class."""
    return F.array_min(scores)


def argmax_position(values: Sequence[Column]) -> Column:
    """Return the 1-based position of the maximum value, choosing the first on ties."""
    return F.array_position(F.array(*values), F.greatest(*values)).cast("int")
