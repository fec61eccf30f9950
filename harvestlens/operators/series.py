"""Features of yearly time series.

A series has at most one row per ``year``, so its window partition stays small regardless of
table size. All windows here use the same partitioning and ordering, so Spark evaluates any
number of them with a single shuffle and sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from harvestlens.functions.features import change_flag
from harvestlens.functions.statistics import correlation, slope


def year_ordered_window(series_keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by year."""
    return Window.partitionBy(*series_keys).orderBy("year")


def full_series_window(series_keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window per series, ordered to keep floating-point sums deterministic."""
    return year_ordered_window(series_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_change(df: DataFrame, series_keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``change``: 1 if the value is at least that of the series' previous row, else 0.

    Gaps between years are ignored. The result is 0 for the first row or if either value is null.
    """
    previous = F.lag(value_col).over(year_ordered_window(series_keys))
    return df.withColumn("change", change_flag(F.col(value_col), previous))


def with_zscore(df: DataFrame, series_keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the series' ``mean`` and population ``stddev``, and each row's ``zscore``.

    Z-scores are null for a constant series. Rows with a null key cannot be assigned to a series,
    so all three columns are null for them.
    """
    masked_value = F.col(value_col)
    for key in series_keys:
        masked_value = F.when(F.col(key).isNotNull(), masked_value)
    window = full_series_window(series_keys)
    return df.withColumns(
        {
            "mean": F.avg(masked_value).over(window),
            "stddev": F.stddev_pop(masked_value).over(window),
        }
    ).withColumn(
        "zscore", F.try_divide(F.col(value_col) - F.col("mean"), F.col("stddev"))
    )


def with_trailing_zscore(
    df: DataFrame,
    series_keys: Sequence[str],
    value_col: str,
    lookback_years: int,
    min_years: int,
) -> DataFrame:
    """Add each row's ``zscore`` relative to the preceding ``lookback_years`` calendar years.

    ``baseline_years`` counts the values in that window. Below ``min_years``, the score is null.
    """
    window = year_ordered_window(series_keys).rangeBetween(-lookback_years, -1)
    num_years = F.count(value_col).over(window)
    deviation = F.col(value_col) - F.avg(value_col).over(window)
    zscore = F.try_divide(deviation, F.stddev_pop(value_col).over(window))
    return df.withColumns({"baseline_years": num_years, "zscore": zscore}).withColumn(
        "zscore", F.when(F.col("baseline_years") >= min_years, F.col("zscore"))
    )


def compute_trends(
    df: DataFrame, series_keys: Sequence[str], value_col: str, min_years: int
) -> DataFrame:
    """Compute each series' count of ``years``, and its ``slope`` and ``correlation`` over time.

    Series with fewer than ``min_years`` non-null values are dropped.
    """
    value, year = F.col(value_col), F.col("year")
    return (
        df.filter(value.isNotNull())
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("years"),
            slope(value, year).alias("slope"),
            correlation(value, year).alias("correlation"),
        )
        .filter(F.col("years") >= min_years)
    )


def with_run_id(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``run``, an ID for each run of consecutive years in a series (gaps and islands)."""
    row_number = F.row_number().over(year_ordered_window(series_keys))
    return df.withColumn("run", F.col("year").cast("bigint") - row_number)
