"""Rankings and chart data from a table of results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Minimum and maximum bar thickness, as a fraction of the space available per bar.
BAR_HEIGHTS = (0.3, 0.9)


def get_top_results(results: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` results by accuracy with their ``rank``, avoiding a full sort."""
    order_by = [F.desc_nulls_last("accuracy"), "item"]
    rank = F.row_number().over(Window.orderBy(*order_by))
    return results.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def compute_extents(results: DataFrame) -> DataFrame:
    """Return one row with the result count and the range of each metric that the chart scales."""
    return results.agg(
        F.count("*").alias("item_count"),
        F.min("transactions").alias("min_transactions"),
        F.max("transactions").alias("max_transactions"),
        F.min("countries").alias("min_countries"),
        F.max("countries").alias("max_countries"),
    ).withColumns(
        {
            "min_share": F.try_divide("min_transactions", "max_transactions"),
            "max_share": F.try_divide("max_transactions", "max_transactions"),
        }
    )


def build_chart_table(results: DataFrame) -> DataFrame:
    """Build a bar per result, with length ``accuracy``, colour ``share``, thickness ``height``."""
    with_extents = results.withColumn(
        "range", compute_extents(results).select(F.struct("*")).scalar()
    )
    min_countries = F.col("range.min_countries")
    max_countries = F.col("range.max_countries")
    min_height, max_height = BAR_HEIGHTS
    scaled_countries = F.try_divide(
        F.col("countries") - min_countries, max_countries - min_countries
    )
    return with_extents.select(
        "item",
        "accuracy",
        F.try_divide("transactions", "range.max_transactions").alias("share"),
        "countries",
        (min_height + (max_height - min_height) * scaled_countries).alias("height"),
    )
