"""Exact row numbers, quantile buckets and medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.operators.skew import (
    apply_by_group_size,
    group_key,
    lookup_join,
    find_oversized_groups,
)
from harvestlens.sources.folders import materialize

Order = Sequence[Column | str]


def with_position(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Add the 1-based row number per group as ``position`` and the group size as ``group_rows``.

    A window processes each group in a single task, so it is used only if no group is oversized.
    """
    if not by or not find_oversized_groups(df, by).isEmpty():
        return _position_across_tasks(df, by, order_by)
    window = Window.partitionBy(*by).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(window).cast("bigint")
    return df.withColumns(
        {"position": position, "group_rows": F.count("*").over(full_window)}
    )


def _position_across_tasks(
    df: DataFrame, by: Sequence[str], order_by: Order
) -> DataFrame:
    """Number rows within sorted range partitions, then offset by the preceding partitions' counts.

    The source partition ID is the last range key, which lets a long run of ties span multiple
    partitions. The partitions are materialized because range boundaries are sampled, and both
    reads below must see the same boundaries.
    """
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*by, *order_by, "_origin")
        .sortWithinPartitions(*by, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    ).withColumn("_group", group_key(by))
    partition_sizes = partitioned.groupBy("_group", "_slice").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last_serial")
    )
    window = Window.partitionBy("_group")
    offsets = partition_sizes.select(
        "_group",
        "_slice",
        (F.sum("rows").over(window.orderBy("_slice")) - F.col("last_serial")).alias(
            "_shift"
        ),
        F.sum("rows").over(window).alias("group_rows"),
    )
    return lookup_join(partitioned, offsets, ["_group", "_slice"]).select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "group_rows",
    )


def with_tile(
    df: DataFrame, by: Sequence[str], order_by: Order, num_tiles: int, output_col: str
) -> DataFrame:
    """Add a 1-based bucket number like SQL's ``ntile``. Remainder rows go to the first buckets."""
    size = f"(group_rows DIV {num_tiles})"
    remainder = f"(group_rows % {num_tiles})"
    tile = F.expr(
        f"""CASE WHEN position <= {remainder} * ({size} + 1) THEN (position - 1) DIV ({size} + 1)
                 ELSE (position - 1 - {remainder}) DIV {size} END + 1"""
    )
    return with_position(df, by, order_by).select(
        *df.columns, tile.cast("int").alias(output_col)
    )


def with_median_and_spread(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the distinct rows with a non-null ``value_col``, adding robust group statistics.

    These are the exact ``median``, the exact median absolute deviation (MAD) as ``spread``, and
    the distinct row count as ``group_rows``.
    """
    # collect_set compares doubles bitwise, so add zero to normalize -0.0 to 0.0.
    non_null = df.filter(F.col(value_col).isNotNull()).withColumn(
        value_col, F.col(value_col) + 0.0
    )
    return apply_by_group_size(
        non_null,
        by,
        small=lambda small_df: _spread_in_arrays(small_df, by, value_col),
        large=lambda large_df: _spread_across_tasks(large_df, by, value_col),
    )


def _spread_in_arrays(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in by]
    # Predicate pushdown inlines a column's whole expression, so the ifnull default avoids Spark's
    # inferred null checks. Keeping the median out of the lambda avoids recomputing it per element.
    median_expr = F.expr(
        "ifnull((sorted[(group_rows - 1) DIV 2] + sorted[group_rows DIV 2]) / 2, 0)"
    )
    medians = F.array_repeat("median", F.array_size("sorted"))
    deviations = F.zip_with("sorted", medians, lambda x, median: F.abs(x - median))
    return (
        df.groupBy(*by)
        .agg(F.collect_set(F.struct(*non_key_cols)).alias("members"))
        .withColumn("group_rows", F.array_size("members").cast("bigint"))
        .withColumn("sorted", F.sort_array(F.col("members")[value_col]))
        .withColumn("median", median_expr)
        .withColumn("sorted", F.sort_array(deviations))
        .withColumn("spread", median_expr)
        .select(*by, F.inline("members"), "median", "spread", "group_rows")
        .select(*df.columns, "median", "spread", "group_rows")
    )


def _spread_across_tasks(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    median_df = _with_median(materialize(df.distinct()), by, F.col(value_col), "median")
    deviation = F.abs(F.col(value_col) - F.col("median"))
    return _with_median(median_df.drop("group_rows"), by, deviation, "spread")


def _with_median(
    df: DataFrame, by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    ranked = _position_across_tasks(
        df.select(*by, value.alias(output_col)), by, [output_col]
    )
    is_median_row = F.abs(2 * F.col("position") - F.col("group_rows") - 1) <= 1
    medians = (
        ranked.filter(is_median_row)
        .groupBy(group_key(by).alias("_group"), "group_rows")
        .agg(F.avg(output_col).alias(output_col))
    )
    keyed = df.withColumn("_group", group_key(by))
    return lookup_join(keyed, materialize(medians), ["_group"]).drop("_group")
