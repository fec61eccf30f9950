"""Yearly group levels for an unbalanced panel, adjusted for member fixed effects (offsets)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.functions.scores import array_sum
from harvestlens.operators.skew import (
    apply_by_group_size,
    repartition_by_size,
    lookup_join,
)
from harvestlens.sources.folders import materialize


def fit_adjusted_levels(
    df: DataFrame, group_col: str, member_col: str, value_col: str, sweeps: int
) -> DataFrame:
    """Fit ``value = year level + member offset`` within each group by backfitting.

    Values are first averaged by member and year. Offsets start at 0. Each sweep sets the levels
    to the mean of value minus offset, and then the offsets to the mean of value minus level.

    Returns:
        One row per group and ``year`` with the number of ``members``, their unadjusted mean
        (``plain``), and the ``level`` from the last sweep.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    observations = df.select(
        F.col(group_col).alias("group"),
        F.col(member_col).alias("member"),
        "year",
        F.col(value_col).alias("x"),
    )

    def repartition_and_average(df: DataFrame, *keys: str) -> DataFrame:
        # The partial aggregate, final aggregate and following sort each hold a task's data.
        return _average_by_member_year(repartition_by_size(df, *keys, copies=3))

    levels = apply_by_group_size(
        observations,
        ["group"],
        small=lambda small_groups: _sweep_in_memory(
            repartition_and_average(small_groups, "group"), sweeps
        ),
        large=lambda large_groups: _sweep_distributed(
            repartition_and_average(large_groups, "group", "member"), sweeps
        ),
    )
    return levels.withColumnRenamed("group", group_col)


def _average_by_member_year(df: DataFrame) -> DataFrame:
    return df.groupBy("group", "member", "year").agg(F.avg("x").alias("figure"))


def _compute_levels(yearly_means: DataFrame) -> DataFrame:
    return yearly_means.groupBy("group", "year").agg(
        F.count("*").alias("members"),
        F.avg("figure").alias("plain"),
        F.avg(F.col("figure") - F.col("offset")).alias("level"),
    )


def _sweep_in_memory(yearly_means: DataFrame, sweeps: int) -> DataFrame:
    """Backfit batches of complete groups in NumPy. The input must be partitioned by group."""

    # Nested so they are serialized with the job and executors need not import this package.
    def solve(table: pa.Table) -> pa.RecordBatch:
        def factorize(name: str) -> np.ndarray:
            return table[name].combine_chunks().dictionary_encode().indices.to_numpy()

        group_key = factorize("group").astype(np.int64) << 32
        values = table["figure"].to_numpy()
        _, first_idx, year_idx = np.unique(
            group_key + factorize("year"), return_index=True, return_inverse=True
        )
        _, member_idx = np.unique(group_key + factorize("member"), return_inverse=True)
        n_members = np.bincount(year_idx)
        n_years = np.bincount(member_idx)
        level = raw_mean = np.bincount(year_idx, values) / n_members
        for _ in range(sweeps - 1):
            offset = np.bincount(member_idx, values - level[year_idx]) / n_years
            level = np.bincount(year_idx, values - offset[member_idx]) / n_members
        keys = {
            name: table[name].combine_chunks().take(first_idx)
            for name in ("group", "year")
        }
        return pa.record_batch(
            keys | {"members": n_members, "plain": raw_mean, "level": level}
        )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            last_group_start = table["group"].index(table["group"][-1]).as_py()
            if last_group_start > 0:
                yield solve(table.slice(0, last_group_start))
                table = table.slice(last_group_start)
            pending = table.to_batches()
        if pending:
            yield solve(pa.Table.from_batches(pending))

    schema = _compute_levels(yearly_means.withColumn("offset", F.lit(0.0))).schema
    return yearly_means.sortWithinPartitions("group").mapInArrow(
        solve_partition, schema
    )


def _sweep_distributed(yearly_means: DataFrame, sweeps: int) -> DataFrame:
    """Backfit with one scan of the member histories per sweep. Only group levels are exchanged."""
    histories = materialize(
        yearly_means.groupBy("group", "member").agg(
            F.collect_list(F.struct("year", "figure")).alias("history")
        )
    )
    residuals = F.transform(
        "history", lambda h: h["figure"] - F.col("levels")[h["year"]]
    )
    members = histories.withColumn("offset", F.lit(0.0))
    for _ in range(sweeps - 1):
        levels = (
            _compute_levels(members.select("group", "offset", F.inline("history")))
            .groupBy("group")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("year", "level"))).alias(
                    "levels"
                )
            )
        )
        members = lookup_join(histories, materialize(levels), ["group"]).withColumn(
            "offset", array_sum(residuals) / F.array_size("history")
        )
    return _compute_levels(members.select("group", "offset", F.inline("history")))
