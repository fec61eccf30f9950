"""Ensemble voting across items and greedy selection of a small item subset.

Each greedy step scores all candidates in one distributed aggregation and collects only the best
row. The inputs are scanned once or twice per step, so they should be materialized.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.functions.scores import argmax_position
from harvestlens.operators.skew import (
    apply_by_group_size,
    repartition_by_size,
    prepare_shuffle_join_side,
)
from harvestlens.settings import INCOME_CLASSES
from harvestlens.sources.folders import materialize

VOTE_COLUMNS = {label: f"votes_{label}" for label in INCOME_CLASSES}


def ballots(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one vote for each predicted class, and the lowest true class, per example and item."""
    vote_flags = (
        F.max((F.col("prediction") == label).cast("int")).alias(name)
        for label, name in VOTE_COLUMNS.items()
    )
    return predictions.groupBy(*keys, "item").agg(
        F.min("class").alias("class"), *vote_flags
    )


def count_votes(ballots_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``ballots`` per example and add the winning class as ``prediction``."""
    totals = ballots_df.groupBy(*keys).agg(
        F.min("class").alias("class"),
        *(F.sum(name).alias(name) for name in VOTE_COLUMNS.values()),
    )
    return totals.withColumn(
        "prediction", argmax_position([F.col(n) for n in VOTE_COLUMNS.values()])
    )


def _steps_to_dataframe(
    spark: SparkSession, steps: Sequence[tuple], *count_cols: str
) -> DataFrame:
    """Convert the steps to a DataFrame via Arrow, so reading it needs no Python workers."""
    types = {"step": pa.int32(), "item": pa.string()} | dict.fromkeys(
        count_cols, pa.int64()
    )
    records = [dict(zip(types, step)) for step in steps]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))


def greedy_cover(pairs: DataFrame, member_col: str, max_steps: int) -> DataFrame:
    """Greedily select up to ``max_steps`` items, each covering the most uncovered members.

    ``pairs`` has distinct rows of ``item`` and ``member_col``. Ties are broken by ascending item.
    """
    selected, steps, covered = [], [], 0
    for step in range(1, max_steps + 1):
        is_selected = F.col("item").isin(*selected)
        covered_members = pairs.filter(is_selected).select(member_col)
        uncovered = pairs.filter(~is_selected).join(
            covered_members, member_col, "left_anti"
        )
        best = (
            uncovered.groupBy("item").count().orderBy(F.desc("count"), "item").first()
        )
        if best is None:
            break
        covered += best["count"]
        selected.append(best["item"])
        steps.append((step, best["item"], best["count"], covered))
    return _steps_to_dataframe(pairs.sparkSession, steps, "added", "covered")


def _group_ballots_by_example(ballots_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each example's ``ballots`` into one row and drop the keys.

    Oversized examples keep one row per ballot instead, with their keys in ``crowded``.
    """
    ballot = F.struct("item", "class", *VOTE_COLUMNS.values())

    def collect_ballots(df: DataFrame) -> DataFrame:
        grouped = (
            repartition_by_size(df, *keys)
            .groupBy(*keys)
            .agg(F.collect_list(ballot).alias("ballots"))
        )
        return grouped.select(
            "ballots", F.lit(None).cast(df.select(*keys).schema).alias("crowded")
        )

    def wrap_each_ballot(df: DataFrame) -> DataFrame:
        return df.select(
            F.array(ballot).alias("ballots"), F.struct(*keys).alias("crowded")
        )

    return materialize(
        apply_by_group_size(
            ballots_df, keys, small=collect_ballots, large=wrap_each_ballot
        )
    )


def _with_basket_votes_in_arrays(
    grouped: DataFrame, selected: Sequence[str]
) -> DataFrame:
    """Explode the ballots, adding the selected items' vote totals per example as ``basket``.

    ``basket`` is null if no selected item votes on the example.
    """
    totals = (
        reduce(
            add,
            (
                F.coalesce(F.get("chosen", index)[name], F.lit(0))
                for index in range(len(selected))
            ),
            F.lit(0).cast("bigint"),
        ).alias(name)
        for name in VOTE_COLUMNS.values()
    )
    selected_ballots = F.filter(
        "ballots", lambda ballot: ballot["item"].isin(*selected)
    )
    return (
        grouped.withColumn("chosen", selected_ballots)
        .withColumn("basket", F.when(F.array_size("chosen") > 0, F.struct(*totals)))
        .select(F.inline("ballots"), "basket")
    )


def _with_basket_votes_distributed(
    grouped: DataFrame, selected: Sequence[str]
) -> DataFrame:
    """Add the ``basket`` vote totals via a join, for examples whose ballots span multiple rows."""
    ballots_df = grouped.select("crowded", F.inline("ballots"))
    totals = count_votes(
        ballots_df.filter(F.col("item").isin(*selected)), ["crowded"]
    ).select("crowded", F.struct(*VOTE_COLUMNS.values()).alias("basket"))
    return ballots_df.join(prepare_shuffle_join_side(totals), "crowded", "left").drop(
        "crowded"
    )


def forward_selection(
    ballots_df: DataFrame, keys: Sequence[str], max_steps: int
) -> DataFrame:
    """Greedily select up to ``max_steps`` items, each maximizing the gain in correct predictions.

    A candidate only affects the examples it votes on, so its gain is summed over its own ballots,
    avoiding a cross join of candidates and examples. Ties are broken by ascending item. Ballots
    are grouped by example once, so each step shuffles only the per-candidate sums.
    """

    def is_correct(prediction: Column) -> Column:
        return prediction.eqNullSafe(F.col("class")).cast("int")

    combined_votes = [
        F.col(name) + F.coalesce(f"basket.{name}", F.lit(0))
        for name in VOTE_COLUMNS.values()
    ]
    has_votes = F.col("basket").isNotNull()
    baseline = F.when(
        has_votes,
        argmax_position([F.col(f"basket.{name}") for name in VOTE_COLUMNS.values()]),
    )
    gain = is_correct(argmax_position(combined_votes)) - is_correct(baseline)

    grouped = _group_ballots_by_example(ballots_df, keys)
    regular = grouped.filter("crowded IS NULL")
    oversized = grouped.filter("crowded IS NOT NULL")
    has_oversized = not oversized.isEmpty()
    selected, steps, covered, correct = [], [], 0, 0
    for step in range(1, max_steps + 1):
        votes = _with_basket_votes_in_arrays(regular, selected)
        if has_oversized:
            votes = votes.unionByName(
                _with_basket_votes_distributed(oversized, selected)
            )
        best = (
            votes.filter(~F.col("item").isin(*selected))
            .groupBy("item")
            .agg(F.sum(gain).alias("gain"), F.count_if(~has_votes).alias("added"))
            .orderBy(F.desc("gain"), "item")
            .first()
        )
        if best is None:
            break
        covered = covered + best["added"]
        correct = correct + best["gain"]
        selected.append(best["item"])
        steps.append((step, best["item"], covered, correct))
    return _steps_to_dataframe(ballots_df.sparkSession, steps, "covered", "correct")
