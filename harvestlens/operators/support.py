"""Per-commodity support (transaction and country counts) and small frequency tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.operators.skew import lookup_join
from harvestlens.settings import StudySettings
from harvestlens.sources.folders import materialize

SUPPORT_COLUMNS = ["item", "transactions", "countries"]


def is_eligible(settings: StudySettings, count_col: str = "transactions") -> Column:
    """Check whether an item's ``countries`` and ``count_col`` meet the thresholds for a model."""
    has_enough_countries = F.col("countries") >= settings.min_countries
    return has_enough_countries & (F.col(count_col) >= settings.min_transactions)


def compute_support(
    transactions: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Count the ``transactions`` and distinct ``countries`` of each non-null item.

    Args:
        weight_col: The row count column, if the input is pre-aggregated.
    """
    return (
        transactions.filter(F.col("item").isNotNull())
        .groupBy("item", "country")
        .agg((F.sum(weight_col) if weight_col else F.count("*")).alias("transactions"))
        .groupBy("item")
        .agg(
            F.sum("transactions").alias("transactions"), F.count("*").alias("countries")
        )
    )


def filter_eligible_rows(
    transactions: DataFrame, settings: StudySettings, weight_col: str | None = None
) -> DataFrame:
    """Filter to eligible items, materializing both join sides so the result is cheap to reread."""
    materialized = materialize(transactions.filter(F.col("item").isNotNull()))
    eligible = materialize(
        compute_support(materialized, weight_col)
        .filter(is_eligible(settings))
        .select("item")
    )
    return lookup_join(materialized, eligible, ["item"], "left_semi")


def count_with_support(
    transactions: DataFrame, by: Sequence[str], **measures: Column
) -> DataFrame:
    """Count ``rows`` per non-null item and ``by`` value, and add the item's support counts.

    For most models, this is the only step that scans every transaction. It runs in a single pass
    with partial aggregation before the shuffle, so a dominant item does not cause skew.

    Args:
        by: Columns with low combined cardinality, such as the class or the year.
        measures: Additional aggregates to compute for each output row.
    """
    counts = (
        transactions.filter(F.col("item").isNotNull())
        .groupingSets([["item", "country"], ["item", *by]], "item", "country", *by)
        .agg(
            (F.grouping("country") == 1).alias("is_cell"),
            F.count("*").alias("rows"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    is_cell = F.col("is_cell")
    items = counts.groupBy("item").agg(
        F.sum(F.when(is_cell, F.col("rows"))).alias("transactions"),
        F.count_if(~is_cell).alias("countries"),
        F.collect_list(F.when(is_cell, F.struct(*by, "rows", *measures))).alias(
            "cells"
        ),
    )
    return items.select(*SUPPORT_COLUMNS, F.inline("cells"))


def compute_majority_classes(transactions: DataFrame) -> DataFrame:
    """Compute each item's support, majority class (the lowest on ties) and that class's share."""
    return (
        count_with_support(transactions, ["class"])
        .groupBy(*SUPPORT_COLUMNS)
        .agg(
            F.max_by("class", F.struct("rows", -F.col("class"))).alias(
                "majority_class"
            ),
            (F.max("rows") / F.col("transactions")).alias("majority_share"),
        )
    )


def find_rejected_items(
    candidates: DataFrame, support_df: DataFrame, settings: StudySettings
) -> DataFrame:
    """Return the candidates that are ineligible for a model, filling missing counts with 0."""
    return (
        candidates.join(support_df, "item", "left")
        .fillna(0, ["transactions", "countries"])
        .filter(~is_eligible(settings))
    )
