"""Voting ensembles of per-commodity models and greedy selection of commodity baskets."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.operators.assemble import COUNTRY_YEAR
from harvestlens.operators.selection import (
    VOTE_COLUMNS,
    ballots,
    count_votes,
    forward_selection,
    greedy_cover,
)
from harvestlens.operators.support import filter_eligible_rows
from harvestlens.plans.models.backtest import backtest
from harvestlens.plans.panels.transactions import training_transactions
from harvestlens.settings import DEFAULT_SETTINGS, StudySettings
from harvestlens.sources.folders import materialize
from harvestlens.sources.outputs import Outputs


def _build_ballots(
    spark: SparkSession, data_dir: str, settings: StudySettings
) -> DataFrame:
    transactions = training_transactions(spark, data_dir, settings)
    return ballots(
        backtest(transactions, Outputs(spark).table("models"), settings), COUNTRY_YEAR
    )


@job
def country_income_vote(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each country's class per test year by plurality vote of its commodity models."""
    votes = [F.col(name) for name in VOTE_COLUMNS.values()]
    return count_votes(_build_ballots(spark, data_dir, settings), COUNTRY_YEAR).select(
        *COUNTRY_YEAR,
        "prediction",
        F.greatest(*votes).alias("votes"),
        reduce(add, votes).alias("total_votes"),
        "class",
    )


@job
def indicator_basket_cover(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    steps: int = 10,
) -> DataFrame:
    """Greedily select a small basket of eligible commodities to maximize country coverage.

    A commodity is only a useful indicator for the countries that produce it.
    """
    producers = (
        training_transactions(spark, data_dir, settings)
        .groupBy("item", "country")
        .count()
    )
    eligible_pairs = materialize(
        filter_eligible_rows(producers, settings, "count").drop("count")
    )
    return greedy_cover(eligible_pairs, "country", steps).withColumnsRenamed(
        {"added": "new_countries", "covered": "covered_countries"}
    )


@job
def indicator_forward_selection(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    steps: int = 5,
) -> DataFrame:
    """Run forward selection on commodities to maximize the ensemble's correct country-years."""
    return forward_selection(
        materialize(_build_ballots(spark, data_dir, settings)), COUNTRY_YEAR, steps
    )
