"""Tests that per-task workload stays bounded and shuffle volume stays low as tables grow."""

import re
from collections.abc import Iterator
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from harvestlens.catalog import all_jobs
from harvestlens.operators import selection, skew, token_bayes
from harvestlens.plans.models.pooled import all_harvests
from harvestlens.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, ROWS_PER_TASK
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    configured,
    collect_rows,
    write_tables,
)

JOBS = all_jobs()


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    with configured(spark, {ROWS_PER_TASK: 500, "spark.sql.shuffle.partitions": 2}):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_shuffle_partitions(df: DataFrame) -> int:
    """Return the largest partition count of any hash-partitioned shuffle in the plan."""
    return max(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\),", get_physical_plan(df)
            ),
        )
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the row count of each shuffle, in descending order."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    df.collect()
    return sorted(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan()),
        reverse=True,
    )


def test_training_transactions_partitions_scale_with_input(spark, odd_dir, small_tasks):
    transactions_df = JOBS["training_transactions"](spark, odd_dir)
    assert get_max_shuffle_partitions(transactions_df) > 2
    assert_matches_sql(transactions_df, odd_dir, "training_transactions")


def test_harvests_are_packed_into_one_row_per_decade(spark, tmp_path):
    crops = [("Aland", year, "Mace", 1.0) for year in range(1970, 2000)]
    assert all_harvests(spark, write_tables(tmp_path, crops=crops)).count() == 3


def test_large_model_shuffles_only_rare_token_rows(spark, monkeypatch):
    rows = [(n, 1 + n % 2, f"rare {n}", 1.0) for n in range(20)] + [
        (0, 1, "common", 1.0)
    ]
    rows += [
        (20 + n, None, token, 1.0)
        for n in range(20)
        for token in ("common", f"rare {n}")
    ]
    tokens_df = spark.createDataFrame(
        rows, "id int, class int, token string, weight double"
    )
    train_args = (
        tokens_df,
        tokens_df.select("id", "class").distinct(),
        ["id"],
        2,
        1.0,
        1,
    )
    expected = collect_rows(token_bayes.self_train(*train_args))
    shuffled_tokens = set()
    salted_join = skew._salted_join

    def salted_join_spy(fact_df, lookup_df, keys, how):
        if keys == ["token"]:
            shuffled_tokens.update(row.token for row in fact_df.collect())
        return salted_join(fact_df, lookup_df, keys, how)

    monkeypatch.setattr(skew, "_salted_join", salted_join_spy)
    with configured(spark, {MAX_BROADCAST_BYTES: 500}):
        assert_rows(token_bayes.self_train(*train_args), expected)
    assert shuffled_tokens and "common" not in shuffled_tokens


@pytest.mark.parametrize("locations", [150, 300])
def test_adjusted_rainfall_partitions_scale_with_input(
    spark, tmp_path, small_tasks, locations
):
    readings = [
        (
            f"L{code}",
            f"s{n % 3}",
            datetime(2000 + n // 2, 1, 1),
            "PRCP",
            "",
            float(code + n * n),
        )
        for code in range(locations)
        for n in range(10)
    ]
    data_dir = write_tables(tmp_path, station_readings=readings)
    adjusted_df = JOBS["station_adjusted_rainfall"](spark, data_dir)
    assert get_max_shuffle_partitions(adjusted_df) == 3 * len(readings) / 500
    assert_matches_sql(adjusted_df, data_dir, "station_adjusted_rainfall")


def test_rainfall_join_uses_one_row_per_series(spark, tmp_path):
    years = range(1961, 2001)
    crops = [
        ("Aland", year, f"Item {n}", year % (n + 2))
        for n in range(20)
        for year in years
    ]
    weather = [("Aland", year, None, year % 7) for year in [*years[2:], 1999]]
    data_dir = write_tables(tmp_path, crops=crops, weather=weather)
    correlations_df = JOBS["production_rain_correlation"](spark, data_dir)
    assert get_shuffle_row_counts(correlations_df)[:3] == [len(crops), len(weather), 20]
    assert_matches_sql(correlations_df, data_dir, "production_rain_correlation")


def test_join_with_large_location_table_does_not_sort_readings(
    spark, odd_dir, tiny_limits, small_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "_HASH_TABLE_BYTES", 200)
    readings_df = JOBS["requested_readings"](spark, odd_dir)
    assert "Sort" not in get_physical_plan(readings_df)
    assert get_max_shuffle_partitions(readings_df) > 2
    assert_matches_sql(readings_df, odd_dir, "requested_readings")


@pytest.mark.parametrize("items", [50, 100])
def test_territorial_breaks_partitions_scale_with_input(
    spark, tmp_path, small_tasks, items
):
    crops = [
        ("Aland", year, f"Item {n}", 4.0 if 1980 <= year < 1999 else 2.0)
        for n in range(items)
        for year in range(1975, 2005)
    ]
    breaks_df = JOBS["territorial_breaks"](spark, write_tables(tmp_path, crops=crops))
    assert get_max_shuffle_partitions(breaks_df) == len(crops) / 500
    assert_rows(
        breaks_df, [("Aland", 1980, items, 0, items), ("Aland", 1999, items, items, 0)]
    )


def test_forward_selection_joins_votes_only_for_oversized_groups(spark, monkeypatch):
    rows = [
        (1, "a", 2, 2),
        (1, "b", 2, 1),
        (1, "c", 2, 2),
        (2, "b", 1, 1),
        (3, "b", 3, 3),
    ]
    predictions_df = spark.createDataFrame(
        rows, "id int, item string, class int, prediction int"
    )
    votes_df = selection.ballots(predictions_df, ["id"]).localCheckpoint()
    expected = [(1, "b", 3, 2), (2, "a", 3, 2), (3, "c", 3, 3)]
    with configured(spark, {MAX_GROUP_ROWS: 2}):
        assert_rows(selection.forward_selection(votes_df, ["id"], 3), expected)
    monkeypatch.setattr(
        type(votes_df), "join", lambda *_: pytest.fail("The ballots were joined")
    )
    assert_rows(selection.forward_selection(votes_df, ["id"], 3), expected)
