"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from harvestlens.catalog import all_jobs
from harvestlens.plans.models.pooled import all_harvests
from harvestlens.sources.inputs import read_table
from tests.helpers import configured, write_tables

JOBS = all_jobs()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("crop_features", 1),
        ("precipitation_anomaly", 1),
        ("rainfall_spells", 1),
        ("production_trends", 1),
        ("station_outliers", 1),
        ("pivot_station_readings", 1),
        ("requested_readings", 0),
        ("training_transactions", 6),
    ],
)
def test_plan_is_jvm_only_and_within_shuffle_limit(spark, odd_dir, name, shuffles):
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert plan.count("Exchange hashpartitioning") <= shuffles
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_rainfall_adjustment_uses_one_shuffle_and_one_arrow_pass(spark, odd_dir):
    plan = get_physical_plan(JOBS["station_adjusted_rainfall"](spark, odd_dir))
    assert re.findall("Exchange|Python|Arrow|Pandas", plan) == ["Arrow", "Exchange"]


def test_item_filter_is_pushed_down_to_both_production_scans(spark, odd_dir):
    plan = get_physical_plan(JOBS["item_transactions"](spark, odd_dir, item="Mace"))
    assert plan.count("EqualTo(item,Mace)") == 2
    assert "tavg" not in plan


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(JOBS["country_year_weather"](spark, odd_dir))
    assert "In(datatype, [PRCP,TAVG])" in plan
    assert "attributes" not in plan and "reported_at" not in plan


def test_pooled_predictions_include_true_labels_without_join(spark, odd_dir):
    assert not re.search(
        r"Join \[country",
        get_physical_plan(JOBS["pooled_income_model"](spark, odd_dir)),
    )


def test_series_is_sorted_once_per_median(spark, odd_dir):
    assert (
        get_physical_plan(JOBS["station_outliers"](spark, odd_dir)).count("sort_array")
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        JOBS["training_transactions"],
        JOBS["item_support"],
        JOBS["join_loss_audit"],
        JOBS["production_rain_correlation"],
        all_harvests,
    ],
)
def test_hot_country_year_key_triggers_aqe_skew_join(spark, tmp_path, query):
    keys = [(f"Land {number}", year) for number in range(50) for year in (2000, 2001)]
    data_dir = write_tables(
        tmp_path,
        crops=[
            (*key, f"Item {number}", key[1] / 7)
            for number in range(5000)
            for key in keys[:2]
        ],
        livestock=[(*key, "Mace", key[1] / 7) for key in keys],
        weather=[(*key, 1.0, key[1] / 7) for key in keys],
        gdp=[(*key, 1.0) for key in keys],
    )
    spark_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with configured(spark, spark_conf):
        df = query(spark, data_dir)
        df.collect()
    assert "Join(skew=true)" in get_physical_plan(df)
