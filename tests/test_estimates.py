"""Tests that validate approximate aggregations and clustering against exact results."""

from collections import Counter

import numpy as np
import pytest

from harvestlens.operators.clustering import with_cluster
from harvestlens.plans.panels.income import approx_gdp_quintiles
from harvestlens.plans.panels.production import approx_item_support
from harvestlens.plans.weather.climate import climate_clusters
from harvestlens.plans.weather.feed import (
    approx_rainfall_percentiles,
    approx_station_coverage,
)
from tests.helpers import (
    assert_rows,
    configured,
    connect_duckdb,
    collect_rows,
    write_tables,
)


def assert_is_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def assert_counts_are_close(approx_df, exact_rows):
    """Assert that the last two count columns are within tolerance and the rest match exactly."""
    estimates = {row[:-2]: row[-2:] for row in collect_rows(approx_df)}
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:-2]] == pytest.approx(row[-2:], rel=0.03, abs=1)


def test_approx_gdp_quintiles(spark, mixed_dir):
    sql = "SELECT year, list(amount) FROM gdp WHERE amount IS NOT NULL GROUP BY year"
    amounts_by_year = dict(connect_duckdb(mixed_dir).sql(sql).fetchall())
    cutoffs = collect_rows(approx_gdp_quintiles(spark, mixed_dir))
    assert sorted(row[:2] for row in cutoffs) == [
        (y, c) for y in sorted(amounts_by_year) for c in range(1, 5)
    ]
    for year, label, non_null_count, cutoff in cutoffs:
        assert non_null_count == len(amounts_by_year[year])
        assert_is_quantile(cutoff, amounts_by_year[year], label / 5, 0.005)


def test_approx_rainfall_percentiles(spark, mixed_dir):
    sql = """SELECT code, list(value) FROM station_readings
             WHERE datatype = 'PRCP' AND value IS NOT NULL GROUP BY code"""
    values_by_code = dict(connect_duckdb(mixed_dir).sql(sql).fetchall())
    percentiles = collect_rows(approx_rainfall_percentiles(spark, mixed_dir))
    assert sorted(row[:2] for row in percentiles) == sorted(
        (c, len(v)) for c, v in values_by_code.items()
    )
    for code, _, *estimates in percentiles:
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9)):
            assert_is_quantile(estimate, values_by_code[code], quantile, 0.01)


def test_approx_item_support(spark, mixed_dir):
    sql = """SELECT item, count(*), count(DISTINCT country), count(DISTINCT (country, year))
             FROM (FROM crops UNION ALL FROM livestock)
             WHERE COLUMNS(*) IS NOT NULL GROUP BY item"""
    exact_rows = connect_duckdb(mixed_dir).sql(sql).fetchall()
    assert_counts_are_close(approx_item_support(spark, mixed_dir), exact_rows)


def test_approx_station_coverage(spark, mixed_dir):
    sql = """SELECT datatype, year(date) // 10 * 10 AS decade,
                 count(*), count(DISTINCT station), count(DISTINCT code)
             FROM station_readings WHERE value IS NOT NULL GROUP BY datatype, ROLLUP (decade)"""
    exact_rows = connect_duckdb(mixed_dir).sql(sql).fetchall()
    assert_counts_are_close(approx_station_coverage(spark, mixed_dir), exact_rows)


def test_climate_clusters_are_compact_converged_and_deterministic(spark, mixed_dir):
    clustered_df = climate_clusters(spark, mixed_dir)
    sql = """FROM (SELECT country, avg(tavg), avg(prcp) FROM weather GROUP BY country)
             WHERE COLUMNS(*) IS NOT NULL"""
    assert_rows(
        clustered_df.drop("cluster"), connect_duckdb(mixed_dir).sql(sql).fetchall()
    )

    rows = collect_rows(clustered_df)
    means = np.array([row[1:3] for row in rows])
    labels = np.array([row[3] - 1 for row in rows])
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])

    partitioning_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    with configured(spark, partitioning_conf):
        assert_rows(climate_clusters(spark, mixed_dir), rows)


@pytest.mark.parametrize("sizes", [[3], [1, 4, 2], [300, 1, 1, 2, 1]])
def test_up_to_k_distinct_climates_form_separate_clusters(spark, tmp_path, sizes):
    weather = [
        (f"Land {climate_index} {country_index}", 2000, 0.1, 10.0**climate_index)
        for climate_index, size in enumerate(sizes)
        for country_index in range(size)
    ]
    clustered_df = climate_clusters(spark, write_tables(tmp_path, weather=weather))
    assert Counter(row.cluster for row in clustered_df.collect()) == dict(
        enumerate(sizes, 1)
    )


def test_warns_when_clustering_does_not_converge(spark):
    points_df = spark.range(300).selectExpr("sqrt(id) AS x", "double(id % 17) AS y")
    with pytest.warns(RuntimeWarning, match="not settled"):
        with_cluster(points_df, ["x", "y"], clusters=5, seed=1, max_passes=1)
