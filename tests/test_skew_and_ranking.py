"""Test that skew-handling paths match the standard paths and distribute rows across partitions."""

from collections import Counter, defaultdict
from random import Random
from statistics import mean, median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from harvestlens.operators.backfitting import fit_adjusted_levels
from harvestlens.operators.ranking import (
    with_median_and_spread,
    with_position,
    with_tile,
)
from harvestlens.operators.skew import apply_by_group_size, fits_broadcast, lookup_join
from harvestlens.session import MAX_BROADCAST_BYTES
from tests.helpers import (
    assert_rows,
    configured,
    collect_with_shuffle_loss,
    collect_rows,
)


def test_broadcast_check_uses_actual_row_sizes(spark):
    long_names_df = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("name"))
    with configured(spark, {MAX_BROADCAST_BYTES: 50_000}):
        assert fits_broadcast(long_names_df.limit(10))
        assert not fits_broadcast(long_names_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_limits, how):
    keys = ["hot"] * 100 + [None] * 40 + ["unknown"] * 30 + ["a", "b", "c"]
    fact_df = spark.createDataFrame(
        [(key, n % 3) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    assert_rows(
        lookup_join(fact_df, lookup_df, ["key"], how),
        collect_rows(fact_df.join(lookup_df, "key", how)),
    )


def test_salted_join_returns_each_row_once_after_shuffle_file_loss(spark, tiny_limits):
    ids_df = spark.range(600).repartition(7)
    fact_df = ids_df.withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    )
    lookup_df = spark.range(50).select(F.col("id").alias("key"))
    joined_rows = collect_with_shuffle_loss(lookup_join(fact_df, lookup_df, ["key"]))
    assert sorted(row.id for row in joined_rows) == list(range(600))


def test_tied_rows_have_unique_positions_after_shuffle_file_loss(spark, tiny_limits):
    ties_df = spark.range(600, numPartitions=7).select((F.col("id") % 3).alias("value"))
    ranked_rows = collect_with_shuffle_loss(with_position(ties_df, [], ["value"]))
    expected = [(i + 1, i // 200) for i in range(600)]
    assert sorted((row.position, row.value) for row in ranked_rows) == expected


def test_salted_join_distributes_identical_rows_across_partitions(spark, tiny_limits):
    fact_df = spark.range(0, 640, numPartitions=32).select(
        (F.col("id") * 0).alias("id")
    )
    joined_df = lookup_join(fact_df, spark.range(3), ["id"])
    rows_per_partition = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert sum(rows_per_partition.values()) == 640
    assert max(rows_per_partition.values()) < 640 / 3


def test_salted_join_distributes_many_hot_keys(spark, tiny_limits):
    keys_df = spark.range(12_000).select(F.col("id").cast("int").alias("key"))
    fact_df = spark.range(0, 96 * 12_000, numPartitions=16).selectExpr(
        "id % 12000 AS key"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 40}):
        joined_df = lookup_join(fact_df, keys_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        key_stats_df = joined_df.groupBy("key").agg(
            F.count("*"), F.min("task") < F.max("task")
        )
        assert_rows(key_stats_df.drop("key"), [(96, True)] * 12_000)


def test_broadcast_check_avoids_full_scan_of_large_lookup(spark):
    lookup_df = spark.range(0, 10**12, numPartitions=10_000)
    assert not fits_broadcast(
        lookup_df.filter(F.assert_true(F.col("id") < 10**9).isNull())
    )


def test_groups_are_routed_by_size(spark, tiny_limits):
    keys = ["hot"] * 13 + [None] * 20 + ["fits"] * 12
    routed_df = apply_by_group_size(
        spark.createDataFrame([(key,) for key in keys], "key string"),
        ["key"],
        small=lambda df: df.withColumn("path", F.lit("small")),
        large=lambda df: df.withColumn("path", F.lit("large")),
    )
    expected = {("hot", "large"): 13, (None, "large"): 20, ("fits", "small"): 12}
    assert Counter(collect_rows(routed_df)) == expected


def test_distributed_tiles_match_ntile(spark, tiny_limits):
    rng = Random(1)
    rows = [
        (size, rng.choice([None, 0.0, 1.0, rng.random()]), rng.choice([None, "a", "b"]))
        for size in (1, 3, 5, 7, 13, 14, 101, 500)
        for _ in range(size)
    ]
    rows += [(None, 2.0, "copy")] * 63
    df = spark.createDataFrame(
        rows, "year int, amount double, country string"
    ).repartition(5)
    expected_tile = F.ntile(5).over(
        Window.partitionBy("year").orderBy("amount", "country")
    )
    result_df = with_tile(df, ["year"], ["amount", "country"], 5, "class")
    assert_rows(result_df, collect_rows(df.withColumn("class", expected_tile)))


def test_positions_are_global_without_partition_keys(spark, tiny_limits):
    ranked_df = with_position(spark.range(200).repartition(4), [], [F.desc("id")])
    assert_rows(ranked_df, [(i, 200 - i, 200) for i in range(200)])


def test_medians_are_exact_for_any_group_size(spark, tiny_limits):
    rng = Random(2)
    groups = {
        size: [float(rng.randrange(9)) for _ in range(size)]
        for size in (1, 2, 5, 40, 41)
    }
    rows = [
        (size, n, value)
        for size, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rows * 2 + [(5, 9, None)], "size int, n int, value double"
    )

    def compute_robust_stats(values):
        return (
            median(values),
            median(abs(value - median(values)) for value in values),
            len(values),
        )

    assert_rows(
        with_median_and_spread(df, ["size"], "value"),
        [(*row, *compute_robust_stats(groups[row[0]])) for row in rows],
    )


def test_adjusted_levels_match_reference_for_any_group_size(spark, tiny_limits):
    rng = Random(3)
    rows = [
        (group, f"s{rng.randrange(6)}", rng.randrange(2000, 2006), rng.uniform(0, 900))
        for group, size in (
            {f"small {n}": 1 + n % 11 for n in range(30)} | {"large": 30}
        ).items()
        for _ in range(size)
    ]

    def average_by_key(pairs):
        values_by_key = defaultdict(list)
        for key, value in pairs:
            values_by_key[key].append(value)
        return {key: mean(values) for key, values in values_by_key.items()}

    station_year_means = average_by_key((row[:3], row[3]) for row in rows).items()
    offsets = defaultdict(float)
    for _ in range(3):
        levels = average_by_key(
            ((g, y), x - offsets[g, s]) for (g, s, y), x in station_year_means
        )
        offsets = average_by_key(
            ((g, s), x - levels[g, y]) for (g, s, y), x in station_year_means
        )
    raw_means = average_by_key(((g, y), x) for (g, _, y), x in station_year_means)
    station_counts = Counter((g, y) for (g, _, y), _ in station_year_means)

    df = spark.createDataFrame(
        rows, "code string, station string, year int, value double"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        assert_rows(
            fit_adjusted_levels(df, "code", "station", "value", sweeps=3),
            [
                (*key, station_counts[key], raw_means[key], level)
                for key, level in levels.items()
            ],
        )
