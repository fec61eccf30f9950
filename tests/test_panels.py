"""Test features, income classes and the training table on manually verifiable inputs."""

from pyspark.sql import functions as F

from harvestlens.functions.features import rainfall_band
from harvestlens.plans.panels.income import gdp_quintiles, gdp_quintiles_known
from harvestlens.plans.panels.support import join_loss_audit
from harvestlens.plans.panels.transactions import training_transactions
from harvestlens.settings import StudySettings
from tests.helpers import assert_rows, write_tables


def test_rainfall_band_thresholds_use_nine_decimal_places(spark):
    boundaries = (1.0, 1.0000000000000002, 1.00000000049, 1.0000000005, 1.1)
    df = spark.createDataFrame(
        [(sign * z,) for z in boundaries for sign in (1, -1)], "z double"
    )
    anomaly_band = F.when(F.col("z") > 0, "wet").otherwise("dry")
    expected = F.when(F.abs(F.round("z", 9)) > 1, anomaly_band).otherwise("normal")
    assert df.filter(rainfall_band(F.col("z")) == expected).count() == 2 * len(
        boundaries
    )


def test_null_gdp_ranks_in_lowest_quintile_unless_dropped(spark, tmp_path):
    amounts = zip("abcdefg", [None, None, 10.0, 20.0, 20.0, 40.0, 50.0])
    data_dir = write_tables(
        tmp_path,
        gdp=[(country, 2000, amount) for country, amount in amounts],
        crops=[(country, 2000, "Mace", 1.0) for country in "ac"],
        weather=[(country, 2000) for country in "ac"],
    )
    all_countries_df = gdp_quintiles(spark, data_dir).select("country", "class")
    assert_rows(all_countries_df, zip("abcdefg", [1, 1, 2, 2, 3, 4, 5]))
    known_gdp_df = gdp_quintiles_known(spark, data_dir).select("country", "class")
    assert_rows(known_gdp_df, zip("cdefg", [1, 2, 3, 4, 5]))
    transactions_df = training_transactions(
        spark, data_dir, StudySettings(drop_missing_gdp=True)
    )
    assert_rows(transactions_df.select("country", "class"), [("c", 1)])


def test_crops_and_livestock_merge_across_decade_boundaries(spark, tmp_path):
    years = [-1, 0, 1999, 2000]
    data_dir = write_tables(
        tmp_path,
        crops=[("Aland", year, "Mace", 1.0) for year in [*years, 2001]],
        livestock=[("Aland", 1999, "Mace", 1.0), ("Aland", 2000, "Mace", 2.0)],
        weather=[("Aland", year, None, 7.0) for year in [*years, 2001]],
        gdp=[("Aland", year, 1.0) for year in [*years, 0]],
    )
    assert_rows(
        training_transactions(spark, data_dir).select("year", "change", "class"),
        [(-1, 0, 1), (0, 1, 1), (0, 1, 2), (1999, 0, 1), (1999, 1, 1), (2000, 1, 1)],
    )


def test_exclusion_lists_apply_per_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        crops=[(country, 2000, "Mace", 1.0) for country in "abc"],
        livestock=[(country, 2000, "Wool", 1.0) for country in "abc"],
        weather=[(country, 2000) for country in "abc"],
        gdp=[("c", 2000, 1.0), ("b", 2000, 2.0), ("a", 2000, 3.0)],
    )
    settings = StudySettings(
        excluded_from_crops=("a",),
        excluded_from_livestock=("b",),
        excluded_from_gdp=("c",),
    )
    result_df = training_transactions(spark, data_dir, settings).select(
        "country", "item", "class"
    )
    assert_rows(result_df, [("b", "Mace", 1), ("a", "Wool", 2)])
    audit_df = join_loss_audit(spark, data_dir, settings).select(
        "excluded", "matched", "no_gdp"
    )
    assert_rows(audit_df, [(1, 1, 1), (1, 1, 1)])
