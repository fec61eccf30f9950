"""Jobs that build, split and query the training table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.features import (
    CHANGE_AND_RAIN_FEATURES,
    CHANGE_FLAG_FEATURES,
    feature_vector,
)
from harvestlens.functions.sampling import is_sampled
from harvestlens.operators.assemble import (
    Panels,
    assemble_transactions,
    select_study_gdp,
)
from harvestlens.operators.holdout import with_band
from harvestlens.plans.panels.income import with_income
from harvestlens.plans.panels.production import crop_features, livestock_features
from harvestlens.plans.weather.climate import precipitation_anomaly
from harvestlens.settings import DEFAULT_SETTINGS, StudySettings
from harvestlens.sources.inputs import read_table

STAGE_COVERAGE_SQL = """
    SELECT stage, year, count(*) AS row_count, count(DISTINCT country) AS countries
    FROM (
        SELECT 'crops' AS stage, year, country FROM crops
        UNION ALL SELECT 'livestock', year, country FROM livestock
        UNION ALL SELECT 'weather', year, country FROM weather
        UNION ALL SELECT 'gdp', year, country FROM gdp
        UNION ALL SELECT 'full_data', year, country FROM full_data
    )
    GROUP BY stage, year
"""


def read_panels(spark: SparkSession, data_dir: str) -> Panels:
    """Read the four long-format panel tables from ``data_dir``."""
    return Panels(*(read_table(spark, data_dir, name) for name in Panels._fields))


def is_in_random_training_split(settings: StudySettings, repeat: int = 0) -> Column:
    """Return whether a transaction is in the training set of random split number ``repeat``.

    Rows that differ only in change or class describe the same harvest. They are assigned to the
    same set to prevent leakage between training and test data.
    """
    return is_sampled(
        ["item", "country", "year"], settings.train_share, settings.seed + repeat
    )


@job
def training_transactions(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join production change, rainfall anomaly and income class per country, year and commodity.

    All three are computed on their full tables before the join. Production rows with no matching
    weather or GDP row are dropped.
    """
    return assemble_transactions(read_panels(spark, data_dir), settings)


@job
def item_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    item: str = "Meat, drover's ulm",
) -> DataFrame:
    """Return the training rows for one commodity. Its name may contain special characters."""
    return training_transactions(spark, data_dir, settings).filter(
        F.col("item") == item
    )


@job
def labeled_features(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each training row's label and its feature vectors for both main models.

    ``coded_features`` holds only the change flag. ``features`` has six binary indicators: fall, rise,
    dry, normal, wet and unknown rainfall.
    """
    return with_band(training_transactions(spark, data_dir, settings)).select(
        "country",
        "year",
        "item",
        "change",
        F.col("class").alias("label"),
        feature_vector(CHANGE_FLAG_FEATURES).alias("coded_features"),
        feature_vector(CHANGE_AND_RAIN_FEATURES).alias("features"),
    )


@job
def train_test_split(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Randomly assign each transaction to 'train' or 'test'. Deterministic for a given seed."""
    split = F.when(is_in_random_training_split(settings), "train").otherwise("test")
    transactions = training_transactions(spark, data_dir, settings)
    return transactions.drop("zscore").withColumn("split", split)


@job
def stage_sql_views(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    question: str = STAGE_COVERAGE_SQL,
) -> DataFrame:
    """Register the pipeline stages as temporary views and run the SQL query in ``question``.

    The session-scoped views are ``crops``, ``livestock``, ``weather``, ``gdp`` and ``full_data``.
    The default query counts each stage's rows and distinct countries per year.
    """
    stages = {
        "crops": crop_features(spark, data_dir, settings),
        "livestock": livestock_features(spark, data_dir, settings),
        "weather": precipitation_anomaly(spark, data_dir),
        "gdp": with_income(
            select_study_gdp(read_table(spark, data_dir, "gdp"), settings)
        ),
        "full_data": training_transactions(spark, data_dir, settings),
    }
    for name, stage in stages.items():
        stage.createOrReplaceTempView(name)
    return spark.sql(question)
