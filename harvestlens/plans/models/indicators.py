"""The main analysis: one income classifier per commodity, evaluated on a random split."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.features import (
    CHANGE_AND_RAIN_FEATURES,
    CHANGE_FLAG_FEATURES,
    FeatureSet,
)
from harvestlens.operators import naive_bayes
from harvestlens.operators.assemble import Panels, assemble_transactions
from harvestlens.operators.holdout import fit_and_predict, count_train_test_rows
from harvestlens.operators.support import (
    SUPPORT_COLUMNS,
    is_eligible,
    find_rejected_items,
)
from harvestlens.plans.panels.support import get_candidate_items
from harvestlens.plans.panels.transactions import (
    is_in_random_training_split,
    read_panels,
)
from harvestlens.settings import DEFAULT_SETTINGS, StudySettings
from harvestlens.sources import schemas
from harvestlens.sources.csv_files import read_csv, write_csv
from harvestlens.sources.folders import materialize
from harvestlens.sources.outputs import Outputs

RESULTS_FOLDER = "results.csv"
PREVIEW_ROWS = 100


class AnalysisResults(NamedTuple):
    """Accuracy for eligible commodities and support counts for ineligible ones."""

    results: DataFrame
    insufficient: DataFrame


def analyse(
    panels: Panels, features: FeatureSet, settings: StudySettings
) -> AnalysisResults:
    """Fit and evaluate all commodity models in one pass over the transactions."""
    counts = materialize(
        count_train_test_rows(
            assemble_transactions(panels, settings),
            is_in_random_training_split(settings),
        )
    )
    results = (
        fit_and_predict(
            counts.filter(is_eligible(settings)), ["item"], features, settings.smoothing
        )
        .groupBy(*SUPPORT_COLUMNS)
        .agg(naive_bayes.accuracy("test_rows").alias("accuracy"))
        .select(*schemas.RESULTS.names)
    )
    support_counts = counts.select(*SUPPORT_COLUMNS).distinct()
    return AnalysisResults(
        results,
        find_rejected_items(
            get_candidate_items(panels, settings), support_counts, settings
        ),
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read saved results. ``item`` is never null, so blanks are restored to empty strings."""
    return read_csv(spark, path, schemas.RESULTS).withColumn(
        "item", F.ifnull("item", F.lit(""))
    )


def _run_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: StudySettings,
    features: FeatureSet,
    show: bool,
) -> DataFrame:
    outputs = Outputs(spark, output_dir)
    path = outputs.unused_path(RESULTS_FOLDER)
    analysis = analyse(read_panels(spark, data_dir), features, settings)
    insufficient_items = outputs.csv("insufficient_items").replace(
        analysis.insufficient
    )
    write_csv(analysis.results, path)
    results = read_results(spark, path)
    if show:
        for title, df in (
            ("Results", results),
            ("Too little data for a model", insufficient_items),
        ):
            print(title)
            df.orderBy("item").show(PREVIEW_ROWS, truncate=False)
    return results


@job
def indicator_goods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    show: bool = True,
) -> DataFrame:
    """Evaluate one income classifier per commodity on production change and save the accuracies.

    The change flag is the only feature. Multinomial Naive Bayes learns nothing from a single
    feature, so each model predicts its majority class. The accuracy reflects class imbalance among
    a commodity's producers and is the baseline for ``indicator_goods_weather``.

    Writes the ``results.csv`` directory, which must not already exist, and the
    ``insufficient_items`` CSV table. With ``show``, prints up to 100 rows of each.
    """
    return _run_analysis(
        spark, data_dir, output_dir, settings, CHANGE_FLAG_FEATURES, show
    )


@job
def indicator_goods_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    show: bool = False,
) -> DataFrame:
    """Evaluate one income classifier per commodity on production change and rainfall anomaly.

    The features are the direction of change (decrease or increase) and the rainfall band (dry,
    normal, wet or unknown). Writes the same outputs as ``indicator_goods``.
    """
    return _run_analysis(
        spark, data_dir, output_dir, settings, CHANGE_AND_RAIN_FEATURES, show
    )
