"""Reports on the saved results of the main analysis.

Each job reads the results in ``output_dir``. If there are none yet, it runs ``indicator_goods``
first. Partially written results raise ``ValueError``.
"""

from pyspark.sql import DataFrame, SparkSession

from harvestlens.catalog import job
from harvestlens.operators.reporting import (
    get_top_results,
    build_chart_table,
    compute_extents,
)
from harvestlens.plans.models.indicators import (
    PREVIEW_ROWS,
    RESULTS_FOLDER,
    indicator_goods,
    read_results,
)
from harvestlens.settings import DEFAULT_SETTINGS, StudySettings
from harvestlens.sources import folders
from harvestlens.sources.outputs import CsvTable, Outputs

RANKED_RESULTS = 100


def _load_saved_results(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: StudySettings
) -> DataFrame:
    outputs = Outputs(spark, output_dir)
    results_dir = outputs.path(RESULTS_FOLDER)
    results_dir = CsvTable(spark, results_dir).location() or results_dir
    if not folders.exists(spark, results_dir):
        return indicator_goods(spark, data_dir, outputs.folder, settings, show=False)
    file_names = folders.list_dir(spark, results_dir)
    is_spark_output = not file_names or any(
        name.startswith(("part-", "_temporary")) for name in file_names
    )
    if is_spark_output and "_SUCCESS" not in file_names:
        raise ValueError(
            f"{results_dir} is only half written; remove it and run the analysis again"
        )
    return read_results(spark, results_dir)


@job
def top_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    count: int = RANKED_RESULTS,
) -> DataFrame:
    """Rank the commodities whose models best predict income class, breaking ties by name."""
    return get_top_results(
        _load_saved_results(spark, data_dir, output_dir, settings), count
    )


@job
def results_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    count: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first ``count`` results of a completed run, ordered by item name."""
    return (
        _load_saved_results(spark, data_dir, output_dir, settings)
        .orderBy("item")
        .limit(count)
    )


@job
def indicator_chart_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the source table for the results bar chart.

    Bar length encodes the commodity's accuracy, colour its ``share`` of the maximum transaction
    count, and ``height`` its country count, scaled from 0.3 to 0.9.
    """
    return build_chart_table(_load_saved_results(spark, data_dir, output_dir, settings))


@job
def result_extents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the value ranges of the results for the chart's legend and colour scale."""
    return compute_extents(_load_saved_results(spark, data_dir, output_dir, settings))
