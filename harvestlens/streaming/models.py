"""Streaming jobs for incremental model training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.operators.assemble import Panels, assemble_transactions
from harvestlens.operators.holdout import CELL_KEYS, with_band
from harvestlens.operators.skew import lookup_join
from harvestlens.plans.models.backtest import (
    build_decision_table,
    fit_models,
    select_test_years,
    load_models,
    build_model_table,
    score,
)
from harvestlens.settings import DEFAULT_SETTINGS, StudySettings
from harvestlens.sources import schemas
from harvestlens.sources.inputs import has_table, read_table
from harvestlens.sources.upserts import UpsertTable, format_batch_name
from harvestlens.streaming.runner import CATCH_UP, StreamOptions, StreamRun

_TRANSACTIONS_TABLE = "training_transactions"


def _ensure_transactions_dir(
    run: StreamRun, data_dir: str, settings: StudySettings
) -> str:
    """Return the directory containing the training transactions, building them if needed.

    If ``data_dir`` lacks the table, it is assembled from the long-format inputs and written once
    to the output directory.
    """
    run.depends_on("settings", settings)
    if has_table(run.outputs.spark, data_dir, _TRANSACTIONS_TABLE):
        return data_dir
    panels = Panels(*(run.fixed(data_dir, name) for name in Panels._fields))
    run.outputs.table(_TRANSACTIONS_TABLE).read_or_build(
        lambda: assemble_transactions(panels, settings)
    )
    return run.outputs.folder


@job
def stream_model_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update each commodity's classifier as training rows arrive, without rereading old rows.

    The state holds at most 40 counts per item. Maintains the ``live_models`` table, which has the
    same columns as ``naive_bayes_fit`` but covers all items and years.
    """
    run = StreamRun(spark, output_dir, "live_models", options)
    stream = run.arriving(
        _ensure_transactions_dir(run, data_dir, settings), _TRANSACTIONS_TABLE
    )
    counts = (
        with_band(stream.filter(F.col("item").isNotNull()))
        .groupBy("item", *CELL_KEYS)
        .count()
    )
    counts_table = UpsertTable(
        run.outputs, "model_counts", counts.schema, ["item", *CELL_KEYS], ["item"]
    )
    keys = ["item", "class", "feature"]
    models_table = UpsertTable(
        run.outputs, "live_models", schemas.MODELS, keys, ["item"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        items = counts_table.upsert(batch_df, batch_id).select("item").distinct()
        item_counts = lookup_join(
            counts_table.read_around(items), items, ["item"], "left_semi"
        )
        models_table.upsert(
            build_model_table(item_counts, "count", settings.smoothing), batch_id
        )

    run.each_batch(counts, process_batch)
    return models_table.read()


@job
def stream_income_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Score incoming rows with the saved models and track accuracy per commodity and year.

    Loads the ``models`` table from ``output_dir``, fitting the models first if it is missing.
    Appends each prediction to ``scored_rows`` exactly once and maintains ``scoring_monitor``.
    """
    run = StreamRun(spark, output_dir, "scoring_monitor", options)
    keys = ["item", "year"]
    input_dir = _ensure_transactions_dir(run, data_dir, settings)
    models_table = run.outputs.table("models")
    if models_table.location() is None:
        models_table.replace(
            fit_models(read_table(spark, input_dir, _TRANSACTIONS_TABLE), settings)
        )
    decisions = build_decision_table(load_models(models_table, settings))
    run.depends_on_files("models", models_table.location())
    predictions_table = run.outputs.batches("scored_rows", schemas.PREDICTIONS)
    monitor_table = UpsertTable(
        run.outputs, "scoring_monitor", schemas.SCORING_MONITOR, keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = predictions_table.append(
            format_batch_name(batch_id),
            lambda: score(select_test_years(batch_df, settings), decisions),
        )
        batch_counts = scored.groupBy(*keys).agg(
            F.count("*").alias("scored"),
            F.count_if(F.col("prediction") == F.col("class")).alias("correct"),
        )
        existing_counts = (
            monitor_table.read_around(scored)
            .join(batch_counts, keys, "left_semi")
            .drop("accuracy")
        )
        totals = (
            existing_counts.unionByName(batch_counts)
            .groupBy(*keys)
            .agg(F.sum("scored").alias("scored"), F.sum("correct").alias("correct"))
        )
        monitor_table.upsert(
            totals.withColumn("accuracy", F.col("correct") / F.col("scored")), batch_id
        )

    run.each_batch(run.arriving(input_dir, _TRANSACTIONS_TABLE), process_batch)
    return monitor_table.read()
