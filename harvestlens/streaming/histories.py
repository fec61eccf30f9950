"""Yearly time series kept as streaming state, where the latest value for each year wins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.streaming.runner import current_batch_timestamp


def with_ingestion_metadata(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp (``batch``) and source file modification time (``written``)."""
    modified_at = F.col("_metadata.file_modification_time")
    return stream.withColumns(
        {"batch": current_batch_timestamp(), "written": modified_at}
    )


def build_histories(
    stream: DataFrame, series_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each series into a ``history`` array with one entry per year, sorted by year.

    Each entry includes its ``batch``. Duplicates for a year are resolved by latest batch, then
    newest file, then highest value.
    """

    def is_latest_for_year(entry: Column, index: Column) -> Column:
        return ~F.get("figures", index + 1)["year"].eqNullSafe(entry["year"])

    entries = F.sort_array(
        F.collect_set(F.struct("year", "batch", "written", value_col))
    )
    grouped = stream.groupBy(*series_keys).agg(entries.alias("figures"))
    return grouped.select(
        *series_keys, F.filter("figures", is_latest_for_year).alias("history")
    )
