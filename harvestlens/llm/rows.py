"""Helpers for building document row keys, sorting documents and filtering them by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.operators.skew import lookup_join


def clean_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key() -> Column:
    """Build the ``row`` join key from the id and text hash, to support null and duplicate ids."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("row")


def sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, globally sorted by id.

    The sort key includes the text hash to spread a hot id across partitions.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), clean_text("text").alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    return texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def drop_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join documents to ``keys_df`` on ``doc_id`` and ``text_hash``, keeping all columns."""
    return _filter_rows(docs, keys_df, "left_anti")


def keep_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join documents to ``keys_df`` on ``doc_id`` and ``text_hash``, keeping all columns."""
    return _filter_rows(docs, keys_df, "left_semi")


def _filter_rows(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    # Nest the caller's columns in a struct so they cannot collide with those the join adds.
    nested_df = docs.select(row_key(), F.struct("*").alias("document"))
    join_keys_df = keys_df.select(F.struct("doc_id", "text_hash").alias("row"))
    return lookup_join(nested_df, join_keys_df, ["row"], how).select("document.*")
