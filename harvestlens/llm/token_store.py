"""Distributed reader and writer for a corpus stored as entropy-coded token ids.

A store is a directory of three Parquet tables. Parquet is only a container for the encoded blocks:
it provides Spark's commit protocol, so a failed task leaves no partial output on any file system.

    frequencies   the frequency table shared by all blocks, built from corpus-wide token counts
    frames        runs of whole documents: their ids, lengths and encoded blocks (see ``rans``)
    shards        the global token offset of each range of documents; written last
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlens.llm.batches import (
    TextBuffer,
    binary_array,
    lengths_to_offsets,
    share,
    iter_slices,
)
from harvestlens.llm.rans import RansCoder, scale_counts
from harvestlens.llm.rows import sort_by_doc_id
from harvestlens.llm.tokenizing import Encoder
from harvestlens.operators.skew import lookup_join
from harvestlens.sources import folders

_LAYOUT_SCHEMA = """shard bigint, start_in_shard bigint, n_tokens bigint,
    doc_ids array<bigint>, doc_tokens array<bigint>"""
_RAW_FRAME_SCHEMA = (
    f"{_LAYOUT_SCHEMA}, ids binary, counts array<struct<id: bigint, n: bigint>>"
)
_ENCODED_FRAME_SCHEMA = f"{_LAYOUT_SCHEMA}, blocks array<binary>"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Each frame is a multi-megabyte row. Small row groups bound the reader's memory usage.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Write each document's token ids plus ``end_id`` to a new directory, ordered by document id.

    An empty or null text is stored as ``end_id`` alone. Null document ids sort first, ties are
    broken by a hash of the text, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    tokenize = partial(_tokenize, share(Encoder(tokenizer_path, end_id)))
    raw_frames = sort_by_doc_id(docs).mapInArrow(tokenize, _RAW_FRAME_SCHEMA)
    with folders.short_lived_scratch(spark):
        _write_frames(
            folders.materialize(
                raw_frames, compression="zstd", **_LARGE_ROW_PARQUET_OPTIONS
            ),
            path,
        )

    # The unpartitioned window is cheap: its input has one row per task of the write above.
    sizes = (
        _read_frames(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode a token store. An incomplete store or a corrupt block fails the job.

    Returns:
        One row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``, and
        ``ids`` as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{path}/shards")
    frequencies = _collect_by_token_id(spark.read.parquet(f"{path}/frequencies"))
    frames = lookup_join(_read_frames(spark, path), shards, ["shard"])
    return frames.mapInArrow(partial(_decode, frequencies), _DOCUMENT_SCHEMA)


def _write_frames(raw_frames: DataFrame, path: str) -> None:
    """Build one frequency table from all raw frames, then write it and the encoded frames."""
    frequencies = scale_counts(
        _collect_by_token_id(
            raw_frames.select(F.inline("counts")).groupBy("id").sum("n")
        )
    )
    used_ids = np.flatnonzero(frequencies)
    table = pa.table({"id": used_ids, "frequency": frequencies[used_ids]})
    raw_frames.sparkSession.createDataFrame(table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    frames = raw_frames.drop("counts").mapInArrow(
        partial(_encode, frequencies), _ENCODED_FRAME_SCHEMA
    )
    frames.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
        f"{path}/frames", compression="none"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_ENCODED_FRAME_SCHEMA).parquet(f"{path}/frames")


def _collect_by_token_id(df: DataFrame) -> np.ndarray:
    """Collect (token id, value) rows into a dense array, bounded by the vocabulary size."""
    ids, values = np.array(df.collect(), np.int64).reshape(-1, 2).T
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _tokenize(
    encoder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_dtype = np.min_scalar_type(encoder.value.vocabulary_size - 1)
    token_offset = 0
    for batch in batches:
        for docs in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            ids, bounds, _ = encoder.value.encode(TextBuffer(docs["text"]))
            counts = np.bincount(ids)
            sparse_counts = pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "start_in_shard": [token_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": _single_row_list_array(docs["doc_id"]),
                    "doc_tokens": [np.diff(bounds)],
                    "ids": [ids.astype(id_dtype).tobytes()],
                    "counts": _single_row_list_array(sparse_counts.to_struct_array()),
                }
            )
            token_offset += len(ids)


def _single_row_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode(
    frequencies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for batch in batches:
        for frame in pa.table(batch).to_batches(max_chunksize=1):
            id_buffer = frame["ids"][0].as_buffer()
            ids = np.frombuffer(
                id_buffer, f"u{id_buffer.size // frame['n_tokens'][0].as_py()}"
            )
            yield frame.drop_columns("ids").append_column("blocks", [coder.encode(ids)])


def _decode(
    frequencies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for batch in batches:
        for frame in batch.to_struct_array():
            ids = coder.decode(frame["blocks"].as_py())
            bounds = lengths_to_offsets(frame["doc_tokens"].values.to_numpy())
            if len(ids) != bounds[-1]:
                raise ValueError(
                    "A frame does not hold as many ids as its documents have"
                )
            start = frame["shard_start"].as_py() + frame["start_in_shard"].as_py()
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": binary_array(ids, bounds).cast(pa.binary()),
                }
            )
