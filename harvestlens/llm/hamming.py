"""Link 64-bit fingerprints within a Hamming radius using covering LSH (Pagh 2016)."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.batches import run_start_mask, rebatch_by_group
from harvestlens.llm.components import EDGE_SCHEMA, contract_to_stars
from harvestlens.operators.skew import lookup_join
from harvestlens.sources.folders import materialize

_BUCKET_KEYS = ["mask", "key"]


def covering_masks(radius: int, fixed_mask: int = 0) -> np.ndarray:
    """Build bit masks such that any ``radius`` bits outside ``fixed_mask`` are unset in some mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. Every non-zero vector also
    defines a mask: the bits whose vector has an odd dot product with it. For any ``radius`` vectors
    one is orthogonal to them all, which guarantees a collision. Every mask includes ``fixed_mask``
    and, because the unit vectors are assigned first, at least one additional bit.
    """
    free_bits = np.array(
        [bit for bit in range(64) if not fixed_mask >> bit & 1], np.int64
    )
    vectors = np.array(sorted(range(1, 2 << radius), key=int.bit_count))
    has_bit = (
        np.bitwise_count(vectors[:, None] & np.resize(vectors, len(free_bits))) % 2
    )
    return (
        np.bitwise_or.reduce(has_bit.astype(np.int64) << free_bits, axis=1) | fixed_mask
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values within a Hamming radius.

    Each mask defines a hash table. Distances are checked exactly within each bucket, and tasks emit
    only a spanning forest of the matching pairs, which preserves their connected components.
    Buckets with more than ``max_bucket_size`` rows are neither truncated nor sent to a single task:
    they are rehashed on the bits in which their rows can still differ. Each pass roughly halves
    those bits, so the loop ends after a few passes without losing any pair.
    """
    if not 0 <= radius <= 7 or max_bucket_size < 1 << radius:
        raise ValueError(
            "Need a radius of 0 to 7, and buckets of at least 2^radius rows"
        )
    pending = fingerprints.select(F.lit(0).cast("bigint").alias("mask"), "fingerprint")
    tables = []
    while True:
        hashed = pending.mapInArrow(
            partial(_assign_buckets, radius), "mask bigint, fingerprint bigint"
        )
        hashed = hashed.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if tables:
            hashed = hashed.distinct()
        sizes = hashed.groupBy(*_BUCKET_KEYS).count()
        oversized = materialize(
            sizes.filter(F.col("count") > max_bucket_size).select(*_BUCKET_KEYS)
        )
        if oversized.isEmpty():
            break
        tables.append(lookup_join(hashed, oversized, _BUCKET_KEYS, "left_anti"))
        pending = materialize(lookup_join(hashed, oversized, _BUCKET_KEYS, "left_semi"))

    buckets = reduce(DataFrame.unionByName, tables, hashed).repartition(*_BUCKET_KEYS)
    return buckets.sortWithinPartitions(*_BUCKET_KEYS).mapInArrow(
        partial(_find_bucket_edges, radius), EDGE_SCHEMA
    )


def _assign_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fixed_masks, inverse = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        masks = np.array(
            [covering_masks(radius, mask) for mask in fixed_masks.tolist()]
        )[inverse]
        fingerprints = batch["fingerprint"].to_numpy().repeat(masks.shape[1])
        yield pa.record_batch({"mask": masks.ravel(), "fingerprint": fingerprints})


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket by increasing row offset, vectorised across buckets."""
    for batch in rebatch_by_group(batches, *_BUCKET_KEYS):
        fingerprints = batch["fingerprint"].to_numpy()
        is_first = np.append(
            run_start_mask(*(batch[name].to_numpy() for name in _BUCKET_KEYS)), True
        )
        rows, offset, pairs = np.arange(len(batch)), 0, []
        while len(rows):
            offset += 1
            rows = rows[~is_first[rows + offset]]
            left = fingerprints[rows]
            right = fingerprints[rows + offset]
            is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= radius
            pairs.append([left[is_close], right[is_close]])
        yield contract_to_stars(*np.concatenate(pairs, axis=1))
