"""Near-duplicate detection using SimHash (Charikar 2002) and an exact Hamming distance search."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from harvestlens.llm.batches import TextBuffer, map_texts
from harvestlens.llm.components import connected_components
from harvestlens.llm.hamming import find_hamming_edges
from harvestlens.llm.rows import drop_rows, keep_rows, row_key
from harvestlens.operators.skew import lookup_join
from harvestlens.sources.folders import materialize

_HASH_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. Repeated shingles count
    each time. A text with fewer than ``shingle_words`` words is a single shingle. Null texts and
    texts without words have fingerprint zero.
    """

    def fingerprint_batch(texts: TextBuffer) -> pa.Array:
        return pa.array(
            [_fingerprint(text_bytes, shingle_words) for text_bytes in texts],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "bigint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    digests = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so any
    number of exact duplicates costs one row. Null and empty texts all fall into one group. Rows
    are linked only by text, not by a shared id. Null ids sort last.

    Returns:
        For each input row, ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the
        group's minimum id) and ``is_first``, which flags the document with that id. Ties are
        broken by text hash.
    """
    fingerprints_df = materialize(
        docs.select(row_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    sort_key = F.struct(F.isnull("row.doc_id").alias("lacks_id"), "row")
    nodes_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    nodes_df = materialize(nodes_df)

    roots_df = connected_components(find_hamming_edges(nodes_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    members_df = lookup_join(nodes_df, roots_df, ["fingerprint"], "left")
    groups_df = members_df.groupBy(
        F.coalesce("root", "fingerprint").alias("group")
    ).agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    canonical_df = materialize(
        groups_df.filter("n > 1").select("group", F.col("first.row").alias("first"))
    )

    with_root_df = lookup_join(fingerprints_df, roots_df, ["fingerprint"], "left")
    with_group_df = with_root_df.withColumn("group", F.coalesce("root", "fingerprint"))
    canonical_key = F.coalesce("first", "row")
    return lookup_join(with_group_df, canonical_df, ["group"], "left").select(
        "row.*",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("row")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each near-duplicate group, preserving all columns."""
    groups_df = group_near_duplicates(docs, shingle_words, max_distance)
    counts_df = groups_df.groupBy("doc_id", "text_hash", "is_first").count()
    duplicates_df = materialize(counts_df.filter("NOT is_first OR count > 1"))
    unique_df = drop_rows(docs, duplicates_df)
    tied_keys_df = duplicates_df.filter("is_first")
    if tied_keys_df.isEmpty():
        return unique_df
    # A join cannot distinguish rows with the same id and text, so shuffle only these to deduplicate.
    nested_df = keep_rows(docs, tied_keys_df).select(
        row_key(), F.struct("*").alias("document")
    )
    deduplicated_df = nested_df.groupBy("row").agg(
        F.min_by("document", F.to_json("document")).alias("document")
    )
    return unique_df.union(deduplicated_df.select("document.*"))
