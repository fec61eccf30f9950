"""Lossless round-trip tests for the rANS coder and the token store."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from harvestlens.llm.queries import (
    STORE_TOKENIZER,
    stored_tokens,
    resolve_tokenizer_path,
)
from harvestlens.llm.rans import BLOCK_IDS, LANES, RansCoder, scale_counts
from harvestlens.llm.token_store import read_token_store, write_token_store
from tests.helpers import configured
from tests.llm.corpus import documents, make_edge_case_documents, generate_prose


def generate_skewed_ids(count: int) -> np.ndarray:
    return (np.random.default_rng(count).zipf(1.3, count) % 70_000).astype(np.uint32)


def build_coder(ids: np.ndarray) -> RansCoder:
    return RansCoder(scale_counts(np.bincount(ids, minlength=1)))


@pytest.mark.parametrize(
    "count", [0, 1, LANES + 1, BLOCK_IDS - 1, BLOCK_IDS, 3 * BLOCK_IDS + 5]
)
def test_blocks_round_trip_together_and_individually(count):
    for ids in (generate_skewed_ids(count), np.full(count, 5, np.uint32)):
        coder = build_coder(ids)
        blocks = coder.encode(ids)
        assert np.array_equal(coder.decode(blocks), ids)
        for index, block in enumerate(blocks):
            assert np.array_equal(
                coder.decode([block]), ids[index * BLOCK_IDS :][:BLOCK_IDS]
            )


def test_compressed_size_is_close_to_entropy():
    ids = generate_skewed_ids(500_000)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    bits_per_token = 8 * sum(map(len, build_coder(ids).encode(ids))) / len(ids)
    assert bits_per_token < 1.03 * -(probabilities * np.log2(probabilities)).sum()


@pytest.mark.parametrize("place", [0, 5, 9, 300, 2000, -1])
def test_checksum_detects_bit_flip(place):
    ids = generate_skewed_ids(10_000)
    coder = build_coder(ids)
    # Deliberately corrupt the block by flipping one bit.
    block = bytearray(coder.encode(ids)[0])
    block[place] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        coder.decode([bytes(block)])


def test_sharded_store_returns_all_documents_in_order(spark, tmp_path):
    rows = [
        (n * 37 % 101, generate_prose(n, 20 * n)) for n in range(101)
    ] + make_edge_case_documents()
    path = str(tmp_path / "store")
    tokenizer_path = resolve_tokenizer_path(STORE_TOKENIZER)
    multi_shard_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "6",
    }
    with configured(spark, multi_shard_conf):
        write_token_store(documents(spark, rows), path, tokenizer_path, end_id=0)
    stored = sorted(read_token_store(spark, path).collect(), key=lambda row: row.start)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [(id_, (*tokenizer.encode(text or "").ids, 0)) for id_, text in rows]
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in stored
    ]
    assert Counter(actual) == Counter(expected)
    non_null_ids = sorted(id_ for id_, _ in rows if id_ is not None)
    assert [row.doc_id for row in stored] == [None, None, *non_null_ids]
    end_offsets = np.cumsum([len(ids) for _, ids in actual]).tolist()
    assert [row.start + row.n_tokens for row in stored] == end_offsets and stored[
        0
    ].start == 0
    assert pq.read_table(f"{path}/shards").num_rows > 3
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), path, tokenizer_path, end_id=0)


def test_stored_tokens_reports_offsets_lengths_and_checksums(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORE_TOKENIZER))
    start = 0
    expected = []
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*tokenizer.encode(row["text"] or "").ids, 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_tokens(spark, sample_dir).collect()) == expected
