"""Test that sequence packing finds optimal cuts and emits each token id once, in order."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from harvestlens.llm.packing import PackingCosts, find_optimal_cuts, pack_documents
from harvestlens.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    resolve_tokenizer_path,
)
from tests.helpers import configured, collect_with_shuffle_loss
from tests.llm.corpus import documents, make_edge_case_documents, generate_prose


def test_optimal_cuts_match_exhaustive_search():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.randint(1, 30)
        positions = [
            0,
            *accumulate(rng.randint(1, capacity) // 3 + 1 for _ in range(40)),
        ]
        penalty = {pos: rng.choice((0, 2, 9)) for pos in positions}

        min_cost = {0: 0}
        for end in positions[1:]:
            reachable = [start for start in min_cost if end - start <= capacity]
            min_cost[end] = (
                min(min_cost[pos] + capacity - (end - pos) for pos in reachable)
                + penalty[end]
            )

        cuts = find_optimal_cuts(positions, list(penalty.values()), capacity)
        assert (cuts[0], cuts[-1]) == (0, positions[-1]) and np.diff(
            cuts
        ).max() <= capacity
        assert (
            sum(capacity - (b - a) + penalty[b] for a, b in pairwise(cuts))
            == min_cost[positions[-1]]
        )


@pytest.mark.parametrize(
    ("texts", "pieces"),
    [
        # Padding is cheaper than truncating the second document.
        (["a b c d. e", "a. b c d"], [(0, 0, 7), (1, 0, 6)]),
        # An oversized document is split at a sentence boundary.
        (["a b c d e f. g h i j"], [(0, 0, 7), (0, 7, 5)]),
        # An oversized sentence is split at the sequence capacity.
        (["a " * 19], [(0, 0, 10), (0, 10, 10)]),
    ],
)
def test_cuts_prefer_document_then_sentence_boundaries(spark, texts, pieces):
    docs_df = documents(spark, enumerate(texts))
    costs = PackingCosts(10, 2, 8)
    packed_df = pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 2, costs
    )
    assert sorted(packed_df.select("doc_id", "start", "length").collect()) == pieces


@pytest.mark.parametrize(
    ("capacity", "loses_shuffle"), [(100, False), (4096, False), (100, True)]
)
def test_sequences_contain_each_token_once_in_order(spark, capacity, loses_shuffle):
    rows = [
        (n * 37 % 101, generate_prose(n, 9 * n)) for n in range(101)
    ] + make_edge_case_documents()
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    small_batch_config = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(spark, small_batch_config):
        packed_df = pack_documents(
            documents(spark, rows), tokenizer_path, 2, PackingCosts(capacity)
        )
        pieces = (
            collect_with_shuffle_loss(packed_df)
            if loses_shuffle
            else packed_df.collect()
        )
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))

    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths, paddings = zip(
            *((p.offset, p.length, p.padding) for p in sequence)
        )
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= capacity
        assert set(paddings) == {0 if total.bit_count() == 1 else capacity - total}

    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append([piece.doc_id, piece.doc_tokens])
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1]) - 2,
        )
        reconstructed[-1] += np.frombuffer(piece.ids, "<u4", piece.length).tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [(id_, [*tokenizer.encode(text or "").ids, 2]) for id_, text in rows]
    assert Counter(map(tuple, reconstructed)) == Counter(
        (id_, len(ids), *ids) for id_, ids in expected
    )
    doc_ids = [document[0] for document in reconstructed]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]


def test_sample_corpus_packs_with_low_padding_overhead(spark, sample_dir):
    sizes = (
        packed_pieces(spark, sample_dir).groupBy("sequence_id").sum("length").collect()
    )
    assert len(sizes) <= sum(size for _, size in sizes) // 4096 + 2
