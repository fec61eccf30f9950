"""Pack documents into training sequences, in order, with cuts chosen by dynamic programming."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from harvestlens.llm.batches import TextBuffer, binary_array, share, iter_slices
from harvestlens.llm.rows import sort_by_doc_id
from harvestlens.llm.tokenizing import Encoder

_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, padding bigint, ids binary"""

# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SEQUENCE_BITS = 36


@dataclass(frozen=True)
class PackingCosts:
    """Cost model for packing. A padding token costs 1, and a cut between documents is free.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        sentence_cut: Cost of splitting a document at a sentence boundary.
        inner_cut: Cost of splitting within a sentence. Only allowed for sentences longer than this
            cost (a split saves at most the sentence's length in padding) or than ``capacity``.
    """

    capacity: int = 4096
    sentence_cut: int = 16
    inner_cut: int = 128

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 <= self.sentence_cut <= self.inner_cut:
            raise ValueError(
                f"Need a capacity, and 0 <= sentence_cut <= inner_cut: {self}"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    costs: PackingCosts = PackingCosts(),
) -> DataFrame:
    """Concatenate token ids in ``doc_id`` order and split them into sequences at minimum cost.

    Each task packs one ``doc_id`` range, so there is one short final sequence per partition. It
    packs a few megabytes of text at a time optimally, and carries the unfinished sequence forward.

    Every document ends in ``end_id``, the only token of an empty or null text. Null ids sort first,
    rows with the same id are ordered by text hash, and duplicate rows are each packed.

    Returns:
        One row per piece of a document: ``doc_id``, ``start`` within the document, ``length``,
        ``doc_tokens``, ``sequence_id`` (ascending, with gaps), ``offset`` within the sequence, the
        sequence's ``padding`` (none if its length is a power of two), and ``ids`` as little-endian
        unsigned 32-bit integers.
    """
    encoder = share(Encoder(tokenizer_path, end_id))
    return sort_by_doc_id(docs).mapInArrow(
        partial(_pack_partition, encoder, costs), _PIECE_SCHEMA
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int, open_end: bool = False
) -> list[int]:
    """Choose cuts from sorted positions, starting at the first, to minimise padding plus penalties.

    With ``score = cost + position``, a sequence from ``i`` to ``j`` gives ``score[j] = score[i] +
    capacity + penalty[j]``. The best ``i`` is therefore a sliding-window minimum, which a
    monotonic queue tracks in linear total time.

    Args:
        open_end: More tokens will follow, so up to ``capacity`` may be left after the last cut.
    """
    scores = [0] * len(positions)
    previous = [0] * len(positions)
    window = deque([0])
    for cut in range(1, len(positions)):
        while positions[cut] - positions[window[0]] > capacity:
            window.popleft()
        best = previous[cut] = window[0]
        score = scores[cut] = scores[best] + capacity + penalties[cut]
        while scores[window[-1]] >= score:
            window.pop()
        window.append(cut)

    min_cost_cut = min(reversed(window), key=lambda cut: scores[cut] - positions[cut])
    path = [min_cost_cut if open_end else len(positions) - 1]
    while path[-1]:
        path.append(previous[path[-1]])
    return [positions[cut] for cut in reversed(path)]


class _Pending(NamedTuple):
    """Buffer of token ids that are not packed yet. The first document may start before it."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    sentence_starts: np.ndarray

    def followed_by(self, other: "_Pending") -> "_Pending":
        return _Pending(
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.append(self.ids, other.ids),
            np.append(self.bounds, other.bounds[1:] + len(self.ids)),
            np.append(self.sentence_starts, other.sentence_starts + len(self.ids)),
        )

    def after(self, cut: int) -> "_Pending":
        first = np.searchsorted(self.bounds, cut, "right") - 1
        sentences = self.sentence_starts[self.sentence_starts > cut] - cut
        return _Pending(
            self.doc_ids[first:], self.ids[cut:], self.bounds[first:] - cut, sentences
        )

    def cuts(self, costs: PackingCosts, open_end: bool) -> np.ndarray:
        doc_bounds = self.bounds.clip(0)
        lengths = np.diff(np.sort(np.append(doc_bounds, self.sentence_starts)))
        is_long = lengths > min(costs.inner_cut, costs.capacity)
        is_candidate = np.append(is_long.repeat(lengths), True)
        is_candidate[doc_bounds] = is_candidate[self.sentence_starts] = True
        positions = np.flatnonzero(is_candidate)
        penalties = np.full(len(positions), costs.inner_cut)
        penalties[np.searchsorted(positions, self.sentence_starts)] = costs.sentence_cut
        penalties[np.searchsorted(positions, doc_bounds)] = 0
        cuts = find_optimal_cuts(
            positions.tolist(), penalties.tolist(), costs.capacity, open_end
        )
        return np.array(cuts)

    def pieces(
        self, cuts: np.ndarray, first_sequence_id: int, capacity: int
    ) -> pa.RecordBatch:
        piece_bounds = np.union1d(cuts, self.bounds.clip(0, cuts[-1]))
        starts = piece_bounds[:-1]
        doc_idx = np.searchsorted(self.bounds, starts, "right") - 1
        seq_idx = np.searchsorted(cuts, starts, "right") - 1
        seq_lengths = np.diff(cuts)[seq_idx]
        return pa.record_batch(
            {
                "doc_id": self.doc_ids.take(doc_idx),
                "start": starts - self.bounds[doc_idx],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(self.bounds)[doc_idx],
                "sequence_id": first_sequence_id + seq_idx,
                "offset": starts - cuts[seq_idx],
                "padding": np.where(
                    seq_lengths & (seq_lengths - 1), capacity - seq_lengths, 0
                ),
                "ids": binary_array(self.ids, piece_bounds).cast(pa.binary()),
            }
        )


def _pack_partition(
    encoder: Broadcast, costs: PackingCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoded_chunks = (
        _Pending(
            batch["doc_id"][chunk],
            *encoder.value.encode(TextBuffer(batch["text"][chunk])),
        )
        for batch in batches
        for chunk in iter_slices(batch["text"])
    )
    sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    pending = next(encoded_chunks, None)
    while pending:
        next_chunk = next(encoded_chunks, None)
        cuts = pending.cuts(costs, open_end=next_chunk is not None)
        yield pending.pieces(cuts, sequence_id, costs.capacity)
        sequence_id += len(cuts) - 1
        pending = (
            pending.after(cuts[-1]).followed_by(next_chunk) if next_chunk else None
        )
