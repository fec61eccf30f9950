"""Utilities for processing Arrow batches within a task using bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from harvestlens.llm.rows import clean_text

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Byte roles for ``TextBuffer.words``: separator, part of a word, or single-byte word.
GAP, INSIDE, ALONE = 0, 1, 2

_MAX_SLICE_BYTES = 4 << 20


def build_byte_table(func: Callable[[int], int]) -> bytes:
    """Build a ``bytes.translate`` lookup table by applying ``func`` to all 256 byte values."""
    return bytes(map(func, range(256)))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return mask


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the ``data`` slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, max_bytes: int = _MAX_SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts that exceed ``max_bytes`` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(offsets // max_bytes)).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


class TextBuffer:
    """Texts stored in a contiguous UTF-8 buffer: text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.raw = data[bounds[0] : bounds[-1]].to_pybytes()
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.raw[start:end] for start, end in pairwise(self.bounds.tolist()))

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte through a lookup table from ``build_byte_table``."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def words(self, role_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return word start and end offsets based on byte roles. Words never span two texts."""
        roles = self.classes(role_table)
        continues_word = np.zeros(len(roles) + 1, bool)
        continues_word[1:-1] = (roles[1:] & roles[:-1]) == INSIDE
        continues_word[self.bounds] = False
        in_word = roles != GAP
        return (
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        )

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each span. Spans must be ascending and non-overlapping."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        return binary_array(self.data, offsets).take(np.arange(0, 2 * len(starts), 2))

    def code_points(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within their texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.bounds[text_indices]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - n_continuations


def map_texts(
    text: Column | str,
    func: Callable[[TextBuffer], pa.Array],
    return_type: str,
    max_bytes: int = _MAX_SLICE_BYTES,
) -> Column:
    """Compute one value per text in an Arrow UDF. Only the text column is sent to Python."""

    @F.arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(TextBuffer(texts[chunk])) for chunk in iter_slices(texts, max_bytes)]
        )

    return map_batch(clean_text(text))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans batches. The caller must limit group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = np.flatnonzero(
            run_start_mask(*(batch[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


class WordCache:
    """Memoize an expensive per-word function in Arrow arrays capped at roughly ``max_bytes``."""

    def __init__(
        self, compute: Callable[[list[bytes]], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._values = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        encoded = words.dictionary_encode()
        dict_indices = pc.index_in(self._words, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        values = self._values.take(cache_indices).take(encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            # Frequent words tend to appear early, so evict the newer half of the cache.
            older_half = slice(len(self._words) // 2)
            self._words, self._values = (
                self._words[older_half],
                self._values[older_half],
            )
        # Workers are reused across tasks and would otherwise retain memory from discarded arrays.
        pa.default_memory_pool().release_unused()
        return values

    def _learn(self, words: pa.Array) -> None:
        chunks = (
            words[span].to_numpy(zero_copy_only=False)
            for span in iter_slices(words, 1 << 13)
        )
        values = [self._compute(chunk.tolist()) for chunk in chunks]
        self._words = pa.concat_arrays([self._words, words])
        self._values = pa.concat_arrays([self._values, *values])


class _PickleByValue:
    """Wrapper that serializes an object with its class definition and unpickles as that object."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def share(model: object) -> Broadcast:
    """Broadcast a fixed-size model. Workers reuse their copy, including its cache, across tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))
