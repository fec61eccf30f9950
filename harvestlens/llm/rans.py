"""Static range asymmetric numeral system (rANS, Duda 2013) with interleaved lanes (Giesen 2014).

A block holds up to 16,384 token ids and needs only the frequency table to be decoded. The id at
index ``i`` belongs to lane ``i mod 32``. Block layout, all little-endian:

    uint32       number of ids
    uint32       CRC-32 of the ids as uint32
    int64 x 32   checkpoint: the initial decoder state of each lane
    uint32 ...   renormalisation words, in the order the decoder reads them
"""

import zlib
from collections.abc import Sequence

import numpy as np

from harvestlens.llm.batches import lengths_to_offsets

SCALE_BITS = 20
LANES = 32
BLOCK_IDS = 16_384

_SCALE = 1 << SCALE_BITS
_STEPS = BLOCK_IDS // LANES
_WORD_BITS = 32
# Lane states stay in [2^30, 2^62). Encoding starts, and decoding ends, at the lower bound.
_STATE_BITS = 30
_MIN_STATE = 1 << _STATE_BITS
_HEADER_DTYPE = np.dtype(
    [("n_ids", "<u4"), ("checksum", "<u4"), ("states", "<i8", LANES)]
)


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalise counts to frequencies that sum to 2^20, keeping nonzero counts above zero."""
    frequencies = (counts > 0).astype(np.int64)
    free_slots = _SCALE - frequencies.sum()
    if free_slots < 0:
        raise ValueError(f"A frequency table holds {_SCALE} distinct ids at most")
    frequencies += (counts / max(counts.sum(), 1) * free_slots).astype(np.int64)
    frequencies[counts.argmax()] += _SCALE - frequencies.sum()
    return frequencies


class RansCoder:
    """rANS encoder and decoder for one frequency table, vectorised across lanes and blocks."""

    def __init__(self, frequencies: np.ndarray):
        if frequencies.sum() != _SCALE:
            raise ValueError("The frequency table is damaged")
        # An extra symbol pads the last block. It has probability 1, so it never changes the state.
        self._filler = len(frequencies)
        self._frequencies = np.append(frequencies, _SCALE)
        self._first_slots = np.append(lengths_to_offsets(frequencies)[:-1], 0)
        symbols = np.arange(self._filler, dtype=np.min_scalar_type(self._filler))
        self._slot_symbols = symbols.repeat(frequencies)

    def encode(self, ids: np.ndarray) -> list[bytes]:
        """Encode token ids into compressed blocks."""
        if not self._frequencies[:-1][ids].all():
            raise ValueError("An id is missing from the frequency table")
        padded_ids = np.pad(
            ids, (0, -len(ids) % BLOCK_IDS), constant_values=self._filler
        )
        grid = (
            padded_ids.reshape(-1, _STEPS, LANES)
            .swapaxes(0, 1)
            .astype(np.intp, order="C")
        )
        states = np.full(grid.shape[1:], _MIN_STATE)
        words = np.empty(grid.shape, "<u4")
        is_emitted = np.empty(grid.shape, bool)
        for step in reversed(range(_STEPS)):
            frequencies = self._frequencies.take(grid[step])
            needs_renorm = states >= frequencies << (
                _STATE_BITS + _WORD_BITS - SCALE_BITS
            )
            words[step], is_emitted[step] = states, needs_renorm
            quotients, remainders = np.divmod(
                states >> (needs_renorm * _WORD_BITS), frequencies
            )
            states = (
                (quotients << SCALE_BITS)
                + remainders
                + self._first_slots.take(grid[step])
            )

        blocks = []
        for block_idx, checkpoint in enumerate(states):
            block_tokens = ids[
                block_idx * BLOCK_IDS : (block_idx + 1) * BLOCK_IDS
            ].astype("<u4")
            header = np.array(
                (len(block_tokens), zlib.crc32(block_tokens), checkpoint), _HEADER_DTYPE
            )
            payload = words[:, block_idx].compress(is_emitted[:, block_idx].ravel())
            blocks.append(header.tobytes() + payload.tobytes())
        return blocks

    def decode(self, blocks: Sequence[bytes]) -> np.ndarray:
        """Decode any blocks and concatenate their ids. Raise ``ValueError`` on a corrupt block."""
        headers = np.frombuffer(
            b"".join(block[: _HEADER_DTYPE.itemsize] for block in blocks), _HEADER_DTYPE
        )
        payloads = [
            np.frombuffer(block, "<u4", offset=_HEADER_DTYPE.itemsize)
            for block in blocks
        ]
        words = np.concatenate([np.zeros(1, "<u4"), *payloads])
        last_read = lengths_to_offsets([len(payload) for payload in payloads])[
            :-1, None
        ]
        is_padding = (
            np.arange(BLOCK_IDS).reshape(_STEPS, 1, LANES) >= headers["n_ids"][:, None]
        )

        states = headers["states"]
        grid = np.empty(is_padding.shape, "<u4")
        for step in range(_STEPS):
            slots = states & (_SCALE - 1)
            grid[step] = symbols = self._slot_symbols.take(slots).astype(np.intp)
            symbols[is_padding[step]] = self._filler
            states = self._frequencies.take(symbols) * (states >> SCALE_BITS)
            states += slots - self._first_slots.take(symbols)
            needs_renorm = (states < _MIN_STATE).astype(np.int64)
            read_offsets = last_read + needs_renorm.cumsum(axis=1)
            states = states << needs_renorm * _WORD_BITS | needs_renorm * words.take(
                read_offsets, mode="clip"
            )
            last_read = read_offsets[:, -1:]

        decoded = [
            grid[:, block_idx].ravel()[:n_ids]
            for block_idx, n_ids in enumerate(headers["n_ids"])
        ]
        checksums = list(map(zlib.crc32, decoded))
        if (headers["checksum"] != checksums).any() or (states != _MIN_STATE).any():
            raise ValueError("A block of token ids fails its checksum")
        return np.concatenate([np.empty(0, "<u4"), *decoded])
