"""Text tokenization with a word cache, so each distinct word is tokenized only once."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from harvestlens.llm.batches import (
    WHITE_SPACE,
    WordCache,
    TextBuffer,
    binary_array,
    build_byte_table,
    lengths_to_offsets,
    run_start_mask,
)

_OTHER, _SPACE, _STOP, _LETTER = range(4)
_BYTE_CLASSES = build_byte_table(
    lambda byte: _SPACE * (byte in WHITE_SPACE)
    + _STOP * (byte in b".,")
    + _LETTER * bytes([byte]).isalpha()
)

# The code points of the Latin, Greek and Cyrillic alphabets, whose letters never combine.
_ALPHABET_CODE_POINTS = range(0x500)

# Sample text used to detect tokenizers that depend on context across word boundaries.
_PROBE_TEXT = "It's one of the  best, e.g. in 1,000.5 ways...\n\n  Café\u00a0 au\tlait.\r\nThe end, . "


class EncodedBatch(NamedTuple):
    """Concatenated token ids of a batch of texts, with text and sentence offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_starts: np.ndarray


class Encoder:
    """Encodes texts using a ``tokenizers`` file and appends ``end_id`` to each.

    Texts are split at word boundaries and each piece's ids are cached. If that would differ from
    tokenizing the whole text, e.g. because the tokenizer adds a prefix space, the encoder falls
    back to whole texts. The fallback is slower and does not report sentence starts.
    As in the library, a special token's string inside a text is encoded as that token.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._spellings = _probe_character_mapping(self._tokenizer)
        letters = "".join(map(chr, self._spellings)).strip()
        self._plain_word = re.compile(f" [{letters}]+" if letters else "(?!)")
        self._memo = WordCache(self._tokenize)
        self._by_word = self._agrees_on_pieces()
        self.vocabulary_size = max(end_id, *self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: TextBuffer) -> EncodedBatch:
        """Return token ids, text offsets, and the offsets of sentences after each text's first."""
        byte_offsets = (
            _find_word_boundaries(texts) if self._by_word else np.unique(texts.bounds)
        )
        piece_ids = self._memo(binary_array(texts.data, byte_offsets))
        token_offsets = lengths_to_offsets(piece_ids.value_lengths().to_numpy())
        bounds = token_offsets[np.searchsorted(byte_offsets, texts.bounds)]
        ids = np.insert(piece_ids.flatten().to_numpy(), bounds[1:], self._end_id)

        sentence_starts = token_offsets[1:-1][_ends_sentence(texts, byte_offsets[1:-1])]
        sentence_starts = sentence_starts[
            run_start_mask(sentence_starts)
            & ~np.isin(sentence_starts, bounds, kind="table")
        ]
        end_ids_before = np.searchsorted(bounds, sentence_starts) - 1
        return EncodedBatch(
            ids, bounds + np.arange(len(bounds)), sentence_starts + end_ids_before
        )

    def _tokenize(self, pieces: list[bytes]) -> pa.Array:
        """Tokenize each piece. Plain words go directly to the model, which is much faster."""
        model_tokenize = self._tokenizer.model.tokenize
        is_plain_word = self._plain_word.fullmatch
        ids = [
            (
                [token.id for token in model_tokenize(piece.translate(self._spellings))]
                if is_plain_word(piece)
                else self._ids(piece)
            )
            for piece in map(bytes.decode, pieces)
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _agrees_on_pieces(self) -> bool:
        probe = TextBuffer(pa.array([_PROBE_TEXT]))
        pieces = binary_array(probe.data, _find_word_boundaries(probe)).to_pylist()
        return self._tokenize(pieces).flatten().to_pylist() == self._ids(_PROBE_TEXT)


def _probe_character_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the leading space and each letter that does not split a word to its preprocessed form."""

    def preprocess(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not tokenizer.pre_tokenizer
        or any(map(str.isalpha, added_tokens))
        or len(preprocess(" aa")) != 1
    ):
        return {}
    space_prefix = preprocess(" aa")[0].removesuffix("aa")
    words_by_code = {
        code: preprocess(f" a{chr(code)}a")
        for code in _ALPHABET_CODE_POINTS
        if chr(code).isalpha()
    }
    unsplit_words = {
        code: words[0] for code, words in words_by_code.items() if len(words) == 1
    }
    return {ord(" "): space_prefix} | {
        code: word[len(space_prefix) + 1 : -1] for code, word in unsplit_words.items()
    }


def _find_word_boundaries(texts: TextBuffer) -> np.ndarray:
    """Find text bounds, whitespace after a visible character, and "." or "," after a letter."""
    byte_classes = texts.classes(_BYTE_CLASSES)
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = byte_classes[1:] == _SPACE
    is_boundary[1:-1] = (byte_classes[:-1] == _LETTER) & (
        is_space | (byte_classes[1:] == _STOP)
    )

    spaces = (
        np.flatnonzero(is_space & (byte_classes[:-1] != _LETTER) & (data[:-1] > 0x20))
        + 1
    )
    # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    is_ambiguous = (data[spaces - 2] == 0xC2) | np.isin(
        data[spaces - 3], (0xE1, 0xE2, 0xE3)
    )
    is_boundary[spaces[~is_ambiguous]] = True
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _ends_sentence(texts: TextBuffer, byte_offsets: np.ndarray) -> np.ndarray:
    prev_bytes = texts.data[byte_offsets - 1]
    next_bytes = texts.data[byte_offsets]
    return np.isin(prev_bytes, tuple(b".!?")) | np.isin(next_bytes, tuple(b"\r\n"))
