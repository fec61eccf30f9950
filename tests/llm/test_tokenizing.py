"""Tests that encoding with the word cache produces exactly the same IDs as the tokenizer."""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from harvestlens.llm.batches import WordCache, TextBuffer
from harvestlens.llm.queries import (
    PACKING_TOKENIZER,
    STORE_TOKENIZER,
    resolve_tokenizer_path,
)
from harvestlens.llm.tokenizing import Encoder

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r.,'!1aAsΣé×😀の\x00\x1c\x7f\x85\xa0\u0301\u2003\u3000\u180e",
    "<|endoftext|>",
]


@cache
def both(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(resolve_tokenizer_path(name), 7), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, bounds, _ = encoder.encode(TextBuffer(pa.array(texts)))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == expected


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_ids_match_full_text_tokenization(name, texts):
    assert_same_ids(*both(name), texts)


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_characters_encode_correctly_at_any_word_position(name):
    chars = [chr(code_point) for code_point in range(0x600)]
    texts = [
        f"a {char} {char}x x{char} {char}{next_char}"
        for char, next_char in pairwise(chars)
    ]
    assert_same_ids(*both(name), texts)


def test_context_dependent_tokenizer_falls_back_to_full_text(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    assert_same_ids(
        Encoder(path, 7), tokenizer, ["First, this.\nThen that.", "", "End."]
    )


def test_sentence_starts_exclude_text_boundaries():
    encoded = both(PACKING_TOKENIZER)[0].encode(
        TextBuffer(pa.array(["a b. c! \n", "", "d\ne, f."]))
    )
    assert encoded.bounds.tolist() == [0, 6, 7, 13]
    assert encoded.sentence_starts.tolist() == [3, 8]


def test_full_cache_recomputes_uncached_words_correctly():
    cache_misses = []

    def compute_lengths(words: list[bytes]) -> pa.Array:
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    word_cache = WordCache(compute_lengths, max_bytes=500)
    for _ in range(3):
        words = [b"x" * (n % 60) for n in range(120)]
        assert word_cache(pa.array(words, pa.large_binary())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses.count(b"x") == 1 and cache_misses.count(b"x" * 59) == 3
