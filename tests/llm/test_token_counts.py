"""Test WordPiece automaton token counts against greedy longest-match tokenization."""

import random
import re
import string
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from harvestlens.llm.queries import (
    COUNTING_VOCABULARY,
    STORE_TOKENIZER,
    resolve_tokenizer_path,
)
from harvestlens.llm.token_counts import WordPieceAutomaton, count_word_pieces
from tests.llm.corpus import documents, make_edge_case_documents, count_values


def count_greedy_tokens(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    token_count, pos = 0, 0
    while pos < len(word):
        vocabulary = continuation_pieces if pos else initial_pieces
        ends = range(pos + 1, min(pos + 20, len(word)) + 1)
        match_ends = [end for end in ends if word[pos:end] in vocabulary]
        if not match_ends:
            return 0
        token_count, pos = token_count + 1, match_ends[-1]
    return token_count


def test_counts_match_brute_force_for_random_vocabularies():
    rng = random.Random(4)

    def generate_strings(count: int, max_length: int) -> set[str]:
        return {
            "".join(rng.choices("abéè", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    for _ in range(200):
        initial_pieces = generate_strings(25, 5)
        continuation_pieces = generate_strings(25, 5)
        automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
        for word in generate_strings(60, 14):
            assert automaton.count(word.encode()) == count_greedy_tokens(
                word, initial_pieces, continuation_pieces
            )


def test_counts_from_vocabulary_files_match_tokenizers_library(tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    tokenizer = Tokenizer(
        models.WordPiece({piece: id_ for id_, piece in enumerate(pieces)})
    )
    tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "pieces.txt").write_text("\n".join(pieces) + "\n")
    for name in ("pieces.json", "pieces.txt"):
        automaton = WordPieceAutomaton.from_file(str(tmp_path / name))
        for word in ("abcdz", "abcdy", "abcdx", "abcd", "a", "b"):
            assert max(automaton.count(word.encode()), 1) == len(
                tokenizer.encode(word).ids
            )
    with pytest.raises(ValueError, match="does not mark"):
        WordPieceAutomaton.from_file(resolve_tokenizer_path(STORE_TOKENIZER))


def test_document_counts_match_brute_force(spark):
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    model = SentencePieceProcessor(model_file=path)
    pieces = set(model.id_to_piece(list(range(len(model)))))
    initial_pieces = {piece[1:] for piece in pieces if piece[0] == "▁"}
    punctuation = re.escape(string.punctuation)

    def compute_expected_counts(text: str | None) -> tuple[int, int, int]:
        words = re.findall(
            rf"[{punctuation}]|[^\s{punctuation}]+", text or "", re.ASCII
        )
        token_counts = [
            count_greedy_tokens(word, initial_pieces, pieces) for word in words
        ]
        return (
            len(words),
            sum(token_counts) + token_counts.count(0),
            token_counts.count(0),
        )

    rows = make_edge_case_documents()
    counts_col = count_word_pieces("text", WordPieceAutomaton.from_file(path)).alias(
        "counts"
    )
    actual = count_values(
        documents(spark, rows).select("doc_id", counts_col), "doc_id", "counts.*"
    )
    assert actual == Counter(
        (id_, *compute_expected_counts(text)) for id_, text in rows
    )
