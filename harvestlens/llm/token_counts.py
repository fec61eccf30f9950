"""Greedy WordPiece token counts in linear time (Song et al. 2021), without building the tokens."""

import json
import string
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from harvestlens.llm.batches import (
    ALONE,
    GAP,
    INSIDE,
    WHITE_SPACE,
    WordCache,
    TextBuffer,
    build_byte_table,
    map_texts,
    lengths_to_offsets,
    share,
)

_PUNCTUATION = string.punctuation.encode()
_BYTE_ROLES = build_byte_table(
    lambda byte: (
        GAP if byte in WHITE_SPACE else ALONE if byte in _PUNCTUATION else INSIDE
    )
)

# Trie roots for word-initial and continuation pieces, and a sentinel for a missing failure link.
_START, _GO_ON, _NOWHERE = 0, 1, -1


class WordPieceAutomaton:
    """A byte-level vocabulary trie for longest-match-first tokenization without backtracking.

    When a node has no edge for the next byte, the greedy match over the bytes read is final. Each
    node stores the number of pieces this emits (failure pops) and a failure link to the node for
    the remaining bytes.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in ((_START, initial_pieces), (_GO_ON, continuation_pieces)):
            for piece in pieces:
                node = root
                for byte in piece.encode():
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        self._children = children
        self._links = [_NOWHERE] * len(children)
        self._popped = [0] * len(children)
        self._link_nodes(terminal_nodes)

    @classmethod
    def from_file(cls, path: str) -> "WordPieceAutomaton":
        """Load a SentencePiece ``.model``, a WordPiece ``.json``, or a list with ``##`` prefixes."""
        if path.endswith(".model"):
            model = SentencePieceProcessor(model_file=path)
            pieces = [
                model.id_to_piece(piece_id)
                for piece_id in range(len(model))
                if not (
                    model.is_control(piece_id)
                    or model.is_unknown(piece_id)
                    or model.is_byte(piece_id)
                )
            ]
            return cls(*_split_by_prefix(pieces, "▁"))
        content = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            model = json.loads(content)["model"]
            pieces = list(model["vocab"])
            prefix = model.get("continuing_subword_prefix")
            if not prefix:
                raise ValueError(
                    f"{path} does not mark the pieces that continue a word"
                )
        else:
            pieces, prefix = content.split("\n"), "##"
        continuation_pieces, initial_pieces = _split_by_prefix(pieces, prefix)
        return cls(initial_pieces, continuation_pieces)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in the word, or 0 if greedy matching fails."""
        children = self._children
        failure_links = self._links
        pop_counts = self._popped
        node, n_pieces = _START, 0
        for byte in word:
            while byte not in children[node]:
                n_pieces = n_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][byte]
        while node != _GO_ON:
            n_pieces = n_pieces + pop_counts[node]
            node = failure_links[node]
            if node == _NOWHERE:
                return 0
        return n_pieces

    def _link_nodes(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, since a link always points to a shallower node."""
        children = self._children
        failure_links = self._links
        pop_counts = self._popped
        queue = deque([_START, _GO_ON])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = _GO_ON, 1
                    continue
                fallback = failure_links[parent]
                n_pieces = pop_counts[parent]
                while fallback != _NOWHERE and byte not in children[fallback]:
                    fallback, n_pieces = (
                        failure_links[fallback],
                        n_pieces + pop_counts[fallback],
                    )
                if fallback != _NOWHERE:
                    failure_links[node], pop_counts[node] = (
                        children[fallback][byte],
                        n_pieces,
                    )


def _split_by_prefix(pieces: list[str], prefix: str) -> tuple[list[str], list[str]]:
    stripped = [
        piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
    ]
    return stripped, [piece for piece in pieces if not piece.startswith(prefix)]


def count_word_pieces(text: Column | str, automaton: WordPieceAutomaton) -> Column:
    """Compute a text's ``n_words``, ``n_tokens`` and ``n_unknown`` counts without a shuffle.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is its own word. A word
    that cannot be tokenized counts as one unknown token. There is no maximum word length. Null and
    empty texts have zero counts. Matching is case-sensitive, so lowercase the text first when
    using an uncased vocabulary.
    """
    cache = share(
        WordCache(lambda words: pa.array(map(automaton.count, words), pa.int32()))
    )

    def count_batch(texts: TextBuffer) -> pa.Array:
        starts, ends = texts.words(_BYTE_ROLES)
        piece_counts = cache.value(texts.take(starts, ends)).to_numpy()
        word_offsets = np.searchsorted(starts, texts.bounds)
        n_known, n_unknown = (
            np.diff(lengths_to_offsets(arr)[word_offsets])
            for arr in (piece_counts, piece_counts == 0)
        )
        counts = {
            "n_words": np.diff(word_offsets),
            "n_tokens": n_known + n_unknown,
            "n_unknown": n_unknown,
        }
        return pa.record_batch(counts).to_struct_array()

    return map_texts(
        text, count_batch, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )
