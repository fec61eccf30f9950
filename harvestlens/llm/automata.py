"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and the
``i`` and ``s`` flags, with ASCII semantics. A dot or negated class matches one byte. Lookarounds,
anchors and backreferences are rejected.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from re import _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and matches no pattern, so it can delimit texts in a buffer.
SEPARATOR = 0xFF

_LANE_BYTES = 1024
_ANY_BYTE = frozenset(range(SEPARATOR))
_CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}


class Automaton:
    """A table-driven DFA with start state 0.

    Attributes:
        byte_classes: Maps each byte to a column of ``transitions``.
        transitions: The next state, indexed by state and byte class.
        accepts: Whether a state accepts a pattern, indexed by state and pattern.
    """

    def __init__(
        self, byte_classes: bytes, transitions: np.ndarray, accepts: np.ndarray
    ):
        self.byte_classes = byte_classes
        self.transitions = transitions
        self.accepts = accepts
        self._rows = transitions.tolist()
        self._accepting = accepts.any(axis=1).tolist()
        is_sink = (transitions == np.arange(len(transitions))[:, None]).all(axis=1)
        self._dead = (is_sink & ~accepts.any(axis=1)).tolist()

    def longest_match(self, data: bytes, start: int = 0) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        state, end = 0, start
        for position in range(start, len(data)):
            state = self._rows[state][self.byte_classes[data[position]]]
            if self._accepting[state]:
                end = position + 1
            elif self._dead[state]:
                break
        return end

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorized lanes, each run speculatively from the start state. Each
        lane is then replayed from its actual state until the runs converge, so the result is exact.
        """
        classes = data.translate(self.byte_classes)
        padded = np.frombuffer(classes + bytes(-len(classes) % _LANE_BYTES), np.uint8)
        classes_by_step = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        states_by_step = np.empty(classes_by_step.shape, np.int32)
        lane_states = np.zeros(classes_by_step.shape[1], np.int32)
        for step, step_classes in enumerate(classes_by_step):
            lane_states = states_by_step[step] = table.take(
                lane_states * n_classes + step_classes
            )

        states = states_by_step.T.ravel()[: len(classes)]
        view = memoryview(states)
        for lane_start in range(_LANE_BYTES, len(classes), _LANE_BYTES):
            for position in range(
                lane_start, min(lane_start + _LANE_BYTES, len(classes))
            ):
                state = self._rows[view[position - 1]][classes[position]]
                if state == view[position]:
                    break
                view[position] = state
        return states


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts when the entire input consumed so far matches the pattern."""
    return _compile([pattern], backward_search=False)


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans reversed text and accepts a pattern wherever a match starts."""
    return _compile(patterns, backward_search=True)


class _Fragment(NamedTuple):
    """A subpattern's nullability and its first and last positions as bitsets."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (bitset & -bitset).bit_length() - 1
        bitset &= bitset - 1


class _GlushkovNfa:
    """A Glushkov NFA with one position and follow set for each byte set in the patterns."""

    def __init__(self, backward: bool):
        self.byte_sets: list[frozenset[int]] = []
        self.followers: list[int] = []
        self._backward = backward

    def sequence(self, nodes: Sequence, flags: int) -> _Fragment:
        fragments = [self._node(opcode.name, value, flags) for opcode, value in nodes]
        return reduce(
            self._chain, fragments[::-1] if self._backward else fragments, _Fragment()
        )

    def _node(self, opcode: str, value, flags: int) -> _Fragment:
        if opcode == "SUBPATTERN":
            _, added_flags, removed_flags, nodes = value
            return self.sequence(nodes, (flags | added_flags) & ~removed_flags)
        if opcode == "BRANCH":
            optional, first, last = zip(
                *(self.sequence(nodes, flags) for nodes in value[1])
            )
            return _Fragment(any(optional), sum(first), sum(last))
        if opcode == "MAX_REPEAT":
            return self._repeat(*value, flags)
        position_bit = 1 << len(self.byte_sets)
        self.byte_sets.append(_byte_set(opcode, value, flags))
        self.followers.append(0)
        return _Fragment(False, position_bit, position_bit)

    def _repeat(
        self, min_count: int, max_count: int, nodes: Sequence, flags: int
    ) -> _Fragment:
        is_unbounded = max_count == _parser.MAXREPEAT
        copies = [
            self.sequence(nodes, flags)
            for _ in range(max(min_count, 1) if is_unbounded else max_count)
        ]
        if is_unbounded:
            self._chain(copies[-1], copies[-1])
        optional_suffix = _Fragment()
        for copy in reversed(copies[min_count:]):
            optional_suffix = self._chain(copy, optional_suffix)._replace(optional=True)
        return reduce(self._chain, [*copies[:min_count], optional_suffix])

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.followers[position] |= right.first
        return _Fragment(
            left.optional and right.optional,
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
        )


def _byte_set(opcode: str, value, flags: int) -> frozenset[int]:
    if opcode == "ANY":
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - {ord("\n")}
    if opcode == "CATEGORY":
        return frozenset(
            b"".join(re.findall(_CATEGORIES[value.name], bytes(_ANY_BYTE)))
        )
    if opcode == "NOT_LITERAL":
        return _ANY_BYTE - _byte_set("LITERAL", value, flags)
    if opcode == "IN":
        is_negated = value[0][0].name == "NEGATE"
        byte_sets = (
            _byte_set(op.name, operand, flags) for op, operand in value[is_negated:]
        )
        members = frozenset().union(*byte_sets)
        return _ANY_BYTE - members if is_negated else members
    if opcode in ("LITERAL", "RANGE"):
        members = bytes(
            [value] if opcode == "LITERAL" else range(value[0], value[1] + 1)
        )
        return _ANY_BYTE.intersection(
            members + members.swapcase() if flags & re.IGNORECASE else members
        )
    raise ValueError(f"A deterministic automaton cannot express {opcode}")


def _compile(patterns: Sequence[str], backward_search: bool) -> Automaton:
    nfa = _GlushkovNfa(backward_search)
    trees = [_parser.parse(pattern.encode("ascii")) for pattern in patterns]
    fragments = [nfa.sequence(tree, tree.state.flags) for tree in trees]
    if any(fragment.optional for fragment in fragments):
        raise ValueError("A pattern must not match the empty text")

    # Bytes matched by the same positions form an equivalence class and share a transition column.
    position_masks = [
        sum(
            1 << position
            for position, byte_set in enumerate(nfa.byte_sets)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(position_masks))
    transitions, accepts = _determinise(
        nfa.followers, fragments, class_masks, backward_search
    )
    return Automaton(
        bytes(map(class_masks.index, position_masks)), *_minimise(transitions, accepts)
    )


def _determinise(
    follow_sets: list[int],
    fragments: list[_Fragment],
    class_masks: list[int],
    unanchored: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a DFA by subset construction, where each state is a set of active NFA positions."""
    first = sum(fragment.first for fragment in fragments)
    # Add a start position whose follow set contains the first positions of all patterns.
    subsets = [1 << len(follow_sets)]
    follow_sets = [*follow_sets, first]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        reachable = first if unanchored else 0
        for position in _iter_set_bits(subset):
            reachable |= follow_sets[position]
        targets = [reachable & mask for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        [subset & fragment.last != 0 for fragment in fragments] for subset in subsets
    ]
    return np.array(transitions), np.array(accepts, bool)


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm, refining blocks of states until they are stable."""
    blocks, n_blocks = np.zeros(len(accepts), int), 0
    while True:
        block_ids: dict[bytes, int] = {}
        signatures = np.column_stack([accepts, blocks[transitions]])
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures]
        )
        if len(block_ids) == n_blocks:
            _, representatives = np.unique(blocks, return_index=True)
            return (
                blocks[transitions[representatives]].astype(np.int32),
                accepts[representatives],
            )
        n_blocks = len(block_ids)
