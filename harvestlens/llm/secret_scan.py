"""Secret detection and redaction using a single automaton for all rules."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestlens.llm.automata import SEPARATOR, compile_anchored, compile_start_finder
from harvestlens.llm.batches import TextBuffer, map_texts, share


class SecretRule(NamedTuple):
    """A rule that detects secrets as non-overlapping, leftmost-longest matches of ``pattern``.

    If ``shape`` is given, matches that do not fully match it are discarded. Put counted repetitions
    in ``shape``, since in ``pattern`` they multiply the states of the combined automaton.
    """

    kind: str
    pattern: str
    shape: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""

# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN + "+", _ASSIGNMENT_PATTERN + "{6,}"),
    SecretRule("access", r"AKIA[A-Z0-9]+", r".{20,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of common tokens and keys.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("github", r"(gh[pousr]|github_pat)_\w+", r".{40,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", r".{20,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", r".{24,}"),
    SecretRule("google", r"AIza[\w-]+", r".{39}"),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", r".{40,}"),
    SecretRule("bearer", r"Bearer [\w.+/=-]+", r".{32,}"),
    SecretRule("url_login", r"://[\w.%-]+:[^\s/:@]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(\r?\n[A-Za-z0-9+/=]+)*(\s*-----END [A-Z ]+-----)?",
    ),
)


class SecretScanner:
    """Scans a batch of texts for secrets.

    One backward pass of the combined automaton finds every byte offset where a match of any rule
    starts. Only the matches are then rescanned forwards to find their ends.
    """

    def __init__(self, rules: Sequence[SecretRule]):
        self._kinds = pa.array([rule.kind for rule in rules])
        self._finder = compile_start_finder([rule.pattern for rule in rules])
        self._extents = [compile_anchored(rule.pattern) for rule in rules]
        self._shapes = [
            compile_anchored(rule.shape) if rule.shape else None for rule in rules
        ]

    def spans(self, texts: TextBuffer) -> pa.Array:
        """Return the kind, start and end of every secret per text, with offsets in code points."""
        text_indices, starts, rule_indices, ends = self._matches(texts).T
        fields = {
            "kind": self._kinds.take(rule_indices),
            "start": texts.code_points(starts, text_indices),
            "end": texts.code_points(ends, text_indices),
        }
        list_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            list_offsets, pa.record_batch(fields).to_struct_array()
        )

    def redact(self, texts: TextBuffer, placeholder: bytes) -> pa.Array:
        """Return each text with its secrets replaced by ``placeholder``, or null if it has none."""
        segments_by_text: dict[int, list[bytes]] = {}
        cursors = texts.bounds.tolist()
        for text_idx, start, _, end in self._matches(texts).tolist():
            if start > cursors[text_idx] or text_idx not in segments_by_text:
                segments_by_text.setdefault(text_idx, []).append(
                    texts.raw[cursors[text_idx] : start]
                )
            cursors[text_idx] = max(cursors[text_idx], end)
        redacted = [None] * len(texts)
        for text_idx, segments in segments_by_text.items():
            tail = texts.raw[cursors[text_idx] : texts.bounds[text_idx + 1]]
            redacted[text_idx] = placeholder.join([*segments, tail]).decode(
                errors="ignore"
            )
        return pa.array(redacted, pa.string())

    def _matches(self, texts: TextBuffer) -> np.ndarray:
        """Return sorted (text index, start, rule index, end) rows, using buffer byte offsets."""
        data = bytes([SEPARATOR]).join(texts)
        states = self._finder.states(data[::-1])[::-1]
        candidate_starts = np.flatnonzero(self._finder.accepts.any(axis=1)[states])
        rule_mask = self._finder.accepts[states[candidate_starts]]
        matches = sorted(
            (start, rule_idx, end)
            for rule_idx in range(len(self._kinds))
            for start, end in self._leftmost(
                data, rule_idx, candidate_starts[rule_mask[:, rule_idx]]
            )
        )
        starts, rule_indices, ends = np.array(matches, np.int64).reshape(-1, 3).T
        text_indices = (
            np.searchsorted(texts.bounds + np.arange(len(texts) + 1), starts, "right")
            - 1
        )
        return np.column_stack(
            [text_indices, starts - text_indices, rule_indices, ends - text_indices]
        )

    def _leftmost(
        self, data: bytes, rule_idx: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        validator, end = self._shapes[rule_idx], 0
        while (next_idx := starts.searchsorted(end)) < len(starts):
            start = int(starts[next_idx])
            end = self._extents[rule_idx].longest_match(data, start)
            if (
                validator is None
                or validator.longest_match(data[start:end]) == end - start
            ):
                yield start, end


def find_secret_spans(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> Column:
    """Return a text's secrets as ``kind``, ``start`` and ``end``, sorted by start, then rule order.

    Offsets are in code points and ``end`` is exclusive. Secrets of different kinds may overlap.
    Null or empty text returns an empty array. Does not shuffle.
    """
    scanner = share(SecretScanner(rules))
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(text, lambda texts: scanner.value.spans(texts), return_type)


def without_secrets(
    text: Column | str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> Column:
    """Replace each secret with ``placeholder``, merging adjacent or overlapping secrets.

    Texts without secrets, including nulls, are unchanged.
    """
    scanner = share(SecretScanner(rules))
    placeholder_bytes = placeholder.encode()
    redacted = map_texts(
        text, lambda texts: scanner.value.redact(texts, placeholder_bytes), "string"
    )
    return F.coalesce(redacted, text)
