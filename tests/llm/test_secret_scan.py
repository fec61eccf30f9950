"""Test the secret-scanning automata against Python's `re` module. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from harvestlens.llm.automata import compile_anchored, compile_start_finder
from harvestlens.llm.batches import TextBuffer
from harvestlens.llm.queries import secret_findings
from harvestlens.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    SecretScanner,
    without_secrets,
)
from tests.llm.corpus import documents, make_edge_case_documents, count_values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    r"(a|ab)*c",
    r"a{2,4}b?",
    r"[^a]b+",
    r"(?i)A(b|)\d",
    r"(a?b*){2}c.",
    r"[\w-]{3,}\s",
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(scanner: SecretScanner, texts: list[str]) -> list[list[tuple]]:
    spans_per_text = scanner.spans(TextBuffer(pa.array(texts))).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


def test_single_reverse_scan_finds_match_starts_for_all_patterns():
    text = "".join(random.Random(5).choices("aaabbc1A \n", k=5000))
    finder = compile_start_finder(PATTERNS)
    is_match_start = finder.accepts[finder.states(text.encode()[::-1])][::-1]
    for i, pattern in enumerate(map(re.compile, PATTERNS)):
        expected = [bool(pattern.match(text, pos)) for pos in range(len(text))]
        assert is_match_start[:, i].tolist() == expected


@pytest.mark.parametrize("pattern", PATTERNS)
def test_anchored_automaton_finds_longest_match(pattern):
    automaton = compile_anchored(pattern)
    rng = random.Random(6)
    for _ in range(500):
        text = "".join(rng.choices("aaabbc1A \n", k=8))
        ends = [end for end in range(9) if re.fullmatch(pattern, text[:end])]
        assert automaton.longest_match(text.encode()) == max(ends, default=0)


def test_automata_are_minimal():
    # These equivalent patterns both minimize to four live states and one dead state.
    for pattern in (r"(a|b)*abb", r"(a*b*)*(abb|aabb)"):
        assert len(compile_anchored(pattern).transitions) == 5


@pytest.mark.parametrize("pattern", [r"a(?=b)", r"(a)\1", r"^a", r"a+?", r"a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_anchored(pattern)


def test_base_rule_spans_match_regex_reference():
    rng = random.Random(7)
    parts = [*"\"' :=é😀x\n", "token", "PassWd", "api_key", "ſecret", "AKIA"]
    parts += ["AB12CD34", "0123abcdef"]
    texts = [
        "".join(rng.choices(parts, [1] * 14 + [4, 5], k=n % 60)) for n in range(4000)
    ]
    texts += ["token=token = abcdefg", "token" + " " * 5000 + "=abcdef", "f" * 50_000]
    texts += ["a" * 12, "b" * 12, "a" * 23, "", "AKIA" + "B" * 15, "AKIA" + "B" * 16]
    expected = [find_reference_spans(text) for text in texts]
    assert scan(SecretScanner(BASE_RULES), texts) == expected
    assert min(Counter(span[0] for spans in expected for span in spans).values()) > 100


def test_additional_rules_detect_their_secret_formats():
    examples = {
        "github": "ghp_" + "Zz9" * 12,
        "slack": "xoxb-" + "12-Zz" * 5,
        "stripe": "sk_live_" + "Zz9" * 8,
        "google": "AIza" + "Zz9-x" * 7,
        "jwt": "eyJ" + "Zz9" * 5 + ".eyJ" + "Zz9" * 5 + ".Zz9Zz9",
        "bearer": "Bearer " + "Zz9" * 10,
        "url_login": "://someone:made-up@",
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nZz9+\nZz==\n-----END EC PRIVATE KEY-----",
    }
    actual = scan(
        SecretScanner(DEFAULT_RULES), [f"é {secret} é" for secret in examples.values()]
    )
    assert actual == [[(kind, 2, 2 + len(secret))] for kind, secret in examples.items()]


def test_scanner_supports_hundreds_of_rules():
    rules = [SecretRule(f"kind{i}", f"key{i}_[a-z]+") for i in range(200)]
    (spans,) = scan(SecretScanner(rules), ["key199_ab key7_c"])
    assert spans == [("kind199", 0, 9), ("kind7", 10, 16)]


def test_secret_findings_reports_counts_spans_and_digest(spark, tmp_path):
    secrets = f"😀 token = '{'ab' * 16}' and AKIA{'Z' * 16} or ghp_{'Z' * 36}"
    docs_df = documents(spark, [(1, secrets), *make_edge_case_documents()])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "assign:2:43,hex:11:43,access:49:69"
    expected = [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + ",github:73:113",
        )
    ]
    expected += [
        (id_, 0, 0, 0, hashlib.sha256().hexdigest(), "")
        for id_, _ in make_edge_case_documents()
    ]
    assert count_values(secret_findings(spark, str(tmp_path)), "*") == Counter(expected)


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    rows = [
        (1, f"secret={'ab' * 16}xyz é {'0' * 24}"),
        (2, f"é AKIA{'Z' * 16}."),
        (3, "token=1"),
    ]
    expected = [(1, "[REDACTED] é [REDACTED]"), (2, "é [REDACTED]."), (3, "token=1")]
    redacted_df = documents(spark, rows + make_edge_case_documents()).withColumn(
        "text", without_secrets("text")
    )
    assert count_values(redacted_df, "doc_id", "text") == Counter(
        expected + make_edge_case_documents()
    )
