"""Test sparse suffix array repeat detection against brute-force n-gram enumeration."""

import random
from collections import Counter, defaultdict

import pytest

from harvestlens.llm.repeats import find_repeats, remove_repeats
from tests.helpers import TINY_LIMITS, configured
from tests.llm.corpus import documents, make_edge_case_documents, count_values, words

SMALL_BATCH_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
}


def find_repeated_words(
    texts: list[list[str]], length: int
) -> set[tuple[int, int, bool]]:
    ngram_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            ngram_index[tuple(text[start : start + length])].append((doc_id, start))
    return {
        (doc_id, word_index, is_later)
        for occurrences in ngram_index.values()
        if len(occurrences) > 1
        for rank, (doc_id, start) in enumerate(occurrences)
        for word_index in range(start, start + length)
        for is_later in (False, rank > 0)
    }


@pytest.mark.parametrize(
    ("length", "conf"),
    [(50, {}), (9, SMALL_BATCH_CONFIG), (2, {}), (12, TINY_LIMITS)],
    ids=["long passages", "small batches", "pairs", "crowded cores"],
)
def test_repeated_spans_match_brute_force(spark, length, conf):
    # Slices of one source overlap arbitrarily, so long matches are often non-adjacent suffixes.
    rng = random.Random(length)
    source = words(14, 4 * length)
    texts = [["again"] * 3 * length, ["tick", "tock"] * length]
    for doc_index in range(60):
        texts.append([])
        for part in range(rng.randint(1, 3)):
            start = rng.randrange(3 * length)
            texts[-1] += source[start : start + rng.randint(length // 2, length + 3)]
            texts[-1] += [f"own{doc_index}.{part}.{n}" for n in range(rng.randrange(4))]
    texts += [*texts[5:9], ["own", *source], source, source[3:]]

    with configured(spark, conf):
        spans = find_repeats(
            documents(spark, enumerate(map(" ".join, texts))), length
        ).collect()
    actual = [
        (span.row.doc_id, i, span.is_later)
        for span in spans
        for i in range(span.start, span.end)
    ]
    assert Counter(actual) == Counter(find_repeated_words(texts, length))
    assert not set(actual) & {
        (span.row.doc_id, span.end, span.is_later) for span in spans
    }


def test_removes_later_occurrences_only_at_fifty_word_threshold(spark):
    at_threshold = " ".join(words(1, 50))
    below_threshold = " ".join(words(2, 49))
    cases = [
        (
            1,
            f"é {at_threshold} x {below_threshold}",
            50,
            0,
            f"é {at_threshold} x {below_threshold}",
        ),
        (
            2,
            f"Öne {at_threshold.replace(' ', chr(10))}\ttwo {below_threshold}",
            50,
            50,
            f"Öne two {below_threshold}",
        ),
        (3, f"{at_threshold} and {at_threshold}", 100, 100, "and "),
        (None, at_threshold, 50, 50, ""),
        *((id_, text, 0, 0, text) for id_, text in make_edge_case_documents()),
    ]
    cleaned_df = remove_repeats(documents(spark, [case[:2] for case in cases]))
    actual = count_values(
        cleaned_df, "doc_id", "n_repeated_words", "n_removed_words", "text"
    )
    assert actual == Counter((case[0], *case[2:]) for case in cases)
