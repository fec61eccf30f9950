"""Test spaced-seed overlap detection against a brute-force sliding-window search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from harvestlens.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.helpers import TINY_LIMITS, configured
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    count_values,
    words,
)


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def max_matching_words(document: list[str], item: list[str]) -> int:
    matches = np.equal.outer(document, item)
    diagonals = (
        matches.diagonal(shift) for shift in range(1 - len(document), len(item))
    )
    return max(int(np.convolve(diagonal, np.ones(13)).max()) for diagonal in diagonals)


def test_overlaps_allow_at_most_two_substitutions(spark):
    item = words(1, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("x" if i in positions else item[i] for i in range(13))
        for positions in substitutions
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, [" ".join(item)])
    )
    expected = [
        (id_, 13 - len(positions))
        for id_, positions in enumerate(substitutions)
        if len(positions) < 3
    ]
    assert count_values(overlaps_df, "doc_id", "equal_words") == Counter(expected)


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS], ids=["broadcast", "shuffled"])
def test_overlaps_match_brute_force(spark, limits):
    rng = random.Random(9)
    items, texts = (
        [rng.choices("abc", k=length) for _ in range(25)] for length in (20, 60)
    )
    scores = [
        (doc_id, item_id, max_matching_words(text, item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = Counter(score for score in scores if score[2] >= 11)
    with configured(spark, limits):
        docs_df = documents(spark, enumerate(map(" ".join, texts)))
        overlaps_df = find_overlaps(docs_df, benchmark(spark, map(" ".join, items)))
        assert count_values(overlaps_df, "doc_id", "item_id", "equal_words") == expected
    assert 20 < len(expected) < 300


def test_handles_edge_cases_short_items_and_reformatted_text(spark):
    long_item, short_item, phrase = (" ".join(words(n, n)) for n in (30, 8, 7))
    contaminated = [
        (1, generate_prose(1, 100_000) + " " + long_item.upper().replace(" ", "!! | ")),
        (2, f"So {short_item}."),
        (2, f"So {short_item}."),
        (None, long_item),
        (908, long_item),
    ]
    clean = [
        *make_edge_case_documents(),
        (3, phrase),
        (4, short_item + "s"),
        (5, " ".join(words(30, 10))),
    ]
    docs_df = documents(spark, contaminated + clean)
    items_df = benchmark(spark, [long_item, short_item, phrase, None, ""])

    flags = count_values(
        flag_contamination(docs_df, items_df.union(items_df)),
        "doc_id",
        "contaminated",
        "n_items",
    )
    expected = [(id_, True, 1) for id_, _ in contaminated] + [
        (id_, False, 0) for id_, _ in clean
    ]
    assert flags == Counter(expected)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and count_values(
        clean_df, "doc_id", "text"
    ) == Counter(clean)
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == docs_df.count()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("###-###",))


def test_supports_long_window_with_custom_masks(spark):
    item, seeds = words(2, 50), SpacedSeeds(
        50, 3, min_item_words=12, masks=("#####-######",)
    )
    texts = [
        ["x" if i % step == 9 else item[i] for i in range(50)] for step in (15, 12)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    overlaps_df = find_overlaps(docs_df, benchmark(spark, [" ".join(item)]), seeds)
    assert count_values(overlaps_df, "doc_id", "equal_words") == {(0, 47): 1}
