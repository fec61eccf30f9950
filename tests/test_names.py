"""Tests for name harmonization, exclusion and fuzzy matching."""

import re
from itertools import product
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from harvestlens.operators.fuzzy import match_nearest_names
from harvestlens.operators.names import NameHarmonizer, exclude_names
from harvestlens.plans.downloads.reshape import harmonize_panels
from harvestlens.sources.schemas import TABLES
from tests.helpers import assert_rows, collect_rows


def names(spark, values, column="name"):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def test_applies_rules_in_order_then_resolves_aliases_once(spark):
    harmonize = NameHarmonizer(
        spark.createDataFrame([(2, "b+", "$0"), (1, "a", "b")], TABLES["name_rules"]),
        spark.createDataFrame(
            [("$0", "Y"), ("$0", "X"), ("X", "Z")], TABLES["country_aliases"]
        ),
    )
    harmonized_df = harmonize(
        names(spark, ["aab", "a-a", "X", "Other", None], "country")
    )
    assert_rows(harmonized_df, [("X",), ("$0-$0",), ("Z",), ("Other",), (None,)])


def test_large_rule_set_matches_sequential_regex_substitution(spark):
    rng = Random(6)
    rules = [(n, f"<{n}>|#{n}$", f"<{n + rng.randint(-1, 40)}>") for n in range(1000)]
    raw_names = [f"Land <{n}> <{n * 7}> #{n * 9}" for n in range(110)] * 2

    expected = raw_names
    for _, regex, replacement in rules:
        expected = [re.sub(regex, replacement, name) for name in expected]

    harmonize = NameHarmonizer(
        spark.createDataFrame(rng.sample(rules, len(rules)), TABLES["name_rules"]),
        spark.createDataFrame([], TABLES["country_aliases"]),
    )
    assert_rows(harmonize(names(spark, raw_names, "country")), zip(expected))


def test_alias_broadcast_check_runs_once_for_all_downloads(spark, odd_dir, monkeypatch):
    mock_fits_broadcast = Mock(return_value=True)
    for module in ("names", "skew"):
        monkeypatch.setattr(
            f"harvestlens.operators.{module}.fits_broadcast", mock_fits_broadcast
        )
    harmonize_panels(spark, odd_dir)
    assert [call.args[0].columns[0] for call in mock_fits_broadcast.call_args_list] == [
        "alias"
    ]


def test_exclude_names_drops_nulls_unless_list_is_empty(spark):
    df = names(spark, ["a", "b", None], "country")
    assert_rows(exclude_names(df, ["a"]), [("b",)])
    assert_rows(exclude_names(df, []), [("a",), ("b",), (None,)])


@pytest.mark.parametrize(
    ("max_distance", "common_above"),
    [(2, 10_000), (2, 0), (2, 3), (1, 3)],
    ids=["segments", "deletions", "both", "one edit"],
)
def test_nearest_names_match_brute_force(spark, max_distance, common_above):
    rng = Random(4)

    def generate_names(count):
        return {
            "".join(rng.choices("abcAé🌾 ", k=rng.randrange(11))) for _ in range(count)
        }

    known_names = generate_names(150)
    query_names = generate_names(400)
    expected = []
    for name in query_names:
        distance, nearest = min(
            (edit_distance(name.lower(), k.lower()), k) for k in known_names
        )
        is_match = distance <= max_distance
        expected.append((name, nearest, distance) if is_match else (name, None, None))
    assert {row[2] for row in expected} == {None, *range(max_distance + 1)}
    result_df = match_nearest_names(
        names(spark, query_names), names(spark, known_names), max_distance, common_above
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("common_above", [64, 1000], ids=["family", "no family"])
def test_names_with_shared_infix_are_ranked_by_full_edit_distance(spark, common_above):
    # Without the shared "ra", both "shin" and "sina" are two edits from "shino". With it, "shrain"
    # is three edits from "shirano", and only "sirana" is within the distance threshold.
    unrelated_names = [f"{a}{b}ra{c}{d}" for a, b, c, d in product("xyz", repeat=4)]
    known_df = names(spark, ["shrain", "sirana", *unrelated_names])
    result_df = match_nearest_names(
        names(spark, ["shirano"]), known_df, 2, common_above
    )
    assert_rows(result_df, [("shirano", "sirana", 2)])


def test_long_names_are_compared_without_truncation(spark):
    text = "".join(Random(5).choices("abcdef", k=20_000))
    result_df = match_nearest_names(
        names(spark, [f"x{text}y", text + "xyz"]), names(spark, [text]), 2
    )
    assert_rows(result_df, [(f"x{text}y", text, 2), (text + "xyz", None, None)])


@pytest.mark.parametrize(
    ("layout", "count"),
    [("{shared}{own}", 1000), ("{own}{shared:.30}{end}", 300)],
    ids=["shared start", "shared middle"],
)
def test_long_near_duplicate_names_match_brute_force(spark, layout, count):
    rng = Random(7)

    def make_text(length):
        return "".join(rng.choices("abc🌾", k=length))

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.choice([rng.randrange(len(name)), len(name) - rng.randint(1, 12)])
            name = (
                name[:pos]
                + make_text(rng.randrange(2))
                + name[pos + rng.randrange(2) :]
            )
        return name

    shared = make_text(293)
    known_names = [
        layout.format(shared=shared, own=make_text(7), end=make_text(3))
        for _ in range(count)
    ]
    known_df = names(spark, set(known_names))
    query_df = names(spark, set(map(add_typos, known_names)))
    # Reversing the strings preserves edit distance and lets levenshtein exit early on non-matches.
    left_df, right_df = (
        spark.createDataFrame(
            [(name, name[::-1]) for (name,) in collect_rows(df)], columns
        )
        for df, columns in ((query_df, ["name", "a"]), (known_df, ["suggestion", "b"]))
    )
    pairs_df = left_df.crossJoin(F.broadcast(right_df)).withColumn(
        "distance", F.levenshtein("a", "b", 2)
    )
    candidate = F.when(F.col("distance") >= 0, F.struct("distance", "suggestion"))
    best_match_df = pairs_df.groupBy("name").agg(F.min(candidate).alias("best"))
    expected = collect_rows(
        best_match_df.select("name", "best.suggestion", "best.distance")
    )
    assert {row[2] for row in expected} == {None, 0, 1, 2}
    assert_rows(match_nearest_names(query_df, known_df, 2), expected)
