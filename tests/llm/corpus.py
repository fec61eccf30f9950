"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    "row",
    "words",
    "seed",
    "fingerprint",
    "start",
    "kept",
    "_key",
    "document",
    "a.b",
)

_SYLLABLES = (
    "ba",
    "den",
    "fi",
    "gor",
    "hu",
    "jas",
    "ke",
    "lom",
    "mé",
    "nut",
    "pa",
    "rin",
    "so",
)


def words(seed: int, count: int, syllables: tuple[str, ...] = _SYLLABLES) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_prose(seed: int, count: int) -> str:
    """Generate `count` random words, with nine words per sentence and four sentences per line."""
    tokens = words(seed, count)
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty or long text, unusual characters and duplicate ids/rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "one"),
        (904, "Two WORDS"),
        (
            905,
            "İß\u00a0no\u2003break \u00a0 x\x1c\x85y \x00 e\u0301 \u0301 😀 日本語の 文章。 it's",
        ),
        (906, generate_prose(906, 30_000)),
        (907, "x" * 20_000),
        (908, generate_prose(908, 70)),
        (908, generate_prose(908, 70)),
        (908, generate_prose(909, 70)),
        (None, generate_prose(910, 70)),
        (None, None),
        (-(2**62) - 1, generate_prose(911, 70)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in `CLASHING_NAMES`."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(
        partitions
    )
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))
