"""Finding benchmark passages in training text, also where a few words were changed.

Test and training texts are hashed through the same spaced seeds: fixed masks under which some
words count and others are ignored. Equal hashes are joined, and the words around each hit are
compared. Words are runs of letters and digits in lower case, so punctuation makes no difference.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.rows import clean_text, drop_rows, row_key
from harvestlens.operators.skew import lookup_join
from harvestlens.sources.folders import materialize

_WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"

# The sieve has at most 2 to this power rows of two numbers, however large the benchmark is.
_BLOOM_INDEX_BITS = 20


def _hashed_positions(mask: str) -> list[int]:
    return [place for place, mark in enumerate(mask) if mark == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and masks that are proven to find every one.

    Attributes:
        window: An overlap is this many consecutive places of a document, aligned with an item,
        substitutions: at all but this many of which the two have the same word.
        min_item_words: An item too short for that must occur word for word. With fewer words than
            this it is a common phrase and no evidence of a leak.
        masks: ``#`` for a word that is hashed, ``-`` for one that is ignored.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("###-###", "###-#--##")

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= set("#-") and mask[:1] == mask[-1:] == "#"
            for mask in self.masks
        ):
            raise ValueError("A mask is made of # and -, and starts and ends with #")
        if self.min_item_words < self.shortest:
            raise ValueError(
                f"No mask fits into an item of {self.min_item_words} words"
            )
        placements = [
            {start + place for place in _hashed_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"The masks would miss substitutions at places {changed}"
                )

    @property
    def shortest(self) -> int:
        """The length of the shortest mask."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """How far before a hit an overlap that contains the hit may start."""
        return self.window - self.shortest


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find every pair of a document and a benchmark item (``item_id``, ``text``) that overlap.

    The training seeds first pass a bit sieve of fixed size, so only likely hits ever carry their
    surroundings into a join. Null and empty texts overlap nothing. Repeated rows give one pair.

    Returns:
        ``doc_id``, ``text_hash``, ``item_id``, the words of the document at which the
        ``first_hit`` and ``last_hit`` start, and the most ``equal_words`` in one window.
    """
    index = materialize(_extract_benchmark_seeds(benchmark, seeds))
    sieve = index.groupBy(_bloom_slot().alias("slot")).agg(
        F.bit_or(_bloom_bit()).alias("bits")
    )
    candidates = (
        _extract_seeds(docs.select(row_key(), _words(seeds)), seeds)
        .join(F.broadcast(sieve), _bloom_slot() == F.col("slot"))
        .filter(F.col("bits").bitwiseAND(_bloom_bit()) != 0)
        .select("row", "at", "seed", _context_words(seeds).alias("doc_words"))
    )
    hits = lookup_join(candidates, index, ["seed"]).withColumn(
        "equal", _max_matching_words(seeds)
    )
    return (
        hits.filter(F.col("equal") >= F.col("needed"))
        .groupBy("row.doc_id", "row.text_hash", "item_id")
        .agg(
            F.min("at").alias("first_hit"),
            F.max("at").alias("last_hit"),
            F.max("equal").alias("equal_words"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Per row ``doc_id``, whether it is ``contaminated``, by ``n_items``, and its best window."""
    leaks = find_overlaps(docs, benchmark, seeds).groupBy(
        F.struct("doc_id", "text_hash").alias("row")
    )
    summary = leaks.agg(
        F.count("*").alias("n_items"), F.max("equal_words").alias("equal_words")
    )
    return lookup_join(
        docs.select(row_key()), materialize(summary), ["row"], "left"
    ).select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("equal_words").alias("equal_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The documents that overlap no benchmark item, with all their columns."""
    leaked = (
        find_overlaps(docs, benchmark, seeds).select("doc_id", "text_hash").distinct()
    )
    return drop_rows(docs, materialize(leaked))


def _words(seeds: SpacedSeeds) -> Column:
    """The text's words, after enough nulls that the first one has full surroundings too."""
    words = F.regexp_extract_all(F.lower(clean_text("text")), F.lit(_WORD_PATTERN), 0)
    return F.concat(
        F.array_repeat(F.lit(None).cast("string"), seeds.reach), words
    ).alias("words")


def _extract_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """One row for each mask at each word. Generated code loops here without copying ``words``."""

    def hashed(mask: str) -> Column:
        places = (
            F.col("at") + (seeds.reach + place) for place in _hashed_positions(mask)
        )
        return F.xxhash64(F.lit(mask), *(F.get("words", place) for place in places))

    last = F.size("words") - (seeds.reach + seeds.shortest)
    placed = texts.withColumn(
        "at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )
    return placed.withColumn("seed", F.explode(F.array(*map(hashed, seeds.masks))))


def _extract_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    n_words = F.size("words") - seeds.reach
    items = benchmark.select("item_id", _words(seeds)).distinct()
    return _extract_seeds(items.filter(n_words >= seeds.min_item_words), seeds).select(
        "seed",
        "item_id",
        _context_words(seeds).alias("item_words"),
        F.least(n_words, F.lit(seeds.window - seeds.substitutions)).alias("needed"),
    )


def _context_words(seeds: SpacedSeeds) -> Column:
    return F.slice("words", F.col("at") + 1, seeds.reach + seeds.window)


def _bloom_slot() -> Column:
    return F.shiftrightunsigned("seed", 64 - _BLOOM_INDEX_BITS)


def _bloom_bit() -> Column:
    return F.expr("shiftleft(1L, int(seed & 63))")


def _max_matching_words(seeds: SpacedSeeds) -> Column:
    """Compare a hit's two surroundings word by word, and take the best window within them."""
    marks = F.zip_with(
        "doc_words", "item_words", lambda a, b: F.when(a == b, "#").otherwise("-")
    )

    def best_window(agreement: Column) -> Column:
        windows = (
            agreement.substr(start + 1, seeds.window)
            for start in range(seeds.reach + 1)
        )
        return F.array_max(
            F.array(*(F.length(F.replace(each, F.lit("-"))) for each in windows))
        )

    # As the argument of a lambda, the comparison is made once for all windows.
    return F.transform(F.array(F.concat_ws("", marks)), best_window)[0]
