"""Quality filtering by weighted rule voting, so that no single heuristic rejects a document."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.label_model import fit_label_model
from harvestlens.llm.rows import clean_text, drop_rows, row_key
from harvestlens.sources.folders import materialize

# Hard limits on document length and repetition, applied regardless of the votes.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# In Java regexes, \s matches the space and ASCII characters 9 to 13.
_SYMBOLS, _CAPITALS, _LETTERS = "#*$%&|<>", r"\p{Lu}", r"\p{L}\p{M}"
_LETTERLESS_WORD = r" [^a-z \p{L}]++(?!\S)"
_SENTENCE_END = r"""[.!?。！？]["'”’»)]?\s*\z"""

# A window is packed into one integer: position in the low bits, truncated hash in the high bits.
_POSITION_BITS = 30


def default_rules() -> dict[str, Column]:
    """Return rules over ``compute_text_signals`` that vote 1 (good), -1 (bad) or 0 (abstain)."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(numerator, denominator)

    letter_ratio = ratio("n_letters", "word_chars")
    terminated_ratio = ratio("n_closed_lines", "n_lines")
    # The log type-token ratio measures lexical diversity almost independently of text length.
    diversity = F.try_divide(F.log("n_distinct_words"), F.log("n_words"))
    return {
        "symbols": vote(bad=ratio("n_symbols", "n_words") > 0.1),
        "letters": vote(bad=letter_ratio < 0.75, good=letter_ratio >= 0.92),
        "letterless_words": vote(bad=ratio("n_letterless_words", "n_words") > 0.3),
        "word_length": vote(bad=~ratio("word_chars", "n_words").between(3, 10)),
        "capitals": vote(bad=ratio("n_capitals", "n_letters") > 0.5),
        "line_ends": vote(bad=terminated_ratio < 0.5, good=terminated_ratio == 1),
        "duplicate_lines": vote(bad=ratio("n_dup_lines", "n_lines") > 0.3),
        "stutter": vote(bad=ratio("n_stutters", "n_words") > 0.25),
        "variety": vote(bad=diversity < 0.7),
    }


def vote(bad: Column, good: Column | None = None) -> Column:
    """Return -1 if ``bad``, else 1 if ``good``, else 0 (abstain). Nulls count as false."""
    negative_vote = F.when(bad, -1)
    return (negative_vote if good is None else negative_vote.when(good, 1)).otherwise(0)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Compute quality signals over each full text, keyed by ``row``, without a shuffle.

    Each intermediate array is a separate column, so it is computed once and not once per element.
    """

    def length_without(pattern: str) -> Column:
        return F.length(F.regexp_replace("unusual", pattern, ""))

    def has_terminal_punctuation(line: Column) -> Column:
        return F.right(F.rtrim(line), F.lit(3)).rlike(_SENTENCE_END)

    words, lines = F.col("words"), F.col("lines")
    tokenized = (
        docs.select(row_key(), clean_text("text").alias("text"))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn(
            "text", F.concat(F.lit(" "), F.regexp_replace("text", r"[\t-\r]", " "))
        )
        .withColumn("words", F.array_remove(F.split("text", " "), ""))
        # Strip the most common characters first, so the character counts scan a short string.
        .withColumn("unusual", F.regexp_replace("text", "[a-z ]+", ""))
        .withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn(
            "pairs", _zip_with_shifted("hashes", 1, lambda a, b: a.bitwiseXOR(b))
        )
    )
    word_chars = F.length(F.concat_ws("", words))
    signals = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": length_without(f"[^{_SYMBOLS}]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size(lines),
        "n_closed_lines": F.size(F.filter(lines, has_terminal_punctuation)),
        "n_letters": word_chars - length_without(f"[{_LETTERS}]+"),
        "n_capitals": length_without(f"[^{_CAPITALS}]+"),
        "n_letterless_words": F.regexp_count("text", F.lit(_LETTERLESS_WORD)),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "n_stutters": F.size("pairs") - F.size(F.array_remove("pairs", 0)),
    }
    counts = (signal.cast("bigint").alias(name) for name, signal in signals.items())
    return _with_repeated_word_count(_with_repeat_candidates(tokenized)).select(
        "row", *counts
    )


def _zip_with_shifted(
    col_name: str, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each array element with the one ``offset`` positions later, where one exists."""
    count = F.greatest(F.size(col_name) - offset, F.lit(0))
    return F.zip_with(
        F.slice(col_name, 1, count), F.slice(col_name, 1 + offset, count), combine
    )


def _filter_duplicate_keys(col_name: str, key: Callable[[Column], Column]) -> Column:
    """Return the elements of a sorted array whose key is not unique."""

    def is_duplicate(element: Column, i: Column) -> Column:
        matches_prev, matches_next = (
            key(F.get(col_name, i + offset)) == key(element) for offset in (-1, 1)
        )
        return matches_prev | matches_next

    return F.filter(col_name, is_duplicate)


def _with_repeat_candidates(df: DataFrame) -> DataFrame:
    """Add the positions of windows that share a hash of their first two and last two words."""
    hashes = F.col("marks")
    packed = F.transform(
        hashes, lambda x, pos: F.shiftleft(x, _POSITION_BITS).bitwiseOR(pos)
    )
    collisions = _filter_duplicate_keys(
        "placed", lambda x: F.shiftright(x, _POSITION_BITS)
    )
    last_pair = REPEAT_WINDOW - 2
    hash_expr = _zip_with_shifted(
        "pairs", last_pair, lambda a, b: F.shiftright(a, 1).bitwiseXOR(b)
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return (
        df.withColumn("marks", hash_expr)
        .withColumn("placed", F.when(has_repeats, F.sort_array(packed)))
        .withColumn(
            "suspects",
            F.transform(collisions, lambda x: F.pmod(x, 1 << _POSITION_BITS)),
        )
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Compare candidate windows exactly, and add the number of words covered by repeated ones."""

    def build_window(pos: Column) -> Column:
        text = F.concat_ws(
            " ", *(F.get("words", pos + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), pos.alias("at"))

    def count_covered_words(start: Column, i: Column) -> Column:
        return F.least(F.get("starts", i + 1) - start, F.lit(REPEAT_WINDOW))

    windows = F.transform(F.col("suspects").cast("array<int>"), build_window)
    repeated = _filter_duplicate_keys("windows", lambda window: window["text"])
    covered = F.aggregate(
        F.transform("starts", count_covered_words), F.lit(0), lambda acc, x: acc + x
    )
    return (
        df.withColumn("windows", F.sort_array(windows))
        .withColumn("starts", F.sort_array(repeated["at"]))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
    )


def judge_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score every document by rule votes, weighted by accuracies learned from all documents.

    The texts are read once. Null and empty texts have no words and fail the base check. Duplicate
    rows are each counted and scored. The ``min_probability`` threshold is inclusive.

    Returns:
        Per row ``doc_id``, ``text_hash``, the ``compute_text_signals`` counts, ``votes`` by rule,
        ``quality_probability``, ``base_failed`` (too short or too repetitive) and ``kept``.
    """
    rules = default_rules() if rules is None else rules
    signals = materialize(compute_text_signals(docs))
    model = fit_label_model(signals, list(rules.values()))

    votes = F.array(*rules.values())
    probability = model.probability(votes)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return signals.select(
        "row.*",
        *signals.drop("row").columns,
        F.map_from_arrays(F.lit(list(rules)), votes).alias("votes"),
        probability.alias("quality_probability"),
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Drop documents that ``judge_quality`` rejects, preserving all columns."""
    return drop_rows(
        docs, judge_quality(docs, rules, min_probability).filter(~F.col("kept"))
    )
