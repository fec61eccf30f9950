"""Word-level language identification with support for code-switching.

A conditional random field (CRF) labels each word using its affixes, character n-grams and lexicon
membership, plus learned transitions between languages. Training needs only one label per
document: code-switched examples are synthesised by concatenating passages from those documents.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.llm.batches import (
    GAP,
    INSIDE,
    WordCache,
    TextBuffer,
    build_byte_table,
    map_texts,
    lengths_to_offsets,
    run_start_mask,
    share,
    iter_slices,
)
from harvestlens.llm.crf import FEATURE_BITS, ChainCrf, Example, SparseFeatures
from harvestlens.llm.rows import clean_text
from harvestlens.sources.folders import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = """struct<lang_pred: string, score: double,
    segments: array<struct<lang: string, start: bigint, end: bigint>>>"""

# Words are runs of ASCII letters and non-ASCII characters. Words without a letter are skipped.
_BYTE_ROLES = build_byte_table(
    lambda byte: INSIDE if byte >= 0x80 or chr(byte).isalpha() else GAP
)
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Limit on (bytes of text * number of languages) per prediction batch.
_MAX_WORK_PER_BATCH = 16 << 20

# Prevents a word from entering a lexicon just because it occurs in the training passage.
_MIN_LEXICON_COUNT = 3
_PASSAGE = r"(?s).{1,80}\S{0,40}"
_WORDS_PER_PASSAGE = 20
_PASSAGES_PER_SEQUENCE = 8
_BATCHES = 24
_EPOCHS = 3


class LanguageModel:
    """A language identifier: the languages, a (``word``, ``label``) lexicon and a CRF."""

    def __init__(self, languages: Sequence[str], lexicon: pa.Table):
        self.languages = list(languages)
        self.crf = ChainCrf(len(languages))
        entries = lexicon.group_by("word", use_threads=False).aggregate(
            [("label", "list")]
        )
        self._listed_words = entries["word"].combine_chunks()
        self._listed_labels = entries["label_list"].combine_chunks()

    def features(self, words: pa.Array) -> SparseFeatures:
        """Hash the n-grams, affixes and lexicon entries of lowercase words."""
        # Pad each word with spaces so that its boundary n-grams represent prefixes and suffixes.
        padded = "".join(f" {word} " for word in words.to_pylist())
        chars = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        word_idx = np.arange(len(words)).repeat(np.diff(offsets))
        is_start = run_start_mask(word_idx)
        remaining = offsets[word_idx + 1] - np.arange(len(chars))

        lexicon_labels = self._listed_labels.take(
            pc.index_in(words, value_set=self._listed_words)
        )
        item_indices = [lexicon_labels.value_parent_indices().to_numpy()]
        hashes = [
            lexicon_labels.flatten().to_numpy().astype(np.uint64) * _HASH_MULTIPLIER
        ]
        ngram_hashes = np.full(len(chars), _HASH_MULTIPLIER)
        for length in range(1, _LONGEST_AFFIX + 2):
            ngram_hashes = (
                ngram_hashes + np.roll(chars, 1 - length)
            ) * _HASH_MULTIPLIER
            is_feature = remaining >= length
            if length > _LONGEST_GRAM:
                is_feature &= is_start | (remaining == length)
            item_indices.append(word_idx[is_feature])
            hashes.append(ngram_hashes[is_feature])
        feature_ids = np.concatenate(hashes) >> (64 - FEATURE_BITS)
        return SparseFeatures(
            np.concatenate(item_indices), feature_ids.astype(np.intp), len(words)
        )

    def word_scores(self, words: list[bytes]) -> pa.Array:
        """Return per-language scores for each word, or null for words without a letter."""
        lowercased = pc.utf8_lower(pa.array(words, pa.string()))
        scores = self.crf.scores(self.features(lowercased)).T.ravel()
        is_skipped = pc.invert(_has_letter(lowercased))
        return pa.FixedSizeListArray.from_arrays(
            scores, len(self.languages), mask=is_skipped
        )

    def example(self, passages: pa.RecordBatch) -> Example:
        """Concatenate passages (``text``, ``label``) into sequences of labelled words."""
        words, passage_idx = _extract_lowercase_words(TextBuffer(passages["text"]))
        is_word = _has_letter(words).to_numpy(zero_copy_only=False)
        words = words.filter(is_word)
        passage_idx = passage_idx[is_word]
        is_first = run_start_mask(passage_idx // _PASSAGES_PER_SEQUENCE)
        return Example(
            self.features(words), passages["label"].to_numpy()[passage_idx], is_first
        )


def fit_language_model(
    docs: DataFrame, max_passages: int = 12_000, max_lexicon: int = 100_000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang``.

    The result does not depend on the order or partitioning of the rows.

    Args:
        max_passages: Maximum size of the CRF training sample, in distinct passages of up to 120
            characters. Passages are sampled by hash from whole texts, with an equal quota per
            language. A language with fewer passages than its quota contributes all of them.
        max_lexicon: Maximum combined size of the lexicons, which are built from all documents. Each
            language gets an equal quota ``n`` and keeps words with a frequency of at least ``1 / n``.
    """
    labelled = docs.select("lang", clean_text("text").alias("text")).filter(
        "lang IS NOT NULL"
    )
    counts = labelled.mapInArrow(_count_words, "lang string, word string, n bigint")
    counts = materialize(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = dict(sorted(counts.groupBy("lang").sum("n").take(max_passages + 1)))
    if len(totals) > max_passages:
        raise ValueError(
            f"A sample of {max_passages} passages cannot cover every value of lang"
        )

    label = (
        F.array_position(F.lit(list(totals)).cast("array<string>"), F.col("lang")) - 1
    )
    total = F.get(F.lit(list(totals.values())).cast("array<bigint>"), label.cast("int"))
    min_count = F.greatest(total * len(totals) / max_lexicon, F.lit(_MIN_LEXICON_COUNT))
    lexicon = (
        counts.filter(F.col("n") >= min_count)
        .select("word", label.alias("label"))
        .toArrow()
    )
    model = LanguageModel(list(totals), lexicon.sort_by("label"))
    if totals:
        train_docs = labelled.select(label.alias("label"), "text")
        sample = _sample_passages(
            train_docs, list(totals.values()), max_passages // len(totals)
        )
        batches = sample.to_batches(max_chunksize=len(sample) // _BATCHES + 1)
        model.crf.fit([model.example(batch) for batch in batches], _EPOCHS)
    return model


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Label every word of a text using the forward-backward algorithm, without a shuffle.

    Returns:
        A struct of ``lang_pred``, the language with the largest expected fraction of words (ties
        are broken by name), that fraction as ``score``, and ``segments``: runs of words in the same
        language, as code point offsets. Texts that are null or have no letters get ``und`` and
        score 0, as do all texts if the model has no languages.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0), F.array()).cast(
            _PREDICTION_SCHEMA
        )
    broadcast = share((model, WordCache(model.word_scores)))
    max_bytes = _MAX_WORK_PER_BATCH // max(len(model.languages), 4)
    return map_texts(
        text,
        lambda texts: _predict(*broadcast.value, texts),
        _PREDICTION_SCHEMA,
        max_bytes,
    )


def _predict(
    model: LanguageModel, score_cache: WordCache, texts: TextBuffer
) -> pa.Array:
    starts, ends = texts.words(_BYTE_ROLES)
    word_scores = score_cache(texts.take(starts, ends))
    is_word = word_scores.is_valid().to_numpy(zero_copy_only=False)
    starts, ends = starts[is_word], ends[is_word]
    n_words = np.diff(np.searchsorted(starts, texts.bounds))
    text_idx = np.arange(len(texts)).repeat(n_words)
    scores = (
        word_scores.drop_null()
        .flatten()
        .to_numpy()
        .reshape(-1, len(model.languages))
        .T.copy()
    )
    marginals = model.crf.marginals(scores, run_start_mask(text_idx))

    names = pa.array([*model.languages, UNDETERMINED])
    labels = marginals.argmax(axis=0)
    is_segment_start = run_start_mask(text_idx, labels)
    segment_text_idx = text_idx[is_segment_start]
    segments = {
        "lang": names.take(labels[is_segment_start]),
        "start": texts.code_points(starts[is_segment_start], segment_text_idx),
        "end": texts.code_points(ends[np.roll(is_segment_start, -1)], segment_text_idx),
    }
    expected = np.array(
        [np.bincount(text_idx, probs, len(texts)) for probs in marginals]
    )
    prediction = {
        "lang_pred": names.take(
            np.where(n_words, expected.argmax(axis=0), len(names) - 1)
        ),
        "score": (expected.max(axis=0) / n_words.clip(1)).clip(0, 1),
        "segments": pa.ListArray.from_arrays(
            np.searchsorted(segment_text_idx, np.arange(len(texts) + 1)),
            pa.record_batch(segments).to_struct_array(),
        ),
    }
    return pa.record_batch(prediction).to_struct_array()


def _has_letter(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, r"\pL")


def _extract_lowercase_words(texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
    """Return all words in lowercase, and the index of each word's source text."""
    starts, ends = texts.words(_BYTE_ROLES)
    words = pc.utf8_lower(texts.take(starts, ends).cast(pa.string()))
    return words, np.arange(len(texts)).repeat(
        np.diff(np.searchsorted(starts, texts.bounds))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_slices(texts):
                words, counts = (
                    _extract_lowercase_words(TextBuffer(texts[chunk]))[0]
                    .value_counts()
                    .flatten()
                )
                columns = {
                    "lang": pa.repeat(lang, len(words)),
                    "word": words,
                    "n": counts,
                }
                yield pa.record_batch(columns).filter(_has_letter(words))


def _sample_passages(
    docs: DataFrame, word_totals: Sequence[int], quota: int
) -> pa.Table:
    """Sample the lowest-hash passages per language, ordered so that the languages are mixed."""
    # Downsampling to slightly above the quota keeps each language's ranking window small.
    rates = quota * _WORDS_PER_PASSAGE / np.array(word_totals)
    samples = []
    while rates.any():
        sample = _sample_passages_at_rates(docs, rates.tolist(), quota)
        labels = sample["label"].to_numpy()
        counts = np.bincount(labels, minlength=len(rates))
        # Duplicates add words but no distinct passages, so a rate can be far too low. Increase it
        # until the language meets its quota or is no longer downsampled.
        needs_retry = (counts < quota) & (rates > 0) & (rates < 1)
        samples.append(sample.filter(~needs_retry[labels]))
        rates = np.where(needs_retry, rates * 2 * quota / counts.clip(1), 0)
    return pa.concat_tables(samples).sort_by("order").combine_chunks()


def _sample_passages_at_rates(
    docs: DataFrame, rates: list[float], quota: int
) -> pa.Table:
    """Downsample each language at its rate and keep the ``quota`` lowest-hash distinct passages."""
    rate = F.get(F.lit(rates), F.col("label").cast("int"))
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0))
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    sampled = (
        docs.filter(rate > 0).withColumn("text", passage).filter(sample_key < rate)
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy(sample_key, "text"))
    ranked = sampled.select("label", "text").distinct().withColumn("rank", rank)
    selected = ranked.filter(F.col("rank") <= quota)
    return selected.select(
        "label", "text", F.xxhash64("label", "rank").alias("order")
    ).toArrow()
