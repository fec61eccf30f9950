"""Exact passage deduplication using a sparse suffix array.

Suffixes are sequences of word hashes. The *core* of a suffix is its prefix of half the minimum
passage length. Within any minimum-length passage, the suffixes with the smallest core hash are its
minimisers. They depend only on the passage, so every copy selects the same ones. Only minimisers,
about one suffix in thirteen, are indexed.

1. Sort the minimisers by core across the cluster and compare adjacent rows. This shuffles only a
   few numbers per suffix and resolves most of them: those that match no neighbour, and those whose
   entire context matches, as in the middle of a duplicate.
2. For the rest, fetch the context around the core and secondary-sort by the words that follow it.
   Extend matches left one word at a time, keeping the suffixes sorted, and compare them to the
   right. This ensures no duplicate is missed because another suffix sorts between its copies.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from harvestlens.llm.batches import (
    GAP,
    INSIDE,
    WHITE_SPACE,
    TextBuffer,
    binary_array,
    build_byte_table,
    run_start_mask,
    iter_slices,
    rebatch_by_group,
)
from harvestlens.llm.rows import clean_text, row_key
from harvestlens.operators.skew import apply_by_group_size, lookup_join
from harvestlens.sources.folders import materialize, materialize_with_cleanup

_BYTE_ROLES = build_byte_table(lambda byte: GAP if byte in WHITE_SPACE else INSIDE)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BYTES = 4
_SUFFIXES_PER_BATCH = 50_000

_POSITION_SCHEMA = "doc_id bigint, text_hash bigint, at int"
# A passage containing this core starts between ``least_shift`` and ``most_shift`` words before it.
_MINIMISER_SCHEMA = (
    f"core bigint, surroundings bigint, {_POSITION_SCHEMA}, least_shift int"
)
_MATCH_SCHEMA = (
    f"{_POSITION_SCHEMA}, least_shift int, is_copy boolean, has_copy boolean"
)
_SUFFIX_SCHEMA = f"core bigint, {_POSITION_SCHEMA}, least_shift int, most_shift int, before binary, after binary"
_REPEAT_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int, is_later boolean"


@dataclass(frozen=True)
class _PassageLengths:
    """Minimum passage length in words, split into the ``core`` and the remainder (``reach``)."""

    passage: int

    @property
    def core(self) -> int:
        return self.passage // 2

    @property
    def reach(self) -> int:
        return self.passage - self.core


def find_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find the word spans covered by passages of ``min_words`` words that occur more than once.

    Words are split on ASCII whitespace and compared case-sensitively. The occurrences may be in
    the same document. Null and empty texts have no passages. Rows with the same id and text count
    as one document and are not matched against each other.

    Returns:
        Maximal word spans as ``row``, ``start`` and exclusive ``end``. Spans with ``is_later`` set
        cover passages that also occur earlier, ordered by id (nulls last), text hash and
        position. The other spans cover all occurrences.
    """
    if min_words < 2:
        raise ValueError(f"A passage has at least 2 words, not {min_words}")
    lengths = _PassageLengths(min_words)
    texts_df = docs.select(row_key(), clean_text("text").alias("text"))
    matches_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _sort_and_match(lengths, texts_df)
    )

    join_key = F.struct("doc_id", "text_hash").alias("row")
    position = F.col("at")
    unresolved_df = (
        matches_df.filter("NOT is_copy")
        .groupBy(join_key)
        .agg(F.collect_set(position).alias("places"))
    )
    with_text_df = lookup_join(texts_df, materialize(unresolved_df), ["row"]).select(
        "row.*", "text", "places"
    )
    extended_df = apply_by_group_size(
        materialize(
            with_text_df.mapInArrow(partial(_fetch_context, lengths), _SUFFIX_SCHEMA)
        ),
        ["core"],
        small=partial(_extend_within_partitions, lengths),
        large=partial(_extend_distributed, lengths),
    )
    full_matches_df = matches_df.filter("is_copy OR has_copy").select(
        "doc_id",
        "text_hash",
        F.greatest(position - lengths.reach, F.lit(0)).alias("start"),
        (position - F.col("least_shift") + lengths.passage).alias("end"),
        _explode_occurrence_flags(F.col("is_copy")),
    )
    return _merge_runs(extended_df.unionByName(full_matches_df))


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove all but the first occurrence of each passage found by ``find_repeats``.

    Returns:
        For each input row, ``doc_id``, ``n_repeated_words`` (including first occurrences),
        ``n_removed_words``, the ``removed`` word spans and the remaining ``text``. Texts with
        nothing to remove, including nulls, are unchanged.
    """

    def sum_span_lengths(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("end") - F.col("start")))

    def summarise_repeats() -> DataFrame:
        is_later = F.col("is_later")
        spans_df = find_repeats(docs, min_words)
        duplicate_spans = F.collect_list(F.when(is_later, F.struct("start", "end")))
        return spans_df.groupBy("row").agg(
            sum_span_lengths(~is_later).alias("n_repeated_words"),
            sum_span_lengths(is_later).alias("n_removed_words"),
            F.sort_array(duplicate_spans).alias("removed"),
        )

    summary_df = materialize_with_cleanup(docs.sparkSession, summarise_repeats)
    joined_df = lookup_join(docs.select(row_key(), "text"), summary_df, ["row"], "left")
    text_to_dedup = F.when(F.col("n_removed_words") > 0, clean_text("text"))
    return joined_df.select(
        "row.doc_id",
        F.zeroifnull("n_repeated_words").alias("n_repeated_words"),
        F.zeroifnull("n_removed_words").alias("n_removed_words"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce(
            F.arrow_udf(_remove_runs, "string")(text_to_dedup, "removed"), "text"
        ).alias("text"),
    )


class _WordHashes:
    """Flattened word hashes for a batch of texts, plus the hash of the core starting at each word."""

    def __init__(self, texts: TextBuffer, core_words: int):
        starts, ends = texts.words(_BYTE_ROLES)
        encoded = texts.take(starts, ends).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(map(xxh32_intdigest, distinct_words), np.uint32)[
            encoded.indices
        ]
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.cores = self.hashes.astype(np.uint64)
        covered = 1
        while covered < core_words:
            step = min(covered, core_words - covered)
            mixed = self.cores * _HASH_MULTIPLIER
            self.cores = (
                (mixed ^ (mixed >> 32)) + np.roll(self.cores, -step)
            ) * _HASH_MULTIPLIER
            covered += step


def _sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the minimum or maximum over a forward sliding window of ``window_size`` values."""
    values, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values[:-step] = reducer(values[:-step], values[step:])
        covered += step
    return values


def _sort_and_match(lengths: _PassageLengths, texts: DataFrame) -> DataFrame:
    minimisers_df = texts.select("row.*", "text").mapInArrow(
        partial(_extract_minimisers, lengths), _MINIMISER_SCHEMA
    )
    # Range-partition on the full sort key so that a hot core is spread across partitions.
    sort_keys = ["core", "surroundings", F.asc_nulls_last("doc_id"), "text_hash", "at"]
    sorted_df = (
        materialize(minimisers_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_df.mapInArrow(_match_neighbours, _MATCH_SCHEMA)


def _extract_minimisers(
    lengths: _PassageLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            words = _WordHashes(TextBuffer(docs["text"]), lengths.core)
            doc_indices = np.arange(len(docs)).repeat(np.diff(words.bounds))
            overrun = (
                np.arange(len(doc_indices))
                + lengths.passage
                - words.bounds[doc_indices + 1]
            )
            # Set the low bit to reserve zero as a sentinel for "no passage starts here".
            priority = words.cores | 1
            window_min = _sliding_extreme(np.minimum, priority, lengths.reach + 1) * (
                overrun <= 0
            )
            max_window_min = _sliding_extreme(
                np.maximum, window_min[::-1], lengths.reach + 1
            )[::-1]
            minimisers = np.flatnonzero(priority == max_window_min)

            doc_keys = docs.drop_columns("text").take(doc_indices[minimisers])
            min_shift = overrun[minimisers]
            positions = minimisers - words.bounds[doc_indices[minimisers]]
            context_hash = np.zeros(len(minimisers), np.uint64)
            for offset in (-lengths.reach, -1, 1, lengths.reach):
                context_hash = (
                    context_hash ^ words.cores.take(minimisers + offset, mode="clip")
                ) * _HASH_MULTIPLIER
            # Near a text boundary, a suffix's context only matches in an identical text.
            has_full_context = (positions >= lengths.reach) & (min_shift <= 0)
            boundary_hash = doc_keys["text_hash"].to_numpy() + positions
            yield pa.record_batch(
                {
                    "core": words.cores[minimisers].view(np.int64),
                    "surroundings": np.where(
                        has_full_context, context_hash.view(np.int64), boundary_hash
                    ),
                    "doc_id": doc_keys["doc_id"],
                    "text_hash": doc_keys["text_hash"],
                    "at": positions.astype(np.int32),
                    "least_shift": min_shift.clip(0).astype(np.int32),
                }
            )


def _match_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def equals_previous(rows: pa.RecordBatch, *columns: str) -> np.ndarray:
        values = (rows[name].fill_null(0).to_numpy() for name in columns)
        return ~run_start_mask(
            *values, *(np.asarray(rows[name].is_null()) for name in columns)
        )

    for batch in batches:
        suffixes = batch.filter(~equals_previous(batch, "doc_id", "text_hash", "at"))
        core_matches = equals_previous(suffixes, "core")
        is_copy = core_matches & equals_previous(suffixes, "surroundings")
        # Always keep the first and last suffix, since they have neighbours in other batches.
        core_matches[0] = True
        yield (
            suffixes.drop_columns(["core", "surroundings"])
            .append_column("is_copy", pa.array(is_copy))
            .append_column("has_copy", pa.array(np.roll(is_copy, -1)))
            .filter(core_matches | np.roll(core_matches, -1))
        )


def _fetch_context(
    lengths: _PassageLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix with the word hashes around its core and its range of valid left shifts."""
    context_words = lengths.reach

    def extract_windows(hashes: np.ndarray, starts: np.ndarray) -> pa.Array:
        window_hashes = hashes.take(
            starts[:, None] + np.arange(context_words), mode="clip"
        ).ravel()
        return binary_array(
            window_hashes, context_words * np.arange(len(starts) + 1)
        ).cast(pa.binary())

    for batch in batches:
        for docs in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            words = _WordHashes(TextBuffer(docs["text"]), lengths.core)
            all_positions = docs["places"].flatten().to_numpy()
            all_doc_indices = np.arange(len(docs)).repeat(
                docs["places"].value_lengths()
            )
            for offset in range(0, len(all_positions), _SUFFIXES_PER_BATCH):
                positions, doc_indices = (
                    arr[offset : offset + _SUFFIXES_PER_BATCH]
                    for arr in (all_positions, all_doc_indices)
                )
                starts = words.bounds[doc_indices] + positions
                overrun = starts + lengths.passage - words.bounds[doc_indices + 1]
                yield pa.record_batch(
                    {
                        "core": words.cores[starts].view(np.int64),
                        "doc_id": docs["doc_id"].take(doc_indices),
                        "text_hash": docs["text_hash"].take(doc_indices),
                        "at": positions,
                        "least_shift": overrun.clip(0).astype(np.int32),
                        "most_shift": positions.clip(0, context_words),
                        "before": extract_windows(words.hashes, starts - context_words),
                        "after": extract_windows(words.hashes, starts + lengths.core),
                    }
                )


def _extend_within_partitions(
    lengths: _PassageLengths, suffixes: DataFrame
) -> DataFrame:
    sorted_df = suffixes.repartition("core").sortWithinPartitions("core", "after")
    return sorted_df.mapInArrow(partial(_extend_matches, lengths), _REPEAT_SCHEMA)


def _extend_matches(
    lengths: _PassageLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "core"):
        for is_later, shift_mask in enumerate(_repeats_by_shift(batch, lengths.reach)):
            matched_rows = np.flatnonzero(shift_mask.any(axis=0))
            positions = batch["at"].to_numpy()[matched_rows]
            shift_mask = shift_mask[:, matched_rows]
            max_shift = lengths.reach - shift_mask[::-1].argmax(0)
            min_shift = shift_mask.argmax(0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(matched_rows),
                    "text_hash": batch["text_hash"].take(matched_rows),
                    "start": (positions - max_shift).astype(np.int32),
                    "end": (positions - min_shift + lengths.passage).astype(np.int32),
                    "is_later": np.full(len(matched_rows), bool(is_later)),
                }
            )


def _repeats_by_shift(suffixes: pa.RecordBatch, context_words: int) -> np.ndarray:
    """Flag the repeated passages that start ``shift`` words before each core.

    Returns:
        Two masks indexed by shift and suffix: whether the passage occurs elsewhere, and whether
        it occurs earlier.
    """

    def get_word_hashes(column: str) -> np.ndarray:
        return (
            TextBuffer(suffixes[column]).data.view(np.uint32).reshape(-1, context_words)
        )

    context = np.hstack([get_word_hashes("before"), get_word_hashes("after")])
    group_ids = run_start_mask(suffixes["core"].to_numpy()).cumsum()
    min_shift = suffixes["least_shift"].to_numpy()
    max_shift = suffixes["most_shift"].to_numpy()
    ranks = _rank_by_position(suffixes)
    # Deduplicate suffixes that come from duplicate input rows.
    order = np.sort(np.unique(ranks, return_index=True)[1])

    repeats = np.zeros((2, context_words + 1, len(suffixes)), bool)
    for shift in range(context_words + 1):
        if shift:
            # A stable sort on the preceding word keeps the suffixes sorted as they extend left.
            order = order[
                (group_ids << 32 | context[:, context_words - shift])[order].argsort(
                    kind="stable"
                )
            ]
        rows = order[((min_shift <= shift) & (shift <= max_shift))[order]]
        passages = context[rows, context_words - shift : 2 * context_words - shift]
        is_run_start = run_start_mask(group_ids[rows])
        is_run_start[1:] |= (passages[1:] != passages[:-1]).any(axis=1)
        run_starts = np.flatnonzero(is_run_start)
        run_ids = is_run_start.cumsum() - 1
        min_rank = np.minimum.reduceat(ranks[rows], run_starts)[run_ids]
        max_rank = np.maximum.reduceat(ranks[rows], run_starts)[run_ids]
        repeats[:, shift, rows] = min_rank < max_rank, min_rank < ranks[rows]
    return repeats


def _rank_by_position(suffixes: pa.RecordBatch) -> np.ndarray:
    """Dense-rank suffixes by corpus position. Suffixes from duplicate rows share a rank."""
    doc_ids = suffixes["doc_id"]
    columns = (
        suffixes["at"],
        suffixes["text_hash"],
        doc_ids.fill_null(0),
        doc_ids.is_null(),
    )
    sort_keys = [column.to_numpy(zero_copy_only=False) for column in columns]
    order = np.lexsort(sort_keys)
    ranks = np.empty(len(suffixes), np.int64)
    ranks[order] = run_start_mask(*(key[order] for key in sort_keys)).cumsum()
    return ranks


def _extend_distributed(lengths: _PassageLengths, suffixes: DataFrame) -> DataFrame:
    """Extend matches for cores too frequent for one task: explode shifts and group by passage hash."""
    shift = F.col("shift")
    start = F.col("place.start")
    byte_offset = _HASH_BYTES * (lengths.reach - shift)
    byte_length = _HASH_BYTES * lengths.reach
    context = F.substring(F.concat("before", "after"), byte_offset + 1, byte_length)
    position = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        "text_hash",
        (F.col("at") - shift).alias("start"),
    )
    passages_df = (
        suffixes.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.lit(lengths.reach)))
        )
        .filter(shift.between(F.col("least_shift"), F.col("most_shift")))
        .select(
            F.xxhash64("core", shift, context).alias("passage"), position.alias("place")
        )
    )
    bounds_df = passages_df.groupBy("passage").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    repeated_df = materialize(bounds_df.filter("first != last").drop("last"))
    return lookup_join(passages_df.distinct(), repeated_df, ["passage"]).select(
        "place.doc_id",
        "place.text_hash",
        start,
        (start + lengths.passage).alias("end"),
        _explode_occurrence_flags(F.col("place") != F.col("first")),
    )


def _explode_occurrence_flags(is_later: Column) -> Column:
    """Emit an ``is_later=False`` row for every occurrence, plus a ``True`` row for later ones."""
    return F.explode(F.array_distinct(F.array(F.lit(False), is_later))).alias(
        "is_later"
    )


def _merge_runs(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans per document. There are at most a few per minimiser."""
    partition_cols = ["doc_id", "text_hash", "is_later"]
    window = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn("has_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("has_gap").over(window))
        .groupBy(*partition_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(
            F.struct("doc_id", "text_hash").alias("row"), "start", "end", "is_later"
        )
    )


def _remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from each non-null text."""
    remaining = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid()):
        text = TextBuffer(texts[row : row + 1])
        word_starts = np.append(text.words(_BYTE_ROLES)[0], len(text.raw))
        span_offsets = word_starts[np.column_stack(runs[row].values.flatten()).ravel()]
        bounds = [0, *span_offsets.tolist(), len(text.raw)]
        remaining[row] = b"".join(
            text.raw[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    return pa.array(remaining, pa.string())
