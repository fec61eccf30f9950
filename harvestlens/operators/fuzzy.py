"""Fuzzy matching to the nearest known name within a small edit distance, without a cross join.

Two exact filters generate candidate pairs, and neither has false negatives.

* Segments (Li, Deng, Wang and Feng, "Pass-Join", 2011). If a known name is split into
  ``max_distance + 1`` segments, any match contains one of them unchanged, at nearly the same
  position. This takes a few keys per name regardless of length. Names that share a frequent
  segment, such as " District", form a hot-key group (``family``): their common text is stripped,
  and the remainder (``rest``) is segmented again.
* Deletions (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Two
  similar names become equal when a few characters are deleted from each. The number of keys is
  quadratic in the length, so this is the final step for groups whose remainders are short.

Both join on hash keys and produce id pairs. Full names are joined only to compute the distance.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.operators.skew import Lookup, lookup_join
from harvestlens.sources.folders import materialize

_SHORT_REMAINDER_LENGTH = 16


def match_nearest_names(
    names: DataFrame,
    known_names: DataFrame,
    max_distance: int,
    hot_key_threshold: int = 64,
) -> DataFrame:
    """Match each of ``names`` to its nearest known name and report the Levenshtein distance.

    Both DataFrames must have a unique ``name`` column. Matching is case-insensitive, and ties go to
    the name that sorts first. ``suggestion`` and ``distance`` are null if there is no match within
    ``max_distance``.

    Args:
        hot_key_threshold: A segment shared by more than this many known names is a hot key.
            Affects performance only.
    """
    row_id = F.monotonically_increasing_id()
    probes = materialize(names.select(row_id.alias("probe"), "name"))
    canonical_names = known_names.groupBy(F.lower("name")).agg(
        F.min("name").alias("suggestion")
    )
    # Ids are assigned in name order, so the smallest id belongs to the name that sorts first.
    targets = materialize(
        canonical_names.sort("suggestion").select(row_id.alias("target"), "suggestion")
    )

    root_group = F.lit(0).cast("bigint").alias("family")
    pairs = _find_candidate_pairs(
        probes.select(
            "probe", root_group, F.lower("name").alias("rest"), F.lit(0).alias("spent")
        ),
        targets.select("target", root_group, F.lower("suggestion").alias("rest")),
        max_distance,
        hot_key_threshold,
    )
    distance = F.levenshtein(F.lower("name"), F.lower("suggestion"), max_distance)
    nearest = (
        lookup_join(pairs.join(probes, "probe"), targets, ["target"])
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .groupBy("probe")
        .agg(F.min(F.struct("distance", "suggestion")).alias("nearest"))
    )
    return probes.join(nearest, "probe", "left").select(
        "name", "nearest.suggestion", "nearest.distance"
    )


def _find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_distance: int, hot_key_threshold: int
) -> DataFrame:
    """Find candidate (``probe``, ``target``) pairs. Each pass strips at least one more segment."""
    is_short = F.col("rest_length") <= max(_SHORT_REMAINDER_LENGTH, max_distance)
    candidates = []
    while True:
        target_segments = _target_segments(targets, max_distance)
        probe_segments = _probe_segments(probes, max_distance)
        hot_keys = Lookup.materialized(
            _find_hot_key_groups(target_segments, hot_key_threshold)
        )
        rare_segments = hot_keys.join(
            target_segments.select("key", "target"), ["key"], "left_anti"
        )
        candidates.append(
            probe_segments.select("key", "probe")
            .join(rare_segments.hint("merge"), "key")
            .drop("key")
        )

        targets = _strip_target_affixes(hot_keys.join(target_segments, ["key"]))
        probes = _strip_probe_affixes(
            hot_keys.join(probe_segments, ["key"]), max_distance
        )
        has_short, has_long = hot_keys.rows.agg(
            F.bool_or(is_short), F.bool_or(~is_short)
        ).first()
        if has_short or has_long:
            probes, targets = materialize(probes), materialize(targets)
        if has_short:
            short_sides = (side.filter(is_short) for side in (probes, targets))
            candidates.append(_match_by_deletion(*short_sides, max_distance))
        if not has_long:
            return reduce(DataFrame.unionByName, candidates).distinct()
        probes, targets = probes.filter(~is_short), targets.filter(~is_short)


def _explode_range(first: Column | int, last: Column | int) -> Column:
    """Emit one row per integer from ``first`` to ``last`` inclusive; none if the range is empty."""
    first, last = F.lit(first), F.lit(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def _segment_bounds(max_distance: int) -> tuple[Column, Column]:
    """Return the 1-based start and width of ``segment`` in a remainder of ``length`` characters."""
    start, end = (
        F.expr(f"(segment + {step}) * length DIV {max_distance + 1}") for step in (0, 1)
    )
    return (start + 1).cast("int"), (end - start).cast("int")


def _hash_segment_into_key(df: DataFrame, start: Column, width: Column) -> DataFrame:
    """Remove a segment from ``rest`` and hash it into the join ``key``."""
    key = F.xxhash64("family", "length", "segment", F.substr("rest", start, width))
    shortened = F.overlay("rest", F.lit(""), start, width)
    return df.withColumns({"key": key, "rest": shortened}).drop("family", "rest_length")


def _target_segments(targets: DataFrame, max_distance: int) -> DataFrame:
    with_length = targets.withColumn("length", F.length("rest"))
    segments = with_length.withColumn("segment", _explode_range(0, max_distance))
    return _hash_segment_into_key(segments, *_segment_bounds(max_distance))


def _probe_segments(probes: DataFrame, max_distance: int) -> DataFrame:
    """Generate the substrings of each probe that could be an unchanged segment of a match.

    Some unchanged segment i has at most i edits before it and the remaining edits after it,
    which bounds how far it can shift relative to either end.
    """
    probe_length = F.length("rest")
    remaining_edits = max_distance - F.col("spent")
    length_diff = probe_length - F.col("length")
    edits_before = F.col("segment")
    edits_after = max_distance - F.col("segment")
    start, width = _segment_bounds(max_distance)
    min_start = F.greatest(
        start - edits_before, start + length_diff - edits_after, F.lit(1)
    )
    max_start = F.least(start + edits_before, start + length_diff + edits_after)
    segments = (
        probes.withColumn(
            "length",
            _explode_range(
                probe_length - remaining_edits, probe_length + remaining_edits
            ),
        )
        .withColumn("segment", _explode_range(0, max_distance))
        .withColumn("start", _explode_range(min_start, max_start))
    )
    return _hash_segment_into_key(segments, F.col("start"), width)


def _find_hot_key_groups(
    target_segments: DataFrame, hot_key_threshold: int
) -> DataFrame:
    """Find hot keys and their groups' common prefix (``head``) and suffix (``tail``) lengths."""

    def common_prefix_length(text: Column) -> Column:
        min_chars = F.split(F.min(text), "")
        max_chars = F.split(F.max(text), "")
        first_difference = F.array_position(
            F.zip_with(min_chars, max_chars, lambda a, b: a != b), True
        )
        return F.greatest(first_difference - 1, F.lit(0)).cast("int")

    return (
        target_segments.groupBy("key")
        .agg(
            F.count("*").alias("members"),
            F.max(F.length("rest")).alias("length"),
            common_prefix_length(F.col("rest")).alias("head"),
            common_prefix_length(F.reverse("rest")).alias("tail"),
        )
        .filter(F.col("members") > hot_key_threshold)
        .select("key", "head", "tail", F.expr("length - head - tail AS rest_length"))
    )


def _strip_target_affixes(targets: DataFrame) -> DataFrame:
    remainder = F.substr("rest", F.col("head") + 1, F.col("rest_length"))
    return targets.select(
        "target", F.col("key").alias("family"), remainder.alias("rest"), "rest_length"
    )


def _strip_probe_affixes(probes: DataFrame, max_distance: int) -> DataFrame:
    """Strip the group's prefix and suffix, also trying nearby lengths at one edit per character."""
    remaining_edits = max_distance - F.col("spent")
    for affix in ("head", "tail"):
        shifted = probes.withColumn(
            "shift", _explode_range(-F.least(remaining_edits, affix), remaining_edits)
        )
        probes = shifted.withColumns(
            {
                affix: F.col(affix) + F.col("shift"),
                "spent": F.col("spent") + F.abs("shift"),
            }
        )
    width = F.length("rest") - F.col("head") - F.col("tail")
    remainder = F.substr("rest", F.col("head") + 1, width)
    return (
        probes.filter(width >= 0)
        .filter(F.abs(width - F.col("rest_length")) <= remaining_edits)
        .groupBy(
            "probe",
            F.col("key").alias("family"),
            remainder.alias("rest"),
            "rest_length",
        )
        .agg(F.min("spent").alias("spent"))
    )


def _match_by_deletion(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Pair probes and targets in the same hot-key group that share a deletion variant.

    Targets that yield the same variant from the same deletion positions differ only in the deleted
    characters. The edits that turn a probe into one of them turn it into any other at no greater
    cost, so only the smallest target is needed. Every matching representative stays a candidate:
    remainders concatenated around a removed segment can be closer than the full names, so they
    cannot be used for ranking.
    """
    representatives = (
        _deletion_variants(targets, "target", max_distance)
        .groupBy("key", "cuts")
        .agg(F.min("target").alias("target"))
    )
    probe_variants = _deletion_variants(probes, "probe", max_distance).select(
        "key", "probe"
    )
    return probe_variants.join(representatives.hint("merge"), "key").select(
        "probe", "target"
    )


def _deletion_variants(df: DataFrame, id_col: str, max_deletions: int) -> DataFrame:
    """Generate a join ``key`` for each variant of ``rest`` with up to ``max_deletions`` deletions."""
    # Each row explodes into about a hundred, so repartition even if the input is small.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(num_partitions, id_col)
    df = df.withColumns({"remainder": F.col("rest"), "cut": F.lit(0), "cuts": F.lit(0)})
    remainder = F.col("remainder")
    delete_pos = F.col("cut")
    shortened = F.when(delete_pos == 0, remainder).otherwise(
        F.overlay(remainder, F.lit(""), delete_pos, 1)
    )
    for _ in range(max_deletions):
        df = df.withColumn(
            "cut", _explode_range(delete_pos, F.length(remainder))
        ).withColumns({"remainder": shortened, "cuts": F.xxhash64("cuts", delete_pos)})
    return df.withColumn("key", F.xxhash64("family", "remainder"))
