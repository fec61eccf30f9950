"""Joins and per-group transformations that handle skewed keys."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from harvestlens.session import (
    get_max_broadcast_bytes,
    get_max_group_rows,
    estimate_num_partitions,
    get_default_num_partitions,
)
from harvestlens.sources.folders import materialize

Transform = Callable[[DataFrame], DataFrame]

_ROW_OVERHEAD_BYTES = 32

# Target measured size of the lookup partition that each task loads into a hash table.
_HASH_TABLE_BYTES = 64 * 1024 * 1024

# Salt counts are stored per key hash bucket, which bounds their table for any number of hot keys.
_SALT_BUCKETS = 1 << 20


def group_key(by: Sequence[str]) -> Column:
    """Combine columns into a null-safe join key. With no columns, all rows form one group."""
    return F.struct(*by) if by else F.lit(0)


def repartition_by_size(rows: DataFrame, *keys: str, copies: int = 1) -> DataFrame:
    """Repartition by keys that have few rows each, using enough partitions to avoid spilling.

    With a fixed partition count, partitions grow with the table. Adaptive query execution (AQE)
    uses compressed size, which underestimates rows that repeat long names. The input is counted
    first, so materialize it if it is expensive to compute.

    Args:
        copies: Number of downstream operators that hold a partition in memory at the same time.
    """
    num_partitions = estimate_num_partitions(rows) * copies
    if num_partitions > get_default_num_partitions(rows.sparkSession):
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


def hash_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle hash join with the lookup as the build side, without sorting the facts.

    A hash table cannot spill, so the lookup is measured first to bound its partition size.
    """
    num_partitions = ceil(
        lookup.agg(_total_bytes(lookup)).first()[0] / _HASH_TABLE_BYTES
    )
    if num_partitions > get_default_num_partitions(facts.sparkSession):
        facts = facts.repartition(num_partitions, *keys)
        lookup = lookup.repartition(num_partitions, *keys)
    return facts.join(lookup.hint("shuffle_hash"), list(keys), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame's measured size is within the broadcast limit.

    Spark's estimate uses compressed file size, which is off by a factor of ten or more for
    tables that repeat long names. It is used only to decide whether to check the row count
    first, which short-circuits as soon as there are too many rows.
    """
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > max_bytes and df.select().offset(
        max_bytes // _ROW_OVERHEAD_BYTES
    ).take(1):
        return False
    return df.agg(_total_bytes(df)).first()[0] <= max_bytes


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns))) + _ROW_OVERHEAD_BYTES
    return F.coalesce(F.sum(row_bytes), F.lit(0))


class Lookup(NamedTuple):
    """A lookup table with few rows per key, measured once for reuse across joins."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def materialized(cls, df: DataFrame) -> "Lookup":
        """Materialize the table and measure its size in the same pass."""
        observation = Observation()
        rows = materialize(df.observe(observation, _total_bytes(df).alias("bytes")))
        return cls(
            rows,
            observation.get.get("bytes", 0) <= get_max_broadcast_bytes(df.sparkSession),
        )

    def join(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the facts, as the left side, to this table."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), list(keys), how)
        return _salted_join(facts, self.rows, keys, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, with the
    hot keys salted. In both cases the facts are streamed rather than buffered. Either side may
    be read more than once, so materialize expensive inputs.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    return Lookup(lookup, fits_broadcast(lookup)).join(facts, keys, how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted according to their row count, replicating lookup rows per salt."""
    # Equal keys have equal hashes only if they have the same type on both sides.
    typed_keys = (F.col(key).try_cast(dict(facts.dtypes)[key]) for key in keys)
    bucket = F.pmod(F.xxhash64(*typed_keys), _SALT_BUCKETS).alias("_bucket")
    required_salts = F.ceil(F.count("*") / get_max_group_rows(facts.sparkSession))
    hot_buckets = materialize(
        facts.groupBy(*keys)
        .agg(required_salts.alias("_lanes"))
        .filter(F.col("_lanes") > 1)
        .groupBy(bucket)
        .agg(F.max("_lanes").alias("_lanes"))
    )
    num_salts = F.coalesce("_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", bucket).join(
            F.broadcast(hot_buckets), "_bucket", "left"
        )
        return joined.withColumn("_salt", salt).drop("_bucket", "_lanes")

    # Salt the facts by source partition ID. Unlike a row hash, this distributes identical rows
    # and is unaffected by floating-point differences in sums when a task is retried.
    fact_salt = F.pmod(F.xxhash64(F.spark_partition_id()), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_lookup = add_salt(lookup, all_salts)
    return hash_join(
        add_salt(facts, fact_salt), salted_lookup, [*keys, "_salt"], how
    ).drop("_salt")


def prepare_shuffle_join_side(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate that grows with the data for a sort-merge join on its grouping keys.

    The merge hint prevents a broadcast. The rebalance hint adds a shuffle, because AQE splits
    skewed partitions only when both sides of the join come directly from a shuffle.
    """
    return aggregated_df.hint("rebalance").hint("merge")


def find_oversized_groups(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``group_key`` and row count of each group that is too large for one task."""
    return (
        rows.groupBy(*by)
        .agg(F.count("*").alias("_group_rows"))
        .filter(F.col("_group_rows") > get_max_group_rows(rows.sparkSession))
        .select(group_key(by).alias("_group"), "_group_rows")
    )


def apply_by_group_size(
    rows: DataFrame, by: Sequence[str], *, small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to groups that fit in one task and ``large`` to oversized groups.

    Both transforms must produce the same result. ``small`` may process a whole group in one task.
    ``large`` must not, and is only called if an oversized group exists.
    """
    oversized = find_oversized_groups(rows, by)
    if oversized.isEmpty():
        return small(rows)
    keyed = rows.withColumn("_group", group_key(by))
    joined = lookup_join(keyed, materialize(oversized), ["_group"], "left")
    is_small_group = F.col("_group_rows").isNull()
    return small(joined.filter(is_small_group).select(*rows.columns)).unionByName(
        large(joined.filter(~is_small_group).select(*rows.columns))
    )
