"""Deterministic hash-based sampling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 32


def is_sampled(keys: Sequence[str], fraction: float, seed: int) -> Column:
    """Return true with probability ``fraction``, independently for each key and seed.

    Sampling is based on a hash of the key. Unlike ``rand`` or ``randomSplit``, it does not depend
    on row order or partitioning, so a retried task selects the same rows. The seed is mixed in
    last so that samples with different seeds can reuse the key hash.
    """
    bucket_expr = (
        f"pmod(xxhash64(xxhash64({', '.join(keys)}), {seed:d}L), {_HASH_BUCKETS})"
    )
    return F.expr(f"{bucket_expr} < {int(fraction * _HASH_BUCKETS)}")
