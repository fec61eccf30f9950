"""Normalization of names from multiple sources to canonical spellings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from harvestlens.operators.skew import Lookup, fits_broadcast, lookup_join
from harvestlens.sources.folders import materialize

# Rules nest into a single expression, so materialize after this many to limit its depth.
_RULES_PER_PASS = 50


class NameHarmonizer:
    """Normalizes names with ordered cleanup rules followed by a single-hop alias lookup.

    Any number of rules and aliases is supported. They are applied once per distinct spelling
    rather than per row. Unknown names pass through, and nulls are preserved.

    Args:
        rules: ``rule_order``, ``regex`` and a literal ``replacement``.
        aliases: Maps ``alias`` to ``country``. Duplicate aliases use the minimum ``country``.
    """

    def __init__(self, rules: DataFrame, aliases: DataFrame):
        self._rules, self._aliases = rules, aliases

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Harmonize the ``country`` column, which is scanned twice."""
        return self.together({"rows": rows})["rows"]

    def together(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Harmonize multiple tables, building the name mapping only once."""
        names = (
            table.select(F.col("country").alias("_spelling"))
            for table in tables.values()
        )
        name_lookup = self._changes(
            self._cleaned(reduce(DataFrame.union, names).distinct())
        )

        def apply_mapping(rows: DataFrame) -> DataFrame:
            renamed = rows.withColumnRenamed("country", "_spelling")
            joined = name_lookup.join(renamed, ["_spelling"], "left")
            harmonized = joined.withColumn("country", F.coalesce("_name", "_spelling"))
            return harmonized.select(rows.columns)

        return {name: apply_mapping(table) for name, table in tables.items()}

    def _cleaned(self, spellings: DataFrame) -> DataFrame:
        """Apply the cleanup rules to each ``_spelling`` and add the result as ``alias``."""
        cleaned = spellings.withColumn("alias", F.col("_spelling"))
        pending_rules = self._rules
        while True:
            rules = pending_rules.sort("rule_order").take(_RULES_PER_PASS)
            name = F.col("alias")
            for rule in rules:
                escaped = rule.replacement.replace("\\", "\\\\").replace("$", "\\$")
                name = F.regexp_replace(name, rule.regex, escaped)
            cleaned = cleaned.withColumn("alias", name)
            if len(rules) < _RULES_PER_PASS:
                return cleaned
            cleaned = materialize(cleaned)
            pending_rules = self._rules.filter(
                F.col("rule_order") > rules[-1].rule_order
            )

    def _changes(self, cleaned: DataFrame) -> Lookup:
        """Build a lookup from ``_spelling`` to canonical ``_name`` where the two differ."""
        # The raw alias table bounds the size of the deduplicated one and is cheaper to measure.
        targets = self._aliases.groupBy("alias").agg(F.min("country").alias("country"))
        aliased = Lookup(targets, fits_broadcast(self._aliases)).join(
            cleaned, ["alias"], "left"
        )
        canonical = aliased.select(
            "_spelling", F.coalesce("country", "alias").alias("_name")
        )
        return Lookup.materialized(
            canonical.filter(F.col("_name") != F.col("_spelling"))
        )


def exclude_names(
    rows: DataFrame, names: Sequence[str], column: str = "country"
) -> DataFrame:
    """Filter out the given names. As with SQL's ``NOT IN``, a non-empty list also drops nulls."""
    return rows.filter(~F.col(column).isin(*names)) if names else rows


def follow_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve each ``alias`` to the ``country`` at the end of its chain, counting the ``hops``.

    Pointer jumping doubles the distance covered on each iteration, so a chain of n names takes
    about log2(n) joins. While unresolved acyclic chains remain, each iteration resolves at least
    the one closest to its end. Anything left after an iteration that resolves nothing is
    therefore marked ``cyclic``.
    """
    target = F.min(F.nullif("country", "alias"))
    chains, num_unresolved = _checkpoint_chains(
        aliases.groupBy("alias").agg(
            F.coalesce(target, "alias").alias("country"),
            target.isNotNull().cast("bigint").alias("hops"),
            target.isNull().alias("finished"),
        )
    )
    prev_unresolved = None
    while num_unresolved not in (0, prev_unresolved):
        prev_unresolved = num_unresolved
        chains, num_unresolved = _checkpoint_chains(_jump_pointers(chains))
    is_resolved = F.col("finished")
    return chains.select(
        "alias",
        F.when(is_resolved, F.col("country")).alias("country"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("cyclic"),
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    successors = chains.select(
        F.col("alias").alias("country"),
        F.struct("country", "hops", "finished").alias("onward"),
    )
    advanced = lookup_join(
        chains.filter(~F.col("finished")), successors, ["country"], "left"
    ).select(
        "alias",
        F.coalesce("onward.country", "country").alias("country"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.finished", F.lit(True)).alias("finished"),
    )
    return advanced.unionByName(chains.filter("finished"))


def _checkpoint_chains(chains: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the chains and count the unresolved ones in the same pass."""
    observation = Observation()
    materialized = materialize(
        chains.observe(observation, F.count_if(~F.col("finished")).alias("open"))
    )
    return materialized, observation.get["open"]
