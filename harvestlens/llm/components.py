"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.operators.skew import lookup_join
from harvestlens.session import get_max_group_rows
from harvestlens.sources.folders import materialize

EDGE_SCHEMA = "node bigint, root bigint"


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(np.append(src, dst), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges with ``root < node``.

    Alternates the two star operations of Kiveris et al. (2014). First, edges are hashed by their
    larger endpoint into buckets of bounded size, and each bucket is contracted to stars. Then each
    edge is redirected to its root's smallest parent. Hubs are the smaller endpoint, so their edges
    are not concentrated in one task. The smallest node of each component has no output row.
    """
    links = materialize(links)
    n_buckets = links.count() // get_max_group_rows(links.sparkSession) + 1
    while True:
        buckets = links.withColumn(
            "lane", F.pmod(F.xxhash64("node"), n_buckets)
        ).groupBy("lane")
        links = materialize(buckets.applyInArrow(_contract_local_edges, EDGE_SCHEMA))
        if _is_star_forest(links):
            return links
        parents_df = links.groupBy(F.col("node").alias("hop")).agg(
            F.min("root").alias("parent")
        )
        joined_df = lookup_join(
            links.withColumnRenamed("root", "hop"), parents_df, ["hop"], "left"
        )
        links = joined_df.select("node", F.coalesce("parent", "hop").alias("root"))


def _contract_local_edges(links: pa.Table) -> pa.Table:
    return pa.table(
        contract_to_stars(links["node"].to_numpy(), links["root"].to_numpy())
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that each node has at most one root and that no root has a parent."""
    endpoints_df = links.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_count = F.count_if(F.col("is_root") == 0) + F.max("is_root")
    return (
        endpoints_df.groupBy("end")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
