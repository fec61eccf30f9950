"""K-means on standardized columns."""

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.functions.statistics import has_multiple_values
from harvestlens.sources.folders import materialize

_MIN_TASKS = 8
_POINTS_PER_TASK = 500_000


def with_cluster(
    df: DataFrame,
    columns: Sequence[str],
    clusters: int,
    seed: int,
    max_passes: int = 1000,
) -> DataFrame:
    """Add a 1-based ``cluster`` label, numbered in ascending order of centroid.

    The ``columns`` are standardized first and must not contain nulls. MLlib's initial centroids
    depend on partitioning and row order, so points are partitioned and sorted by value to make the
    result deterministic. Duplicate points are merged into one weighted point. Warns if fitting
    uses all ``max_passes`` iterations, as it may not have converged.
    """
    df = materialize(df)
    summary = df.agg(
        F.count("*").alias("rows"),
        F.array(*(F.avg(name) for name in columns)).alias("means"),
        F.array(
            *(
                F.when(has_multiple_values(F.col(name)), F.stddev_pop(name))
                for name in columns
            )
        ).alias("sd"),
    ).first()
    if not any(summary["sd"]):
        return df.withColumn("cluster", F.lit(1))

    coordinates = (
        F.round((F.col(name) - mean) / stddev, 9) if stddev else F.lit(0.0)
        for name, mean, stddev in zip(columns, summary["means"], summary["sd"])
    )
    standardized = df.withColumn("point", F.array(*coordinates))
    vector = array_to_vector(F.col("point"))
    points = (
        standardized.groupBy("point")
        .count()
        .repartition(max(_MIN_TASKS, summary["rows"] // _POINTS_PER_TASK), "point")
        .sortWithinPartitions("point")
        .withColumn("features", vector)
    )
    kmeans = KMeans(k=clusters, seed=seed, initSteps=5, tol=1e-3, weightCol="count")
    model = kmeans.setMaxIter(max_passes).fit(points)
    if model.summary.numIter >= max_passes:
        warnings.warn(
            f"The clusters have not settled in {max_passes} passes", RuntimeWarning, 2
        )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    labels = F.lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    assigned = model.transform(standardized.withColumn("features", vector))
    return assigned.select(*df.columns, labels[F.col("prediction")].alias("cluster"))
