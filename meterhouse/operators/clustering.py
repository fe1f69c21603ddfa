"""K-means that iterates on a grid summary and scans the full data only a few times."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, floor

from meterhouse.session import pin, run_together

Point = tuple[float, ...]

NUM_INITIALIZATIONS = 3
MAX_EXACT_PASSES = 200


def k_means(
    points: DataFrame, k: int, cell: float, tolerance: float
) -> list[tuple[Point, int]]:
    """Return up to ``k`` centroids in ascending order, each with its exact cluster size.

    Every column of ``points`` is a coordinate. MLlib clusters the weighted means of grid cells of width
    ``cell``, whose number does not grow with the row count. Exact passes follow until every cluster is non-empty
    and its centroid is within ``tolerance`` of its mean. Ties go to the centroid with the lower index.
    """
    centroids = _fit_grid_centres(points, k, cell, tolerance)
    for _ in range(MAX_EXACT_PASSES):
        clusters = _summarize_clusters(points, centroids) if centroids else []
        converged = all(
            math.dist(centroids[cluster.centre_no], cluster.mean) <= tolerance
            for cluster in clusters
        )
        # A cluster can be split to make up for a missing centroid, unless all its points are identical.
        splittable = (
            [cluster for cluster in clusters if cluster.least != cluster.most]
            if len(clusters) < k
            else []
        )
        if converged and not splittable:
            return [
                (centroids[cluster.centre_no], cluster.size) for cluster in clusters
            ]
        centroids = sorted({tuple(cluster.mean) for cluster in clusters})
        if splittable:
            centroids = sorted({*centroids, _farthest_point(points, centroids)})
    raise RuntimeError(f"K-means did not settle within {MAX_EXACT_PASSES} passes.")


def _fit_grid_centres(
    points: DataFrame, k: int, cell: float, tolerance: float
) -> list[Point]:
    cells_df = points.groupBy(
        *(floor(col(name) / cell) for name in points.columns)
    ).agg(
        count("*").cast("double").alias("size"),
        array(*map(avg, points.columns)).alias("mean"),
    )
    cells_df = pin(cells_df.select("size", "mean"))
    first_cells = cells_df.take(k + 1)
    if len(first_cells) <= k:
        return sorted(tuple(cell.mean) for cell in first_cells)
    features_df = cells_df.withColumn("features", array_to_vector(col("mean")))
    estimators = (
        KMeans(k=k, weightCol="size", seed=seed, tol=tolerance / 2, maxIter=100)
        for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_together(
        points.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        {tuple(centroid.tolist()) for centroid in best_model.clusterCenters()}
    )


def _squared_distances(points: DataFrame, centroids: Sequence[Point]) -> list[str]:
    return [
        " + ".join(
            f"(`{name}` - {value!r}D) * (`{name}` - {value!r}D)"
            for name, value in zip(points.columns, centroid)
        )
        for centroid in centroids
    ]


def _summarize_clusters(points: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Return the size, mean and bounding box of each non-empty cluster."""
    distances_df = points.withColumn(
        "_to", expr(f"array({', '.join(_squared_distances(points, centroids))})")
    )
    aggregations = {"mean": avg, "least": F.min, "most": F.max}
    clusters_df = distances_df.groupBy(
        expr("array_position(_to, array_min(_to)) - 1 AS centre_no")
    ).agg(
        count("*").alias("size"),
        *(
            array(*map(agg_func, points.columns)).alias(name)
            for name, agg_func in aggregations.items()
        ),
    )
    return sorted(clusters_df.collect())


def _farthest_point(points: DataFrame, centroids: Sequence[Point]) -> Point:
    min_squared_distance = expr(
        f"array_min(array({', '.join(_squared_distances(points, centroids))}))"
    )
    return tuple(points.orderBy(min_squared_distance.desc(), *points.columns).first())
