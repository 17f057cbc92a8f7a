"""Weighted spherical k-means."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, coalesce, expr, lit

from caregrid.sources.scratch import store_with_metric

Vector = tuple[float, float, float]

# Converged once moving each centre to its cluster's mean direction reduces the cost by at most this fraction.
TOLERANCE = 0.005
_MOST_REFINEMENTS = 200


def fit_spherical_kmeans(points_df: DataFrame, k: int) -> list[Vector]:
    """Fit up to ``k`` unit-vector centres to ``points_df`` (``x``, ``y``, ``z``, ``weight``) with no empty clusters.

    MLlib's k-means|| provides the initial centres. It converges on centre movement and may leave clusters
    empty, so Lloyd iterations follow until the cost converges, raising ``RuntimeError`` if it does not.
    Each iteration collects one row per centre to the driver.
    """
    points_df, num_points = store_with_metric(
        points_df.groupBy("x", "y", "z").agg(expr("sum(weight) AS weight"))
    )
    if num_points <= k:
        return sorted(tuple(row) for row in points_df.select("x", "y", "z").take(k))
    centres = _initialise_centres(points_df, k)
    for _ in range(_MOST_REFINEMENTS):
        assigned_df = with_nearest_centre(points_df, centres)
        weighted_sums = [
            expr(f"sum(weight * {name}) AS {name}") for name in ("x", "y", "z", "cost")
        ]
        clusters = assigned_df.groupBy("cluster").agg(*weighted_sums).collect()
        means = {
            row.cluster: _normalise_vector((row.x, row.y, row.z))
            or centres[row.cluster]
            for row in clusters
        }
        cost_reduction = sum(
            math.hypot(row.x, row.y, row.z)
            * math.dist(means[row.cluster], centres[row.cluster]) ** 2
            for row in clusters
        )
        num_empty = k - len(clusters)
        if not num_empty and cost_reduction <= TOLERANCE * sum(
            row.cost for row in clusters
        ):
            return centres
        centres = sorted(means.values())
        if num_empty:
            highest_cost_points = assigned_df.orderBy(
                expr("-weight * cost"), "x", "y", "z"
            ).take(num_empty)
            centres += [(row.x, row.y, row.z) for row in highest_cost_points]
    raise RuntimeError(f"the centres did not settle in {_MOST_REFINEMENTS} steps")


def with_nearest_centre(points_df: DataFrame, centres: Sequence[Vector]) -> DataFrame:
    """Add the ``cluster`` whose centre is nearest to ``x``, ``y``, ``z``, and the squared distance as ``cost``."""
    # Non-nullable columns skip null checks, keeping the generated code for twenty centres within JVM compile limits.
    non_null_df = points_df.withColumns(
        {axis: coalesce(axis, lit(math.nan)) for axis in "xyz"}
    )
    costs = ", ".join(
        f"pow(x - {x}D, 2) + pow(y - {y}D, 2) + pow(z - {z}D, 2)" for x, y, z in centres
    )
    nearest = {
        "cluster": expr("int(array_position(costs, array_min(costs))) - 1"),
        "cost": array_min("costs"),
    }
    return (
        non_null_df.withColumn("costs", expr(f"array({costs})"))
        .withColumns(nearest)
        .drop("costs")
    )


def _initialise_centres(points_df: DataFrame, k: int) -> list[Vector]:
    if k == 1:
        return [(0.0, 0.0, 1.0)]
    features_df = points_df.select(
        array_to_vector(array("x", "y", "z")).alias("features"), "weight"
    )
    model = KMeans(k=k, weightCol="weight", maxIter=10, seed=0).fit(features_df)
    return sorted(filter(None, map(_normalise_vector, model.clusterCenters())))


def _normalise_vector(vector: Sequence[float]) -> Vector | None:
    norm = math.hypot(*vector)
    return tuple(float(value / norm) for value in vector) if norm else None
