"""Cluster provider locations into campuses and service regions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from caregrid.functions.geo import has_position, haversine_miles, unit_vector
from caregrid.operators.joins import skew_join
from caregrid.operators.kmeans import fit_spherical_kmeans, with_nearest_centre
from caregrid.operators.proximity import with_cluster


def cluster_campuses(silver: DataFrame, max_distance_miles: float = 0.1) -> DataFrame:
    """Cluster distinct points into campuses by single linkage, identifying each by its minimum ``(lat, lon)``."""
    locations = silver.filter(has_position()).select("lat", "lon", "npi")
    points = with_cluster(locations.select("lat", "lon").distinct(), max_distance_miles)
    point_stats = points.groupBy("component").agg(
        expr("min(struct(lat, lon)) AS first"), expr("count(*) AS campus_points")
    )
    providers_by_campus = skew_join(locations, points, ["lat", "lon"]).groupBy(
        "component"
    )
    campus_stats = point_stats.join(
        providers_by_campus.agg(expr("count(DISTINCT npi) AS campus_providers")),
        "component",
    )
    return skew_join(points, campus_stats, "component").selectExpr(
        "lat",
        "lon",
        "first.lat AS campus_lat",
        "first.lon AS campus_lon",
        "campus_points",
        "campus_providers",
    )


def cluster_regions(silver: DataFrame, num_regions: int = 20) -> DataFrame:
    """Assign rows with valid coordinates to the nearest of ``num_regions`` k-means centres, ignoring state borders."""
    locations = silver.filter(has_position()).withColumns(unit_vector())
    # If no row has coordinates there is nothing to assign, so use a placeholder centre.
    centres = fit_spherical_kmeans(
        locations.withColumn("weight", lit(1)), num_regions
    ) or [(1.0, 0.0, 0.0)]
    centre_coords = {
        "centre_lat": [
            math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in centres
        ],
        "centre_lon": [math.degrees(math.atan2(y, x)) for x, y, _ in centres],
    }
    assigned = with_nearest_centre(locations, centres).withColumnRenamed(
        "cluster", "region_id"
    )
    assigned = assigned.withColumns(
        {name: get(lit(values), "region_id") for name, values in centre_coords.items()}
    )
    return assigned.select(
        "npi",
        "address_key",
        "region_id",
        *centre_coords,
        haversine_miles().alias("distance_miles")
    )
