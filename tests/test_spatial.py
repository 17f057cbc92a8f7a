"""Compare the spatial operators with brute-force results, including at the poles and the antimeridian."""

import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import collect_list, lit

from caregrid.functions.geo import unit_vector
from caregrid.operators.kmeans import fit_spherical_kmeans
from caregrid.operators.nearest import PointIndex
from caregrid.operators.proximity import MAX_DIRECT_PAIRS, with_cluster
from caregrid.operators.radius import join_within_radius
from tests.support import (
    assert_rows_equal,
    find_connected_components,
    create_dataframe,
    great_circle_miles,
    get_physical_plan,
    collect_tuples,
)

HOTSPOTS = [(42.3, -71.1), (0.0, 0.0), (51.0, 180.0), (-90.0, 0.0), (90.0, 0.0)]
POINTS_SCHEMA = "id int, lat double, lon double"
CENTRES_SCHEMA = "centre int, centre_lat double, centre_lon double"


def generate_random_points(
    count: int, seed: int, spreads=(0.001, 0.3, 20)
) -> list[tuple[int, float, float]]:
    rng = random.Random(seed)
    rows = []
    for point_id in range(count):
        (lat, lon), spread_degrees = rng.choice(HOTSPOTS), rng.choice(spreads)
        lon += (
            rng.uniform(-180, 180) if abs(lat) == 90 else rng.gauss(0, spread_degrees)
        )
        lat += rng.gauss(0, spread_degrees)
        rows.append(
            (
                point_id,
                lat if abs(lat) <= 90 else math.copysign(180, lat) - lat,
                (lon + 180) % 360 - 180,
            )
        )
    return rows


@pytest.mark.parametrize("miles", [None, 0.05, 30])
def test_radius_join_matches_brute_force(spark, miles):
    points = generate_random_points(400, seed=1)
    radii = [
        0.0,
        0.05,
        3.0,
        50.0,
        900.0,
        7000.0,
        20000.0,
        None,
        math.inf,
        -1.0,
        math.nan,
    ]
    centres = [
        (*row, radii[row[0] % len(radii)])
        for row in points[:22] + generate_random_points(88, seed=2)[22:]
    ]
    invalid_points = [(-1, None, 0.0), (-2, math.nan, 0.0), (-3, 91.0, 0.0)]
    pairs = join_within_radius(
        create_dataframe(spark, POINTS_SCHEMA, points + invalid_points),
        create_dataframe(spark, f"{CENTRES_SCHEMA}, radius double", centres),
        miles,
    )
    expected = [
        (point[0], centre[0])
        for point, centre in product(points, centres)
        if great_circle_miles(point[1:], centre[1:3])
        <= (miles or (math.inf if centre[3] is None else centre[3]))
    ]
    assert_rows_equal(pairs.select("id", "centre"), expected)


@pytest.mark.parametrize(
    "session, count", [("spark", 1), ("large_spark", 5), ("spark", 20)]
)
def test_nearest_neighbours_are_exact_with_many_duplicate_coordinates(
    request, session, count
):
    spark = request.getfixturevalue(session)
    points = generate_random_points(700, seed=3) + [
        (1000 + i, 42.3, -71.1) for i in range(350)
    ]
    centres = generate_random_points(80, seed=4) + [
        (80, 42.3, -71.1),
        (81, -42.3, 108.9),
    ]
    index = PointIndex.build(
        create_dataframe(spark, POINTS_SCHEMA, points), ["id"], count
    )
    result = index.nearest(
        create_dataframe(spark, CENTRES_SCHEMA, [*centres, (82, None, 3.0)])
    )

    expected = [(82, None, None)]
    for centre_id, *position in centres:
        ranking = sorted(
            (great_circle_miles(position, point[1:]), point[0]) for point in points
        )
        expected += [
            (centre_id, rank, point_id)
            for rank, (_, point_id) in enumerate(ranking[:count], 1)
        ]
    assert index.height > 1
    assert_rows_equal(result.select("centre", "rank", "id"), expected)


@pytest.mark.parametrize(
    "direct_pairs", [6, MAX_DIRECT_PAIRS], ids=["dividing_cubes", "comparing_cubes"]
)
def test_clusters_match_connected_components_of_nearby_points(spark, direct_pairs):
    points = generate_random_points(500, seed=5, spreads=(0.001, 0.005))
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if great_circle_miles(a[1:], b[1:]) <= 0.1
    ]
    clustered = with_cluster(
        create_dataframe(spark, POINTS_SCHEMA, points), 0.1, direct_pairs
    )
    clusters = {
        frozenset(ids)
        for _, ids in collect_tuples(
            clustered.groupBy("component").agg(collect_list("id"))
        )
    }
    assert clusters == find_connected_components(range(500), edges)


def test_kmeans_handles_cluster_spanning_antimeridian(spark):
    points = create_dataframe(
        spark,
        "lat double, lon double, weight int",
        [(0, 179, 1), (0, -179, 1), (1, 0, 5), (-1, 0, 5)],
    )
    centroids = fit_spherical_kmeans(points.withColumns(unit_vector()), 2)
    assert centroids == [
        pytest.approx((-1, 0, 0), abs=1e-9),
        pytest.approx((1, 0, 0), abs=1e-9),
    ]


def test_searches_skewed_to_one_bounding_box_are_salted(large_spark):
    points = create_dataframe(
        large_spark, POINTS_SCHEMA, [(i, 10 + i / 10, 10.0) for i in range(100)]
    )
    searches = create_dataframe(
        large_spark, CENTRES_SCHEMA, [(i, -40 - i / 1000, 10.0) for i in range(2000)]
    )
    neighbours = PointIndex.build(points, ["id"]).neighbours(searches)
    assert "_salt" in get_physical_plan(neighbours)
    assert_rows_equal(neighbours.groupBy("id").count(), [(0, 2000)])


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("caregrid.operators.kmeans._MOST_REFINEMENTS", 1)
    points = create_dataframe(
        spark, POINTS_SCHEMA, [(1, 0.0, 0.0), (2, 1.0, 1.0)]
    ).withColumns({**unit_vector(), "weight": lit(1)})
    with pytest.raises(RuntimeError, match="settle"):
        fit_spherical_kmeans(points, 1)
