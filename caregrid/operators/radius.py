"""Exact spatial join between points and the circles that contain them.

Coordinates are converted to unit vectors and indexed on a 3D grid. A point lies in one cell and a circle overlaps
a few, so an equi-join on the cell ID finds each pair once, including across the poles and the antimeridian.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from caregrid.functions.geo import (
    EARTH_RADIUS_MILES,
    has_position,
    haversine_miles,
    unit_vector,
)
from caregrid.operators.joins import probe_join
from caregrid.sources.scratch import store_with_metric

# Numerical tolerance for chord lengths on the unit sphere, about 6 mm on Earth.
CHORD_MARGIN = 1e-9

# A minimum cell size of about 100 m lets three grid indexes and a level fit in one integer.
_FINEST_LEVEL = 8
_SMALLEST_SIDE = 4.0**-_FINEST_LEVEL
# The cell size is at least the circle's radius, so a circle overlaps at most three cells per axis.
_MOST_CUBES = 27


def chord_length(miles: float) -> float:
    """Convert a great-circle distance in miles to a chord length on the unit sphere."""
    return 2 * math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2)


def join_within_radius(
    points: DataFrame, centres: DataFrame, radius_miles: float | None = None
) -> DataFrame:
    """Join ``points`` (``lat``, ``lon``) to ``centres`` (``centre_lat``, ``centre_lon``) within a radius.

    Uses ``radius_miles`` if given, otherwise each centre's ``radius`` column: null is unbounded, and a negative
    or NaN radius matches nothing. Rows without valid coordinates are dropped. The result has the
    columns of both sides and ``distance_miles``.
    """
    vectors = points.filter(has_position()).withColumns(unit_vector(prefix="_"))
    if radius_miles is None:
        # Index each circle at the finest grid level that fits its radius; replicate points to every level in use.
        cell_size = "(4D / shiftleft(1, 2 * _level))"
        level = f"int(least({_FINEST_LEVEL}, floor(-log(4, _reach)))) + 1"
        circles = _covering_cubes(
            centres, "coalesce(radius, double('inf'))", level, cell_size
        )
        circles, levels = store_with_metric(circles, "collect_set(_level)")
    else:
        cell_size = f"{max(2 * chord_length(radius_miles), _SMALLEST_SIDE)}D"
        circles = _covering_cubes(centres, f"double('{radius_miles}')", "0", cell_size)
        levels = [0]
    vectors = vectors.withColumn("_level", explode(lit(sorted(levels) or [0])))
    vectors = vectors.withColumn(
        "_cube", _cube(*(_grid_index(f"_{axis}", cell_size) for axis in "xyz"))
    ).drop("_level")

    # Filter on the cheaper chord length, falling back to haversine only at the circle's boundary.
    chord = "sqrt((_x - _cx) * (_x - _cx) + (_y - _cy) * (_y - _cy) + (_z - _cz) * (_z - _cz))"
    return (
        probe_join(vectors, circles, "_cube", growth=_MOST_CUBES)
        .withColumn("distance_miles", haversine_miles())
        .filter(
            f"{chord} <= _reach AND ({chord} < _reach - {2 * CHORD_MARGIN} OR distance_miles <= _miles)"
        )
        .select(*points.columns, *centres.columns, "distance_miles")
    )


def _covering_cubes(
    centres: DataFrame, radius: str, level: str, cell_size: str
) -> DataFrame:
    """Explode valid ``centres`` into one row per ``_cube`` their circle may overlap. Other arguments are SQL expressions."""
    circles = (
        centres.withColumns(
            {**unit_vector("centre_lat", "centre_lon", "_c"), "_miles": expr(radius)}
        )
        .filter(
            has_position("centre_lat", "centre_lon")
            & expr("_miles >= 0 AND NOT isnan(_miles)")
        )
        .withColumn(
            "_reach",
            expr(
                f"2 * sin(least(_miles / {EARTH_RADIUS_MILES}, pi()) / 2) + {CHORD_MARGIN}"
            ),
        )
        .withColumn("_level", expr(level))
    )
    index_exprs = (
        f"explode(sequence({_grid_index(f'_c{axis} - _reach', cell_size)}, {_grid_index(f'_c{axis} + _reach', cell_size)})) AS _i{axis}"
        for axis in "xyz"
    )
    return (
        circles.selectExpr("*", *index_exprs)
        .withColumn("_cube", _cube("_ix", "_iy", "_iz"))
        .drop("_ix", "_iy", "_iz")
    )


def _grid_index(coordinate: str, cell_size: str) -> str:
    return f"floor((least(greatest({coordinate}, -1), 1) + 1) / {cell_size})"


def _cube(x: str, y: str, z: str) -> Column:
    return expr(
        f"shiftleft(bigint(_level), 57) | shiftleft({x}, 38) | shiftleft({y}, 19) | {z}"
    )
