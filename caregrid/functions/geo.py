"""Coordinate and distance expressions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from caregrid.schemas import COORDINATE_TYPE

EARTH_RADIUS_MILES = 3958.7613


def has_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that latitude and longitude are in range. Returns false for null, NaN and infinite values."""
    return expr(
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    )


def haversine_miles(
    from_lat: str = "centre_lat",
    from_lon: str = "centre_lon",
    to_lat: str = "lat",
    to_lon: str = "lon",
) -> Column:
    """Compute the great-circle distance in miles. Arguments name coordinate columns in degrees."""
    lat_a, lon_a, lat_b, lon_b = (
        f"double({name})" for name in (from_lat, from_lon, to_lat, to_lon)
    )
    half_chord = f"""sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"""
    # least() clamps the asin input against rounding error, but it ignores nulls, so check for those first.
    return expr(f"""CASE WHEN {lat_a} + {lon_a} + {lat_b} + {lon_b} IS NOT NULL
            THEN 2 * {EARTH_RADIUS_MILES}D * asin(least(1D, {half_chord})) END""")


def unit_vector(
    lat: str = "lat", lon: str = "lon", prefix: str = ""
) -> dict[str, Column]:
    """Convert coordinates to x, y and z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    return {
        f"{prefix}x": expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        f"{prefix}y": expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        f"{prefix}z": expr(f"sin(radians({lat}))"),
    }


def is_within_radius() -> Column:
    """Check that ``distance_miles`` is at most ``radius``. A null radius is unbounded; NaN matches nothing."""
    return expr("radius IS NULL OR (distance_miles <= radius AND NOT isnan(radius))")


def in_latitude_band(centre_lat: float, radius_miles: float | None) -> Column:
    """Check that ``lat`` is within ``radius_miles`` of a latitude, in a form that allows Parquet filter pushdown."""
    if radius_miles is None or not math.isfinite(centre_lat + radius_miles):
        return lit(True)
    # Add a margin because the bounds are rounded to six decimal places.
    lat_delta = math.degrees(radius_miles / EARTH_RADIUS_MILES) + 1e-5
    bounds = (
        min(max(bound, -90.0), 90.0)
        for bound in (centre_lat - lat_delta, centre_lat + lat_delta)
    )
    return col("lat").between(*(lit(bound).cast(COORDINATE_TYPE) for bound in bounds))


def z_order(lat: str = "lat", lon: str = "lon") -> Column:
    """Compute a Z-order (Morton) sort key that clusters nearby coordinates."""

    def spread_bits(col_name: str) -> str:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return f"bigint(conv(bin(bigint((double({col_name}) + 180) / 360 * {2**30 - 1})), 4, 10))"

    return expr(f"2 * {spread_bits(lat)} + {spread_bits(lon)}")
