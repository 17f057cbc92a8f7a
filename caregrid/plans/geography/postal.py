"""Validate addresses and coordinates against postal area reference data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, negative, when

from caregrid.functions.address import clean_text, zip5
from caregrid.functions.geo import has_position, haversine_miles
from caregrid.functions.text import upper_trimmed
from caregrid.operators.joins import skew_join


def get_area_centres(areas: DataFrame) -> DataFrame:
    """Return ``zip5``, ``centre_lat``, ``centre_lon`` and a non-negative ``population`` for areas with coordinates."""
    return areas.filter(has_position()).selectExpr(
        "zip5",
        "lat AS centre_lat",
        "lon AS centre_lon",
        "greatest(bigint(population), 0) AS population",
    )


def find_coordinate_outliers(
    silver: DataFrame, areas: DataFrame, max_distance_miles: float = 50
) -> DataFrame:
    """Return directory rows over ``max_distance_miles`` from their postal area's centre, with the likely ``cause``."""
    locations = silver.filter(has_position()).select(
        "npi", "address_key", "zip5", "lat", "lon"
    )
    cause = (
        when(expr("lat = 0 AND lon = 0"), "zero")
        .when(
            haversine_miles(to_lon="flipped") <= max_distance_miles, "flipped_longitude"
        )
        .otherwise("other")
    )
    return (
        skew_join(locations, get_area_centres(areas), "zip5")
        .withColumns({"distance_miles": haversine_miles(), "flipped": negative("lon")})
        .filter(col("distance_miles") > max_distance_miles)
        .select("npi", "address_key", "zip5", "distance_miles", cause.alias("cause"))
    )


def find_postal_mismatches(addresses: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the postal code, state and city combinations in staged addresses that match no postal area."""
    state = upper_trimmed("state")
    city = clean_text("city")
    expected = areas.select(
        "zip5", state.alias("expected_state"), city.alias("expected_city")
    )
    actual = addresses.select(
        "number",
        zip5("postal_code").alias("zip5"),
        state.alias("state"),
        city.alias("city"),
    )
    mismatch_reason = """CASE WHEN coalesce(zip5, '') = '' THEN 'no_code' WHEN expected_state IS NULL THEN 'unknown_code'
                      WHEN NOT state <=> expected_state THEN 'wrong_state'
                      WHEN NOT city <=> expected_city THEN 'wrong_city' END"""
    group_cols = ["zip5", "state", "city", "problem"]
    return (
        skew_join(actual, expected, "zip5", "left")
        .withColumn("problem", expr(mismatch_reason))
        .filter("problem IS NOT NULL")
        .groupBy(*group_cols, "expected_state", "expected_city")
        .agg(
            expr("count(*) AS address_rows"),
            expr("count(DISTINCT number) AS providers"),
        )
        .select(
            *group_cols, "address_rows", "providers", "expected_state", "expected_city"
        )
    )
