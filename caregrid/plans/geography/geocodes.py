"""Parse raw geocoder results into coordinates and backfill addresses that are missing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, expr, inline, lit, struct

from caregrid.functions.address import clean_text, zip5
from caregrid.functions.geo import has_position
from caregrid.functions.parsing import is_decimal_text, parse_degrees
from caregrid.operators.joins import skew_join
from caregrid.operators.ranking import first_per_key
from caregrid.schemas import COORDINATE_TYPE

GEOCODE_JOIN_KEYS = ["address_1", "postal_code"]


def parse_geocodes(geocodes: DataFrame) -> DataFrame:
    """Add a validation ``status`` and parse ``lat`` and ``lon`` to six-decimal degrees, or null unless it is ``ok``.

    The raw strings are preserved in ``sent_lat`` and ``sent_lon``. Also supports streaming DataFrames.
    """
    raw_lat = col("sent_lat")
    raw_lon = col("sent_lon")
    parsed_coords = struct(
        parse_degrees(raw_lat, 90).alias("lat"),
        parse_degrees(raw_lon, 180).alias("lon"),
        (is_decimal_text(raw_lat) & is_decimal_text(raw_lon)).alias("readable"),
    )
    status = """CASE WHEN address_1 IS NULL OR postal_code IS NULL THEN 'no_address'
                     WHEN coalesce(trim(sent_lat), '') = '' OR coalesce(trim(sent_lon), '') = '' THEN 'missing'
                     WHEN NOT readable THEN 'unreadable'
                     WHEN lat IS NULL OR lon IS NULL THEN 'out_of_range' ELSE 'ok' END"""
    return (
        geocodes.withColumnsRenamed({"lat": "sent_lat", "lon": "sent_lon"})
        .select("*", inline(array(parsed_coords)))
        .withColumn("status", expr(status))
        .withColumns(
            {name: expr(f"if(status = 'ok', {name}, NULL)") for name in ("lat", "lon")}
        )
        .drop("readable")
    )


def _newest(parsed_geocodes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return first_per_key(
        parsed_geocodes.filter("status = 'ok'"),
        key_cols,
        [desc("geocoded_at"), desc("geocode_id")],
    )


def _normalise_geocodes(geocodes: DataFrame) -> DataFrame:
    return parse_geocodes(geocodes).withColumns(
        {"addr1": clean_text("address_1"), "zip5": zip5("postal_code")}
    )


def join_latest_geocodes(
    df: DataFrame, geocodes: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add ``latitude``, ``longitude`` and ``geocode_id`` from the latest valid geocode with an exact address match."""
    latest_geocodes = _newest(parse_geocodes(geocodes), GEOCODE_JOIN_KEYS)
    geocode_lookup = latest_geocodes.selectExpr(
        *GEOCODE_JOIN_KEYS, "lat AS latitude", "lon AS longitude", "geocode_id"
    )
    joined = skew_join(
        df, geocode_lookup, GEOCODE_JOIN_KEYS, "left", sample_from=sample_from
    )
    return joined.select(*df.columns, "latitude", "longitude", "geocode_id")


def geocode_practices(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return each distinct staged practice location with its latest valid geocode, if any."""
    practices = addresses.filter("address_purpose = 'LOCATION'").select(
        "number", *GEOCODE_JOIN_KEYS
    )
    return join_latest_geocodes(practices.distinct(), geocodes, practices)


def backfill_coordinates(
    silver: DataFrame, geocodes: DataFrame, areas: DataFrame
) -> DataFrame:
    """Backfill missing coordinates and set ``origin`` to ``kept``, ``geocode``, ``postal_area`` or ``none``.

    Rows that already have coordinates pass through without a join or shuffle.
    """
    geocode_lookup = _newest(
        _normalise_geocodes(geocodes), ["addr1", "zip5"]
    ).selectExpr("addr1", "zip5", "struct(lat, lon, 'geocode' AS origin) AS answer")
    centre_expr = f"struct(CAST(lat AS {COORDINATE_TYPE}) AS lat, CAST(lon AS {COORDINATE_TYPE}) AS lon, 'postal_area' AS origin)"
    centres = areas.filter(has_position()).selectExpr(
        "zip5", f"{centre_expr} AS centre"
    )

    missing_coords = silver.filter("lat IS NULL OR lon IS NULL").drop("lat", "lon")
    with_geocodes = skew_join(missing_coords, geocode_lookup, ["addr1", "zip5"], "left")
    backfilled = (
        skew_join(with_geocodes, centres, "zip5", "left", sample_from=missing_coords)
        .withColumn("found", coalesce("answer", "centre"))
        .selectExpr(
            *missing_coords.columns,
            "found.lat",
            "found.lon",
            "coalesce(found.origin, 'none') AS origin",
        )
    )
    return (
        silver.dropna(subset=["lat", "lon"])
        .withColumn("origin", lit("kept"))
        .unionByName(backfilled)
    )


def find_addresses_to_geocode(silver: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return addresses that have directory rows with missing coordinates and no valid geocode yet.

    Includes the number of ``providers`` a geocode would make searchable, the failure count and the last attempt time.
    """
    pending_by_address = silver.filter("lat IS NULL OR lon IS NULL").groupBy(
        "addr1", "zip5"
    )
    attempts_by_address = _normalise_geocodes(geocodes).groupBy("addr1", "zip5")
    attempt_stats = attempts_by_address.agg(
        expr("bool_or(status = 'ok') AS answered"),
        expr("count(*) AS failed_attempts"),
        expr("max(geocoded_at) AS last_attempt_at"),
    )
    addresses = pending_by_address.agg(expr("count(DISTINCT npi) AS providers")).join(
        attempt_stats, ["addr1", "zip5"], "left"
    )
    return (
        addresses.filter("answered IS NOT TRUE")
        .drop("answered")
        .fillna({"failed_attempts": 0})
    )
