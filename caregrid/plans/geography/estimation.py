"""Estimate an address's coordinates from geocoded addresses on the same street.

House numbers run along a street, so a linear regression of position on house number is fitted per street.
Fitting takes only a few aggregates per street, and positions are unit vectors, so no location needs special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract, struct, when

from caregrid.functions.address import house_number
from caregrid.functions.geo import has_position, haversine_miles, unit_vector
from caregrid.operators.joins import skew_join
from caregrid.plans.geography.postal import get_area_centres
from caregrid.sources.scratch import store

# Coordinates further than this from their postal area's centre are treated as errors and excluded from training.
MAX_PLAUSIBLE_MILES = 25
# Shrinks the slope of a street whose known house numbers lie within about ten of each other.
RIDGE_PENALTY = 100


def estimate_coordinates(
    silver: DataFrame, areas: DataFrame, is_held_out: Column
) -> DataFrame:
    """Estimate ``lat`` and ``lon`` for each ``address_key``, excluding ``is_held_out`` addresses from training.

    Addresses on a street with no training data fall back to the centre of their postal area.
    """
    addresses = store(
        _prepare_addresses(silver, areas).withColumn("held_out", is_held_out)
    )
    is_plausible = coalesce(haversine_miles() <= MAX_PLAUSIBLE_MILES, lit(True))
    training_data = (
        addresses.filter("is_known AND NOT held_out")
        .filter(is_plausible)
        .withColumns(unit_vector())
    )
    street_models = training_data.groupBy("zip5", "street").agg(
        expr("avg(house) AS mean_house"),
        *(expr(f"avg({axis}) AS mean_{axis}") for axis in "xyz"),
        *(
            expr(
                f"regr_sxy({axis}, house) / (regr_sxx({axis}, house) + {RIDGE_PENALTY}) AS slope_{axis}"
            )
            for axis in "xyz"
        ),
    )
    prediction_exprs = {
        axis: expr(f"mean_{axis} + coalesce(slope_{axis} * (house - mean_house), 0)")
        for axis in "xyz"
    }
    estimates = skew_join(
        addresses, street_models, ["zip5", "street"], "left"
    ).withColumns(prediction_exprs)
    return estimates.selectExpr(
        "address_key",
        "is_known",
        "held_out",
        "coalesce(degrees(atan2(z, hypot(x, y))), centre_lat) AS lat",
        "coalesce(degrees(atan2(y, x)), centre_lon) AS lon",
    )


def _prepare_addresses(silver: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per address with its street, house number, area centre and lowest geocoded NPI's coordinates."""
    unique_addresses = silver.groupBy("address_key").agg(
        expr("min(zip5) AS zip5"),
        expr("min(addr1) AS addr1"),
        F.min(when(has_position(), struct("npi", "lat", "lon"))).alias("known"),
    )
    # Key the street on its first ordinal or word of 3+ letters; suffixes such as ST and STREET are too inconsistent.
    street = regexp_extract("addr1", r"\p{L}{3,}|[0-9]+\p{L}{2}", 0)
    parsed = unique_addresses.withColumns(
        {
            "street": street,
            "house": house_number("addr1").try_cast("int").cast("double"),
        }
    )
    parsed = parsed.selectExpr(
        "address_key",
        "zip5",
        "street",
        "house",
        "known IS NOT NULL AS is_known",
        "known.lat",
        "known.lon",
    )
    return skew_join(
        parsed, get_area_centres(areas), "zip5", "left", sample_from=silver
    )
