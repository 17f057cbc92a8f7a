"""Queries over bulk deliveries of nested provider records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    exists,
    expr,
    hll_sketch_agg,
    lead,
    lower,
    row_number,
    struct,
    xxhash64,
)

from caregrid.functions.address import standardize_address
from caregrid.functions.specialty import has_primary_specialty
from caregrid.functions.text import upper_trimmed
from caregrid.operators.joins import skew_join
from caregrid.sources.scratch import store

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14

PRACTICE_ADDRESSES = (
    "filter(addresses, address -> upper(trim(address.address_purpose)) = 'LOCATION')"
)


def filter_records_by_place(
    records: DataFrame,
    places: DataFrame,
    specialty: str = "neurology",
    entity_type: str = "NPI-1",
) -> DataFrame:
    """Match bulk records to lookups (``state`` and ``city``, where a null city means statewide), with no result cap.

    A record must match on entity type, a substring of a specialty description and any one of its addresses.
    """
    lookup_places = places.select(
        struct(*(upper_trimmed(name).alias(name) for name in ("state", "city"))).alias(
            "place"
        )
    )
    has_specialty = exists(
        "taxonomies",
        lambda taxonomy: lower(taxonomy["desc"]).contains(specialty.lower()),
    )
    # Each address yields a city-level and a state-level join key. Null struct fields compare as equal.
    place_keys_expr = """array_union(
        transform(addresses, a -> struct(upper(trim(a.state)) AS state, upper(trim(a.city)) AS city)),
        transform(addresses, a -> struct(upper(trim(a.state)) AS state, string(NULL) AS city)))"""
    candidates = (
        records.filter(
            (upper_trimmed("enumeration_type") == entity_type) & has_specialty
        )
        .withColumn("is_primary_neurologist", has_primary_specialty())
        .selectExpr(
            "record_id",
            "number",
            "is_primary_neurologist",
            f"explode({place_keys_expr}) AS place",
        )
    )
    matches = skew_join(
        candidates, store(lookup_places.distinct()), "place", "left_semi"
    )
    return matches.select("place.*", "record_id", "number", "is_primary_neurologist")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each provider's latest record by ``last_updated``, flagged ``overtaken`` if another arrived after it."""
    by_provider = records.filter("number IS NOT NULL").groupBy("number")
    latest_versions = by_provider.agg(
        expr(
            "max(struct(last_updated, delivered_at, record_id, basic.first_name, basic.last_name)) AS newest"
        ),
        expr("max(struct(delivered_at, record_id)) AS last"),
        expr("count(*) AS record_count"),
    )
    return latest_versions.selectExpr(
        "number",
        *(
            f"newest.{name}"
            for name in (
                "record_id",
                "delivered_at",
                "last_updated",
                "first_name",
                "last_name",
            )
        ),
        "record_count",
        "last.record_id != newest.record_id AS overtaken",
    )


def build_practice_periods(
    records: DataFrame, address_field: str = "address_key"
) -> DataFrame:
    """Build contiguous practice periods per provider and ``address_field``, a field of the standardised address.

    Only deliveries that contain the provider are considered. Rows are deduplicated per delivery first, so no
    window partition is larger than the number of deliveries.
    """
    valid_records = records.filter("number IS NOT NULL")
    delivery_window = Window.partitionBy("number").orderBy("delivered_at")
    provider_deliveries = (
        valid_records.select("number", "delivered_at")
        .distinct()
        .withColumns(
            {
                "sighting": row_number().over(delivery_window),
                "next_seen": lead("delivered_at").over(delivery_window),
            }
        )
    )
    locations = (
        valid_records.selectExpr(
            "number", "delivered_at", f"inline({PRACTICE_ADDRESSES})"
        )
        .filter("address_1 IS NOT NULL")
        .select(
            "number",
            "delivered_at",
            standardize_address()[address_field].alias(address_field),
        )
    )
    locations = skew_join(
        locations,
        provider_deliveries,
        ["number", "delivered_at"],
        sample_from=valid_records,
    ).distinct()
    # Gaps and islands: the provider's row number minus the location's is constant within a contiguous period.
    island_id = expr(
        f"sighting - row_number() OVER (PARTITION BY number, {address_field} ORDER BY sighting)"
    )
    periods = locations.withColumn("run", island_id).groupBy(
        "number", address_field, "run"
    )
    return periods.agg(
        expr("min(delivered_at) AS valid_from"),
        expr("max_by(next_seen, sighting) AS valid_to"),
        expr("int(count(*)) AS sightings"),
    ).drop("run")


def compute_state_turnover(records: DataFrame) -> DataFrame:
    """Count the providers who ``started`` and ``stopped`` practising, for each state and delivery with a change.

    ``practising`` is the running total after the delivery. Absence from a delivery does not count as stopping.
    """
    periods = build_practice_periods(records, "state").filter("state IS NOT NULL")
    changes = periods.selectExpr(
        "state", "stack(2, valid_from, true, valid_to, false) AS (delivered_at, starts)"
    )
    grouped_changes = changes.dropna().groupBy("state", "delivered_at")
    counts = grouped_changes.agg(
        expr("count_if(starts) AS started"), expr("count_if(NOT starts) AS stopped")
    )
    running_total = (
        "sum(started - stopped) OVER (PARTITION BY state ORDER BY delivered_at)"
    )
    return counts.withColumn("practising", expr(running_total))


def provider_sketches(records: DataFrame) -> DataFrame:
    """Count ``records`` and build a mergeable HLL ``sketch`` of provider numbers per practice state and delivery."""
    states_expr = f"array_distinct(transform({PRACTICE_ADDRESSES}, address -> upper(trim(address.state))))"
    provider_states = records.selectExpr(
        "number", "delivered_at", f"explode({states_expr}) AS state"
    )
    # Hash the provider numbers first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("number"), SKETCH_PRECISION).alias("sketch")
    return (
        provider_states.dropna()
        .groupBy("state", "delivered_at")
        .agg(expr("count(*) AS records"), sketch)
    )


def estimate_provider_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct providers per state and delivery from the sketches. A null delivery marks the state total."""
    grouped_sketches = sketches.groupingSets(
        [["state", "delivered_at"], ["state"]], "state", "delivered_at"
    )
    return grouped_sketches.agg(
        expr("sum(records) AS records"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS providers_estimate"),
    )
