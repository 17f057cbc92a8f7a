"""Access-to-care metrics by postal area. ``locations`` holds the directory rows of the specialists being analysed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from caregrid.defaults import SEARCH_RADIUS_MILES
from caregrid.functions.geo import has_position, haversine_miles, z_order
from caregrid.operators.joins import skew_join
from caregrid.operators.nearest import PointIndex
from caregrid.operators.partitioning import repartition_if_small
from caregrid.operators.radius import join_within_radius
from caregrid.operators.ranking import number_rows
from caregrid.operators.tasks import run_concurrently
from caregrid.plans.geography.postal import get_area_centres
from caregrid.plans.search.log import deduplicate_searches
from caregrid.plans.search.requests import CENTRE_COLUMNS
from caregrid.sources.report import create_report_df
from caregrid.sources.scratch import store, store_with_metric


def get_specialist_locations(silver: DataFrame, specialists: DataFrame) -> DataFrame:
    """Return the directory rows with valid coordinates for ``specialists`` (unique on ``npi``)."""
    locations = silver.filter(has_position()).selectExpr(
        "npi", "address_key", "double(lat)", "double(lon)"
    )
    return skew_join(locations, specialists, "npi", "left_semi")


def find_nearest_care(
    areas: DataFrame, locations: DataFrame, radii: tuple[int, ...] = (10, 50)
) -> DataFrame:
    """Return each area's nearest location at any distance and its distinct provider count within each of ``radii``."""
    centres, locations = get_area_centres(areas), store(locations)
    nearest, provider_counts = run_concurrently(
        areas.sparkSession,
        lambda: PointIndex.build(locations, ["npi", "address_key"]).nearest(centres),
        lambda: _count_providers_within_radii(centres, locations, radii),
    )
    count_exprs = [f"coalesce(within_{miles}, 0) AS within_{miles}" for miles in radii]
    return nearest.join(provider_counts, "zip5", "left").selectExpr(
        "zip5", "npi", "address_key", "distance_miles", *count_exprs
    )


def _count_providers_within_radii(
    centres: DataFrame, locations: DataFrame, radii: tuple[int, ...]
) -> DataFrame:
    """Compute exact distinct provider counts, using bitmaps to avoid shuffling provider-area pairs.

    Z-ordering gives nearby areas nearby bits, so the hundreds of areas in range of a provider fit in a
    few 64-bit words. An area in range of several of the provider's locations sets the same bit and counts once.
    """
    indexed_centres = number_rows(
        centres, [z_order("centre_lat", "centre_lon"), "zip5"]
    ).rows
    bitmask = "shiftleft(1L, int(position % 64))"
    bitmaps = (
        join_within_radius(repartition_if_small(locations), indexed_centres, max(radii))
        .groupBy("npi", expr("position DIV 64 AS word"))
        .agg(
            *(
                expr(
                    f"bit_or(if(distance_miles <= {miles}, {bitmask}, 0)) AS bits_{miles}"
                )
                for miles in radii
            )
        )
    )
    counts = (
        bitmaps.groupBy("word", *(f"bits_{miles}" for miles in radii))
        .count()
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .groupBy(expr("word * 64 + bit AS position"))
        .agg(
            *(
                expr(f"sum(count * bit_get(bits_{miles}, bit)) AS within_{miles}")
                for miles in radii
            )
        )
    )
    return counts.join(indexed_centres.select("position", "zip5"), "position").drop(
        "position"
    )


def access_index(
    areas: DataFrame, locations: DataFrame, radius_miles: float = SEARCH_RADIUS_MILES
) -> DataFrame:
    """Compute providers per 100,000 residents with the two-step floating catchment area method (Luo and Wang, 2003).

    Each provider's supply is split evenly across its locations, and each location's across its catchment population.
    Supply is pre-aggregated by coordinate, and location-area pairs are aggregated map-side.
    """
    centres = get_area_centres(areas)
    locations = store(locations.select("npi", "lat", "lon"))
    shares = locations.groupBy("npi").agg(expr("1D / count(*) AS share"))
    supply_by_point = (
        skew_join(locations, shares, "npi")
        .groupBy("lat", "lon")
        .agg(expr("sum(share) AS supply"))
    )
    ratios = (
        join_within_radius(repartition_if_small(supply_by_point), centres, radius_miles)
        .groupBy("lat", "lon", "supply")
        .agg(expr("coalesce(try_divide(supply, sum(population)), 0) AS ratio"))
    )
    agg_exprs = (
        expr("sum(supply) AS supply_in_reach"),
        expr("100000 * sum(ratio) AS access_index"),
    )
    access_by_area = (
        join_within_radius(repartition_if_small(ratios), centres, radius_miles)
        .groupBy("zip5")
        .agg(*agg_exprs)
    )
    return centres.select("zip5").join(access_by_area, "zip5", "left").fillna(0.0)


def compute_unmet_demand(
    search_log: DataFrame,
    areas: DataFrame,
    locations: DataFrame,
    max_distance_miles: float = SEARCH_RADIUS_MILES,
) -> DataFrame:
    """Count each area's total searches and those with no provider location within the requested radius.

    Each search is assigned to the nearest area within ``max_distance_miles``, or to a null ``zip5`` if there is none.
    """
    valid_searches = search_log.filter(has_position()).filter(
        "radius > 0 AND radius < double('inf')"
    )
    searches = deduplicate_searches(
        valid_searches, "lat", "lon", "radius"
    ).withColumnsRenamed(CENTRE_COLUMNS)
    join_keys = list(CENTRE_COLUMNS.values())
    search_counts, area_index, provider_index = run_concurrently(
        search_log.sparkSession,
        lambda: store(searches.groupBy(*join_keys, "radius").count()),
        lambda: PointIndex.build(areas, ["zip5"]),
        lambda: PointIndex.build(locations, ["npi"]),
    )
    nearest_areas = area_index.neighbours(search_counts).filter(
        col("distance_miles") <= max_distance_miles
    )
    counts_with_area = skew_join(
        search_counts, nearest_areas.select(*join_keys, "zip5"), join_keys, "left"
    )
    return (
        skew_join(
            counts_with_area,
            provider_index.neighbours(search_counts),
            join_keys,
            "left",
            sample_from=search_counts,
        )
        .groupBy("zip5")
        .agg(
            expr("sum(count) AS searches"),
            expr("sum(if(distance_miles <= radius, 0, count)) AS unmet_searches"),
        )
        .withColumn("unmet_share", expr("unmet_searches / searches"))
    )


def select_clinic_sites(
    areas: DataFrame,
    locations: DataFrame,
    max_clinics: int = 10,
    radius_miles: float = 25,
) -> DataFrame:
    """Greedily select areas for new clinics, maximising the newly covered population within ``radius_miles``.

    Marginal gains are computed in Spark; only the best area of each iteration is collected to the driver.
    """
    centres = get_area_centres(areas)
    covered = (
        join_within_radius(
            repartition_if_small(locations.select("lat", "lon").distinct()),
            centres,
            radius_miles,
        )
        .select("zip5")
        .distinct()
    )
    uncovered = centres.join(covered, "zip5", "left_anti")
    uncovered, remaining_population = store_with_metric(
        uncovered.selectExpr("centre_lat AS lat", "centre_lon AS lon", "population"),
        "sum(population)",
    )
    coverage_pairs = store(
        join_within_radius(uncovered, centres.drop("population"), radius_miles)
    )

    selected_sites = []
    while remaining_population and len(selected_sites) < max_clinics:
        gains = coverage_pairs.groupBy("zip5", "centre_lat", "centre_lon").agg(
            expr("count(*) AS areas"), expr("sum(population) AS people")
        )
        best = gains.orderBy(desc("people"), "zip5").first()
        remaining_population -= best.people
        selected_sites.append(
            (
                len(selected_sites) + 1,
                best.zip5,
                best.areas,
                best.people,
                remaining_population,
            )
        )
        site_coords = {
            "site_lat": lit(best.centre_lat),
            "site_lon": lit(best.centre_lon),
        }
        coverage_pairs = coverage_pairs.withColumns(site_coords).filter(
            haversine_miles(*site_coords) > radius_miles
        )
    schema = "round_number int, zip5 string, areas_gained long, population_gained long, population_left long"
    return create_report_df(areas.sparkSession, selected_sites, schema)
