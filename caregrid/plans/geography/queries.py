"""Coordinate and access-to-care jobs that run on a folder of tables. All writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caregrid.plans.geography import access, clusters, estimation, geocodes, postal
from caregrid.plans.staging.audit import get_specialists
from caregrid.schemas import SILVER
from caregrid.sources.scratch import scratch_path
from caregrid.sources.tables import read_table, read_tables
from caregrid.sources.versioned import VersionedTable


def _load_areas_and_neurologists(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    areas, silver, taxonomy = read_tables(
        spark, folder, "postal_areas", "silver_provider", "stg_taxonomy"
    )
    return areas, access.get_specialist_locations(silver, get_specialists(taxonomy))


def validate_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each geocoder result's validation status and, if valid, its parsed coordinates."""
    return geocodes.parse_geocodes(read_table(spark, folder, "geocodes")).select(
        "geocode_id", "status", "lat", "lon"
    )


def attach_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged practice locations with their latest valid coordinates."""
    return geocodes.geocode_practices(
        *read_tables(spark, folder, "stg_address", "geocodes")
    )


def silver_coordinate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write the directory with missing coordinates backfilled, and return each row's coordinates and their source."""
    table = VersionedTable(spark, scratch_path(spark, "located-directory"), SILVER)
    table.publish(
        geocodes.backfill_coordinates(
            *read_tables(spark, folder, "silver_provider", "geocodes", "postal_areas")
        )
    )
    return table.read(also=["origin"]).select(
        "npi", "address_key", "lat", "lon", "origin"
    )


def geocode_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return addresses with missing coordinates and no valid geocode, with the number of providers affected."""
    return geocodes.find_addresses_to_geocode(
        *read_tables(spark, folder, "silver_provider", "geocodes")
    )


def coordinate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return directory rows whose coordinates are far from their postal area."""
    return postal.find_coordinate_outliers(
        *read_tables(spark, folder, "silver_provider", "postal_areas")
    )


def postal_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid postal code, state and city combinations in the staged addresses."""
    return postal.find_postal_mismatches(
        *read_tables(spark, folder, "stg_address", "postal_areas")
    )


def nearest_neurologist_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return each postal area's nearest neurologist and the neurologist counts within 10 and 50 miles."""
    return access.find_nearest_care(*_load_areas_and_neurologists(spark, folder))


def area_access_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each postal area's neurologists per 100,000 residents, adjusted for demand from nearby areas."""
    return access.access_index(*_load_areas_and_neurologists(spark, folder))


def unmet_search_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count searches with no neurologist within the requested radius, by postal area."""
    return access.compute_unmet_demand(
        read_table(spark, folder, "search_log"),
        *_load_areas_and_neurologists(spark, folder)
    )


def clinic_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select up to ten clinic sites that bring the most residents within range of a neurologist."""
    return access.select_clinic_sites(*_load_areas_and_neurologists(spark, folder))


def medical_campuses(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster provider locations by walking distance."""
    return clusters.cluster_campuses(read_table(spark, folder, "silver_provider"))


def service_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster provider locations into twenty compact regions."""
    return clusters.cluster_regions(read_table(spark, folder, "silver_provider"))


def learned_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every address's coordinates from its text, holding out 3/16 of the addresses from training."""
    is_held_out = expr("left(sha2(address_key, 256), 1) IN ('0', '1', '2')")
    return estimation.estimate_coordinates(
        *read_tables(spark, folder, "silver_provider", "postal_areas"), is_held_out
    )
