"""Staging jobs that read from a folder of input tables. All writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from caregrid.plans.staging import audit, flatten, purpose
from caregrid.schemas import STAGED_ADDRESS, STAGED_TAXONOMY
from caregrid.sources.scratch import scratch_path, store
from caregrid.sources.tables import read_table, read_tables
from caregrid.sources.versioned import VersionedTable

STAGED = ("stg_taxonomy", "stg_address")


def stage_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Stage specialties from the registry records, with one row per provider, code and primary flag."""
    table = VersionedTable(spark, scratch_path(spark, "taxonomy"), STAGED_TAXONOMY)
    table.publish(
        flatten.staged_taxonomies(
            read_table(spark, folder, "registry_records")
        ).checked()
    )
    return table.read()


def stage_address(spark: SparkSession, folder: str) -> DataFrame:
    """Stage normalised, deduplicated addresses from the registry records."""
    table = VersionedTable(spark, scratch_path(spark, "address"), STAGED_ADDRESS)
    table.publish(
        flatten.staged_addresses(
            read_table(spark, folder, "registry_records")
        ).checked()
    )
    return table.read()


def flatten_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records that would be dropped before bronze, with the reason."""
    return flatten.find_dropped_records(read_table(spark, folder, "registry_records"))


def staging_dedupe_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the keys where address deduplication discards a conflicting second address line, city or state."""
    return flatten.find_address_conflicts(read_table(spark, folder, "registry_records"))


def staging_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the staging tables are consistent and every provider has an address in the home state."""
    return audit.build_consistency_report(*read_tables(spark, folder, *STAGED))


def provider_lookup(
    spark: SparkSession, folder: str, number: str = "8000000001"
) -> DataFrame:
    """Return the joined taxonomy and address staging rows for one provider."""
    return audit.get_provider_rows(*read_tables(spark, folder, *STAGED), number)


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return address and provider counts for each state in the staged addresses."""
    return audit.summarise_states(read_table(spark, folder, "stg_address"))


def providers_without_state(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged providers with no address in the home state."""
    return audit.find_out_of_state_providers(*read_tables(spark, folder, *STAGED))


def primary_taxonomy_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find providers with no primary specialty or with more than one."""
    return audit.find_primary_specialty_anomalies(
        read_table(spark, folder, "stg_taxonomy")
    )


def provider_number_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count provider numbers in the raw, staging and silver tables by status: valid, malformed or wrong check digit."""
    tables = {
        name: read_table(spark, folder, name)
        for name in ("registry_records", *STAGED, "silver_provider")
    }
    return audit.audit_provider_numbers(
        {name: df.withColumnRenamed("npi", "number") for name, df in tables.items()}
    )


def provider_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one profile per provider, summarising its specialties and practice locations."""
    return audit.build_provider_profiles(*read_tables(spark, folder, *STAGED))


def specialty_counts_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Count practising providers per primary specialty by city, by state and overall."""
    return audit.count_providers_by_specialty(*read_tables(spark, folder, *STAGED))


def learned_address_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each staged address is to be a practice, holding out provider numbers ending in 0 or 5."""
    return purpose.score_addresses(
        read_table(spark, folder, "stg_address"), expr("right(number, 1) IN ('0', '5')")
    )
