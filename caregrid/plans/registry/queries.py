"""Entry points that run the registry jobs on a folder of tables. Any writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from caregrid.plans.registry import fields, pages, records
from caregrid.sources.scratch import scratch_path
from caregrid.sources.tables import read_table, read_tables
from caregrid.sources.versioned import VersionedTable


def unwrap_registry_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return every record from the parseable pages, with its page ID and position."""
    return pages.summarise_page_records(read_table(spark, folder, "registry_pages"))


def page_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each registry lookup's stop reason and, if it was interrupted, its resume offset."""
    return pages.audit_page_fetches(read_table(spark, folder, "registry_pages"))


def registry_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON types and frequency of every field path in the raw records."""
    return fields.profile_fields(read_table(spark, folder, "registry_pages"))


def filter_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bulk records that match the extractor's city and state lookups."""
    return records.filter_records_by_place(
        *read_tables(spark, folder, "registry_records", "registry_pages")
    )


def latest_registry_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each provider, even if records arrived out of order."""
    return records.get_latest_records(read_table(spark, folder, "registry_records"))


def location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods during which each provider practised at each address."""
    return records.build_practice_periods(read_table(spark, folder, "registry_records"))


def state_provider_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count the providers each state gained and lost with each delivery."""
    return records.compute_state_turnover(read_table(spark, folder, "registry_records"))


def approx_providers_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Write a HyperLogLog sketch per state and delivery, then estimate distinct providers from the sketches."""
    sketch_table = VersionedTable(spark, scratch_path(spark, "provider-sketches"))
    sketch_table.publish(
        records.provider_sketches(read_table(spark, folder, "registry_records"))
    )
    return records.estimate_provider_counts(sketch_table.read())
