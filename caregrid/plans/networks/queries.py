"""Practice site and network reports that run on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from caregrid.plans.networks import colleagues, sites
from caregrid.plans.staging.audit import get_specialists
from caregrid.sources.tables import read_table, read_tables


def top_practice_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten addresses in each state by neurologist count."""
    silver, taxonomy = read_tables(spark, folder, "silver_provider", "stg_taxonomy")
    return sites.get_largest_sites(silver, get_specialists(taxonomy))


def address_key_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider's near-duplicate address key pairs, which probably refer to the same location."""
    return sites.find_similar_address_keys(read_table(spark, folder, "silver_provider"))


def practice_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the networks of providers connected through shared addresses."""
    return colleagues.find_provider_networks(
        read_table(spark, folder, "silver_provider")
    )


def colleague_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider's nearest neurologist and shortest path length in the shared-address graph."""
    silver, taxonomy = read_tables(spark, folder, "silver_provider", "stg_taxonomy")
    return colleagues.find_referral_paths(silver, get_specialists(taxonomy))
