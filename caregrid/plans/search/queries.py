"""Entry points for the listing and search jobs. Each reads a folder of tables; writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from caregrid.plans.feeds.harmonise import harmonise_entries
from caregrid.plans.search import answers, listing, log, screen
from caregrid.plans.staging.queries import STAGED
from caregrid.sources.scratch import scratch_path
from caregrid.sources.tables import read_table, read_tables

_SAVED_SEARCHES = ("search_requests", "silver_provider")


def provider_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct provider names and practice addresses in the served states."""
    return listing.build_base_listing(*read_tables(spark, folder, *STAGED))


def provider_listing_caseless(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base listing, ignoring case and trailing spaces."""
    return listing.build_case_insensitive_listing(*read_tables(spark, folder, *STAGED))


def listing_merged_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing entries that map to more than one NPI."""
    return listing.find_merged_namesakes(*read_tables(spark, folder, *STAGED))


def directory_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all feed entries alphabetically by city and name, and assign page numbers."""
    return listing.paginate_alphabetically(
        harmonise_entries(read_table(spark, folder, "provider_feed"), "entry_id")
    )


def provider_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested page of providers, nearest first, and the match count for each saved search."""
    job = answers.BulkSearch(spark, scratch_path(spark, "search"))
    return job.answer(*read_tables(spark, folder, *_SAVED_SEARCHES))


def search_response_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each saved search's response in the endpoint's JSON format."""
    job = answers.BulkSearch(spark, scratch_path(spark, "search"))
    return job.export(*read_tables(spark, folder, *_SAVED_SEARCHES))


def nearest_page(
    spark: SparkSession, folder: str, lat: float = 42.36, lon: float = -71.07
) -> DataFrame:
    """Return the first page of providers within the default radius of a point."""
    return answers.search_by_radius(
        read_table(spark, folder, "silver_provider"), lat, lon
    )


def single_search(
    spark: SparkSession,
    folder: str,
    text: str = "ave",
    lat: float | None = 42.36,
    lon: float | None = -71.07,
) -> DataFrame:
    """Return the first page of results for a single text search with optional coordinates."""
    return answers.run_single_search(
        read_table(spark, folder, "silver_provider"), text, lat, lon
    )


def text_search_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Count the directory rows that match each saved search's term."""
    return answers.count_text_matches(*read_tables(spark, folder, *_SAVED_SEARCHES))


def radius_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return all provider locations within each saved search's radius."""
    return answers.find_locations_within_radius(
        *read_tables(spark, folder, *_SAVED_SEARCHES)
    )


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower, median and upper quantiles of provider distance for each saved search."""
    return answers.estimate_distance_quantiles(
        *read_tables(spark, folder, *_SAVED_SEARCHES)
    )


def client_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 feed entries shown on the search page for each saved search."""
    requests, feed = read_tables(spark, folder, "search_requests", "provider_feed")
    return screen.build_first_screen(requests, harmonise_entries(feed, "entry_id"))


def validate_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the endpoint's defaults and validation rules to every logged search."""
    return log.validate_searches(read_table(spark, folder, "search_log"))


def approx_top_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent search terms."""
    return log.find_frequent_terms(read_table(spark, folder, "search_log"))


def zero_result_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged terms that have no match in the served directory, with their search counts."""
    return log.find_unmatched_terms(
        *read_tables(spark, folder, "search_log", "silver_provider")
    )


def fuzzy_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest provider last names for search terms that look misspelled."""
    return log.suggest_names(
        *read_tables(spark, folder, "search_log", "silver_provider")
    )


def nearest_providers_for_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest provider locations for each logged search."""
    return log.find_nearest_locations(
        *read_tables(spark, folder, "search_log", "silver_provider")
    )
