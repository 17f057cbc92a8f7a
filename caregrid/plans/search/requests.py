"""Validate search requests and prepare requests and directory entries for matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from caregrid.defaults import MAX_PAGE_SIZE
from caregrid.functions.text import full_name, search_term, search_text

CENTRE_COLUMNS = {"lat": "centre_lat", "lon": "centre_lon"}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply pagination defaults and add the normalised ``term`` and a ``status`` (``ok`` or an error code)."""
    status = f"""CASE WHEN page_limit NOT BETWEEN 1 AND {MAX_PAGE_SIZE} THEN 'bad_limit'
                      WHEN page_offset < 0 THEN 'bad_offset' ELSE 'ok' END"""
    return requests.withColumns(
        {
            "term": search_term("q"),
            "page_limit": expr(f"coalesce(page_limit, {MAX_PAGE_SIZE})"),
            "page_offset": expr("coalesce(page_offset, 0)"),
            "status": expr(status),
        }
    )


def prepare_searches(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``request_id``, ``term``, the centre coordinates and ``radius`` for matching, plus ``extra_columns``."""
    searches = requests.withColumn("term", search_term("q")).withColumnsRenamed(
        CENTRE_COLUMNS
    )
    return searches.select(
        "request_id", "term", "centre_lat", "centre_lon", "radius", *extra_columns
    )


def build_search_text() -> Column:
    """Build the searchable text column for a harmonised entry."""
    return search_text("name", "org", "addr1", "city", "state", "zip")


def to_directory_entries(silver: DataFrame) -> DataFrame:
    """Convert silver rows to searchable entries. The directory has no organisation data, so that field is empty."""
    entries = silver.withColumn("name", full_name()).selectExpr(
        "npi",
        "address_key",
        "name",
        "'' AS org",
        "addr1",
        "city",
        "state",
        "zip5 AS zip",
        "double(lat)",
        "double(lon)",
    )
    return entries.withColumn("search_text", build_search_text()).drop("org")
