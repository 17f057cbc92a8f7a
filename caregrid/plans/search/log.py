"""Search log analysis. The log may contain duplicate events, so searches are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from caregrid.defaults import SERVED_STATES
from caregrid.functions.geo import has_position, is_within_radius
from caregrid.functions.text import search_term
from caregrid.operators.edits import join_within_two_edits
from caregrid.operators.nearest import PointIndex
from caregrid.operators.partitioning import repartition_if_small
from caregrid.operators.ranking import top_per_key
from caregrid.operators.text_match import substring_join
from caregrid.plans.search.requests import (
    CENTRE_COLUMNS,
    to_directory_entries,
    validate_requests,
)
from caregrid.sources.scratch import store, store_with_metric

# Shorter terms are usually partially typed, and would match almost anything within an edit distance of 2.
MIN_FUZZY_TERM_LENGTH = 5


def deduplicate_searches(search_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per search with the given columns. Rows sharing a ``search_id`` are exact duplicates."""
    return search_log.select("search_id", *columns).distinct()


def validate_searches(search_log: DataFrame) -> DataFrame:
    """Validate each search as the endpoint does, returning its term, pagination, ``status`` and location ``mode``."""
    mode = (
        when(expr("lat IS NULL OR lon IS NULL"), "no_position")
        .when(~has_position(), "bad_position")
        .otherwise(expr("if(radius IS NULL, 'unlimited', 'radius')"))
    )
    validated = validate_requests(search_log).withColumn("mode", mode)
    return deduplicate_searches(
        validated, "term", "page_limit", "page_offset", "status", "mode"
    )


def find_frequent_terms(search_log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the terms that account for at least ``min_share`` of the searches with a non-empty term.

    Deduplication already requires the only large shuffle, so the counts are computed exactly.
    """
    terms = deduplicate_searches(
        search_log.withColumn("term", search_term("q")).filter("term != ''"), "term"
    )
    term_counts, total = store_with_metric(
        terms.groupBy("term").count(), "coalesce(sum(count), 0)"
    )
    frequent_terms = term_counts.filter(f"count >= {total} * {min_share}BD")
    return frequent_terms.selectExpr(
        "term", "count AS searches_estimate", f"{total}L AS total_searches"
    )


def find_unmatched_terms(
    search_log: DataFrame, silver: DataFrame, states: Sequence[str] = SERVED_STATES
) -> DataFrame:
    """Find terms with no match in ``states``, with their search count, visitor count and latest request time."""
    searches = deduplicate_searches(
        search_log.withColumn("term", search_term("q")).filter("term != ''"),
        "term",
        "visitor_id",
        "requested_at",
    )
    agg_exprs = (
        "count(*) AS searches",
        "count(DISTINCT visitor_id) AS visitors",
        "max(requested_at) AS last_requested_at",
    )
    term_stats = store(searches.groupBy("term").agg(*map(expr, agg_exprs)))
    entry_texts = to_directory_entries(
        repartition_if_small(silver.filter(col("state").isin(*states)))
    ).select("search_text")
    return term_stats.join(
        substring_join(entry_texts, term_stats.select("term")).distinct(),
        "term",
        "left_anti",
    )


def suggest_names(
    search_log: DataFrame, silver: DataFrame, max_suggestions: int = 3
) -> DataFrame:
    """Suggest the most likely provider last names within an edit distance of 2 for terms with no exact match."""
    names = silver.filter("last_name IS NOT NULL").groupBy(
        search_term("last_name").alias("word")
    )
    names = store(names.agg(expr("count(DISTINCT npi) AS providers")))
    terms = (
        search_log.select(search_term("q").alias("term"))
        .filter(f"length(term) >= {MIN_FUZZY_TERM_LENGTH}")
        .distinct()
    )
    unmatched_terms = store(
        terms.join(names.selectExpr("word AS term"), "term", "left_anti")
    )
    ranked = top_per_key(
        join_within_two_edits(unmatched_terms, names),
        ["term"],
        ["edits", desc("providers"), "word"],
        max_suggestions,
    )
    return ranked.selectExpr("term", "rank", "word AS last_name", "edits", "providers")


def find_nearest_locations(
    search_log: DataFrame, silver: DataFrame, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest directory rows within the radius of each search that has valid coordinates."""
    searches = deduplicate_searches(
        search_log.filter(has_position()), "lat", "lon", "radius"
    ).withColumnsRenamed(CENTRE_COLUMNS)
    neighbours = PointIndex.build(silver, ["npi", "address_key"], k).nearest(searches)
    neighbours_in_radius = neighbours.filter("rank IS NOT NULL").filter(
        is_within_radius()
    )
    return neighbours_in_radius.select(
        "search_id", "rank", "npi", "address_key", "distance_miles"
    )
