"""Search page ranking. Nearby entries rank first, but text matches outside the radius are not filtered out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, least, when

from caregrid.functions.geo import has_position, haversine_miles, is_within_radius
from caregrid.functions.text import alphabetical_sort_key
from caregrid.operators.joins import skew_join, union_by_name
from caregrid.operators.partitioning import is_small, repartition_if_small
from caregrid.operators.ranking import top_per_key
from caregrid.operators.text_match import substring_join
from caregrid.plans.search.matching import HAS_CENTRE, matches
from caregrid.plans.search.requests import prepare_searches, build_search_text
from caregrid.sources.scratch import store

MAX_ENTRIES_SHOWN = 100

# Fraction of a large feed sampled for a pilot search, used only to bound each search's radius.
PILOT_SHARE = 0.01
# Rough join fan-out estimate, used only to decide whether the pilot search is worth running.
_MATCHES_PER_ENTRY = 10


def build_first_screen(
    requests: DataFrame, entries: DataFrame, shown: int = MAX_ENTRIES_SHOWN
) -> DataFrame:
    """Return the top ``shown`` harmonised entries for each request, with the ``total`` number of text matches.

    For requests with coordinates, entries within the radius rank first by distance, using the source-provided
    distance when available, and the rest follow in input order. A radius of 0 or NaN is treated as unset.
    For requests without coordinates, entries are ordered by city and name.
    """
    searches = prepare_searches(
        requests.withColumn("lat", when(has_position(), col("lat")))
    )
    searches = searches.withColumn("radius", expr("nullif(nanvl(radius, 0), 0)"))
    entries = (
        repartition_if_small(entries)
        .withColumn("search_text", build_search_text())
        .withColumnRenamed("distance_miles", "stated")
    )
    entries = store(entries.drop("id", "org", "addr1", "state", "zip"))

    nearest_matches = _find_nearest_matches(
        entries.filter("stated IS NULL"), searches.filter(HAS_CENTRE), shown
    )
    distance = when(
        expr(HAS_CENTRE), coalesce("stated", when(has_position(), haversine_miles()))
    )
    candidates = (
        union_by_name(nearest_matches, _build_term_candidates(entries, searches, shown))
        .drop("rank", "distance_miles")
        .repartition("request_id")
        .distinct()
        .withColumn("distance_miles", distance)
        .withColumn("is_near", isnotnull("distance_miles") & is_within_radius())
    )
    order_by = [
        expr("if(is_near, distance_miles, alphabetical_rank)").asc_nulls_last(),
        "entry_id",
    ]
    top_entries = top_per_key(candidates, ["request_id"], order_by, shown).withColumn(
        "miles", F.round("distance_miles", 1)
    )
    text_matches = substring_join(
        entries.select("search_text"), searches.select("term").distinct()
    )
    match_counts = store(text_matches.groupBy("term").agg(expr("count(*) AS total")))
    return skew_join(top_entries, match_counts, "term", sample_from=searches).select(
        "request_id",
        "rank",
        "entry_id",
        "name",
        "display_address",
        "is_near",
        "miles",
        "total",
    )


def _find_nearest_matches(
    entries: DataFrame, searches: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` nearest matches for each search.

    Large inputs are sampled first. If the sample yields ``limit`` matches, the distance to the farthest
    is a safe upper bound on the radius of the full search.
    """

    def rank_by_distance(entries_df: DataFrame, searches_df: DataFrame) -> DataFrame:
        return top_per_key(
            matches(entries_df, searches_df),
            ["request_id"],
            ["distance_miles", "entry_id"],
            limit,
        )

    if is_small(entries, growth=_MATCHES_PER_ENTRY):
        return rank_by_distance(entries, searches)
    pilot_matches = rank_by_distance(entries.sample(PILOT_SHARE, seed=0), searches)
    radius_bounds = pilot_matches.filter(f"rank = {limit}").selectExpr(
        "request_id", "distance_miles AS reach"
    )
    radius_columns = {
        "chosen_radius": col("radius"),
        "radius": least("radius", "reach"),
    }
    bounded_searches = store(
        searches.join(radius_bounds, "request_id", "left").withColumns(radius_columns)
    )
    return (
        rank_by_distance(entries, bounded_searches)
        .drop("radius", "reach")
        .withColumnRenamed("chosen_radius", "radius")
    )


def _build_term_candidates(
    entries: DataFrame, searches: DataFrame, limit: int
) -> DataFrame:
    """Build each search's remaining candidates from top-N lists that depend only on its term.

    Searches without a centre get the first matches alphabetically. Searches with a centre get the nearest
    matches by source-provided distance and the first matches in input order. The latter list always has
    enough entries to fill any slots left after the matches within the radius.
    """
    kinds_expr = (
        f"explode(if({HAS_CENTRE}, array('stated', 'earliest'), array('alphabetical')))"
    )
    searches_by_kind = searches.withColumn("kind", expr(kinds_expr))
    text_matches = substring_join(
        entries, searches_by_kind.select("term", "kind").distinct()
    )
    alphabetical_keys = (
        alphabetical_sort_key(expr(f"if(kind = 'alphabetical', {name}, NULL)"))
        for name in ("city", "name")
    )
    order_by = [
        *alphabetical_keys,
        expr("if(kind = 'stated', stated, NULL)"),
        "entry_id",
    ]
    top_matches = top_per_key(
        text_matches.filter("kind != 'stated' OR stated IS NOT NULL"),
        ["term", "kind"],
        order_by,
        limit,
    )
    top_matches = top_matches.withColumn(
        "alphabetical_rank", expr("if(kind = 'alphabetical', rank, NULL)")
    )
    return skew_join(searches_by_kind, store(top_matches), ["term", "kind"]).drop(
        "kind"
    )
