"""Match searches to directory entries and paginate the results.

An *entry* has a ``search_text``, ``name``, ``city``, ``lat`` and ``lon``. A *search* has a ``term``, a
``radius`` and a centre (``centre_lat``, ``centre_lon``), which is used only if both coordinates are non-null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expm1, expr, least

from caregrid.functions.geo import has_position, haversine_miles, is_within_radius
from caregrid.functions.text import alphabetical_sort_key
from caregrid.operators.joins import skew_join
from caregrid.operators.paging import BAND_ROWS, Pager, paginate
from caregrid.operators.radius import join_within_radius
from caregrid.operators.ranking import EARLY_LIMIT, top_per_key
from caregrid.operators.text_match import substring_join
from caregrid.sources.scratch import store, store_with_metric

HAS_CENTRE = "centre_lat IS NOT NULL AND centre_lon IS NOT NULL"

# Rings are log-scale distance buckets. Each extends about 3% further than the previous one, so a page's last ring
# adds few extra rows. Below _INNER_RING_MILES they have roughly equal width instead.
_RING_GROWTH = 1 / 32
_INNER_RING_MILES = 0.01


class Pages(NamedTuple):
    """``rows``: the entries on each request's page, with ``rank`` and ``total``. ``totals``: one row per request."""

    rows: DataFrame
    totals: DataFrame


def matches(entries: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each search to the entries that contain its term and, if it has a centre, lie within its radius.

    Searches are joined on text, which is more selective; location-only searches use a radius join. The result
    includes ``distance_miles``, which is null for searches without a centre.
    """
    is_location_only = expr(f"term = '' AND {HAS_CENTRE}")
    radius_matches = join_within_radius(
        entries.drop("search_text"), searches.filter(is_location_only)
    )
    text_matches = substring_join(
        entries, searches.filter(~is_location_only)
    ).withColumn("distance_miles", haversine_miles())
    radius_filter = (
        has_position() & has_position("centre_lat", "centre_lon") & is_within_radius()
    )
    return radius_matches.unionByName(
        text_matches.filter(~expr(HAS_CENTRE) | radius_filter)
    )


def paginate_matches(
    entries: DataFrame,
    requests: DataFrame,
    tie_breakers: Sequence[str],
    max_entries: int,
) -> Pages:
    """Return the result page for each search, given its ``request_id``, ``page_offset`` and ``page_limit``.

    Matches are sorted by distance if the search has a centre, otherwise by city and name. Requests that differ
    only in pagination are matched once. If all page offsets are small, or a single task can sort ``max_entries``
    rows, pages come from a top-k per search. Otherwise a :class:`Pager` handles the deep pagination.
    """
    location_exprs = ", ".join(
        f"if({HAS_CENTRE}, {name}, NULL) AS {name}"
        for name in ("centre_lat", "centre_lon", "radius")
    )
    keyed_requests = requests.selectExpr(
        "request_id",
        "page_offset",
        "page_limit",
        f"struct(term, {location_exprs}) AS question",
    )
    keyed_requests = skew_join(
        keyed_requests,
        keyed_requests.groupBy("question").agg(expr("min(request_id) AS search")),
        "question",
    )
    keyed_requests, max_rank = store_with_metric(
        keyed_requests, "zeroifnull(max(bigint(page_offset) + page_limit))"
    )
    searches = keyed_requests.filter("request_id = search").select(
        "search", "question.*"
    )
    page_requests = keyed_requests.drop("question")
    city_key, name_key = (
        alphabetical_sort_key(expr(f"if(distance_miles IS NULL, {name}, NULL)"))
        for name in ("city", "name")
    )
    sort_keys = ["distance_miles", city_key, name_key, *tie_breakers]

    if max_rank <= EARLY_LIMIT or max_entries <= BAND_ROWS:
        matched = matches(entries, searches)
        match_counts = store(matched.groupBy("search").agg(count("*").alias("total")))
        totals = skew_join(page_requests, match_counts, "search", "left").fillna(
            {"total": 0}
        )
        top_matches = top_per_key(
            matched, ["search"], sort_keys, min(max_rank, max_entries)
        )
        page_rows = paginate(
            top_matches.withColumn("rank", expr("bigint(rank)")), totals, "search"
        )
        return Pages(page_rows, totals.select("request_id", "total"))

    band_keys = {"ring": "ring", "town": alphabetical_sort_key("town")}
    pager = Pager.locate(
        _bucket_matches(entries, searches), page_requests, "search", band_keys
    )

    # Narrow the radius for the second pass: rows beyond the ring where a search's last page ends are not needed.
    radius_bounds = (
        pager.touched_bands()
        .groupBy("search")
        .agg(_ring_upper_bound(F.max("ring")).alias("reach"))
    )
    bounded_searches = store(
        searches.join(radius_bounds, "search")
        .withColumn("radius", least("radius", "reach"))
        .drop("reach")
    )
    return Pages(
        pager.cut(_bucket_matches(entries, bounded_searches), sort_keys),
        pager.totals().select("request_id", "total"),
    )


def distance_ring() -> Column:
    """Return the ring index for ``distance_miles``, or 0 if the distance is null."""
    return expr(
        f"coalesce(int(log1p(distance_miles / {_INNER_RING_MILES}D) / {_RING_GROWTH}D), 0)"
    )


def _ring_upper_bound(ring: Column) -> Column:
    """Return a ring's outer radius in miles, with a small margin for rounding error."""
    return expm1((ring + 1.01) * _RING_GROWTH) * _INNER_RING_MILES


def _bucket_matches(entries: DataFrame, searches: DataFrame) -> DataFrame:
    city_bucket = expr("if(distance_miles IS NULL, city, '')")
    return matches(entries, searches).withColumns(
        {"ring": distance_ring(), "town": city_bucket}
    )
