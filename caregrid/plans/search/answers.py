"""Run single and bulk searches against the silver directory table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, isnull, lit, percentile_approx, row_number

from caregrid.defaults import MAX_PAGE_SIZE, SEARCH_RADIUS_MILES, SERVED_STATES
from caregrid.functions.geo import (
    has_position,
    haversine_miles,
    in_latitude_band,
    is_within_radius,
)
from caregrid.functions.parsing import evaluate_once
from caregrid.operators.joins import skew_join, union_by_name
from caregrid.operators.paging import Pager
from caregrid.operators.partitioning import repartition_if_small
from caregrid.operators.quality import with_rejection_reason
from caregrid.operators.radius import join_within_radius
from caregrid.operators.ranking import EARLY_LIMIT
from caregrid.operators.text_match import substring_join
from caregrid.plans.search.matching import Pages, distance_ring, paginate_matches
from caregrid.plans.search.requests import (
    prepare_searches,
    to_directory_entries,
    validate_requests,
)
from caregrid.schemas import INPUT_TABLES, SILVER
from caregrid.sources.report import create_report_df
from caregrid.sources.versioned import VersionedTable

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

PAGE_COLUMNS = (
    "rank",
    "npi",
    "name",
    "addr1",
    "city",
    "state",
    "zip",
    "distance_miles",
    "total",
)


def get_search_pages(
    requests: DataFrame, silver: DataFrame, states: Sequence[str] = SERVED_STATES
) -> Pages:
    """Return the result page and total match count for each valid request.

    With coordinates, matches within the radius are sorted by distance; otherwise all are sorted by city and name.
    """
    searches = prepare_searches(
        validate_requests(requests).filter("status = 'ok'"), "page_offset", "page_limit"
    )
    entries = to_directory_entries(
        repartition_if_small(silver.filter(col("state").isin(*states)))
    )
    return paginate_matches(entries, searches, SILVER.key, silver.count())


def build_responses(requests: DataFrame, pages: Pages) -> DataFrame:
    """Build each request's HTTP ``status`` and, unless it is rejected with 422, its JSON ``body`` and a summary."""
    item_expr = (
        "struct(name, addr1, city, state, zip, distance_miles AS distanceMiles) AS item"
    )
    # A page has at most MAX_PAGE_SIZE rows, so collect_list is bounded.
    page_items = pages.rows.groupBy("request_id").agg(
        expr(f"sort_array(collect_list(struct(rank, npi, {item_expr}))) AS page")
    )
    ok_responses = (
        pages.totals.join(page_items, "request_id", "left")
        .withColumn("page", expr("coalesce(page, array())"))
        .selectExpr(
            "request_id",
            "200 AS status",
            "total",
            "size(page) AS item_count",
            "page.npi AS npis",
            "to_json(struct(page.item AS items, total)) AS body",
        )
    )
    return union_by_name(
        ok_responses,
        validate_requests(requests)
        .filter("status != 'ok'")
        .selectExpr("request_id", "422 AS status"),
    )


class BulkSearch:
    """Runs a table of search requests, writing validated requests and exported responses under ``output``."""

    def __init__(
        self, spark: SparkSession, output: str, states: Sequence[str] = SERVED_STATES
    ):
        self.states = states
        self.requests = VersionedTable(spark, f"{output}/requests")
        self.documents = VersionedTable(
            spark, f"{output}/responses", file_format="json"
        )

    def answer(self, requests: DataFrame, silver: DataFrame) -> DataFrame:
        """Return one row per request and rank on its page. Invalid requests are quarantined with a rejection reason."""
        self.requests.publish(
            with_rejection_reason(
                validate_requests(requests), expr("nullif(status, 'ok')")
            )
        )
        return get_search_pages(self.requests.read(), silver, self.states).rows.select(
            "request_id", *PAGE_COLUMNS
        )

    def export(self, requests: DataFrame, silver: DataFrame) -> DataFrame:
        """Replace the exported documents with one per accepted request, and return every request's response."""
        responses = build_responses(
            requests, get_search_pages(requests, silver, self.states)
        )
        self.documents.publish(
            with_rejection_reason(
                responses, expr("if(status = 200, NULL, 'invalid_paging')")
            )
        )
        return self.documents.read().unionByName(
            self.documents.rejects().drop("reasons")
        )


def run_single_search(
    silver: DataFrame,
    text: str = "",
    lat: float | None = None,
    lon: float | None = None,
    radius: float | None = SEARCH_RADIUS_MILES,
    limit: int = MAX_PAGE_SIZE,
    offset: int = 0,
    states: Sequence[str] = SERVED_STATES,
) -> DataFrame:
    """Return one page of ``text`` matches in ``states`` with the total count, sorted as in :func:`get_search_pages`."""
    _check_paging(limit, offset)
    request = create_report_df(
        silver.sparkSession,
        [(0, text, lat, lon, radius, limit, offset)],
        INPUT_TABLES["search_requests"],
    )
    return get_search_pages(request, silver, states).rows.select(*PAGE_COLUMNS)


def search_by_radius(
    silver: DataFrame,
    lat: float,
    lon: float,
    radius: float | None = SEARCH_RADIUS_MILES,
    limit: int = MAX_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of directory rows within ``radius`` miles of a point, nearest first, with the total count."""
    _check_paging(limit, offset)
    search_params = {"centre_lat": lat, "centre_lon": lon, "radius": radius}
    nearby = (
        silver.filter(has_position() & in_latitude_band(lat, radius))
        .withColumns(
            {name: lit(value).cast("double") for name, value in search_params.items()}
        )
        .withColumn("distance_miles", haversine_miles())
        .filter(has_position("centre_lat", "centre_lon") & is_within_radius())
        .select("npi", "address_key", "distance_miles")
    )
    sort_keys = ["distance_miles", *SILVER.key]
    if offset + limit <= EARLY_LIMIT:
        # Each task emits only its local top-k, so the window processes at most offset + limit rows.
        rank = (
            row_number()
            .over(Window.partitionBy(isnull("npi")).orderBy(*sort_keys))
            .cast("long")
            .alias("rank")
        )
        total = lit(nearby.count()).cast("long").alias("total")
        return (
            nearby.orderBy(*sort_keys)
            .limit(offset + limit)
            .select(rank, "*", total)
            .filter(f"rank > {offset}")
        )

    # A plain literal would be constant-folded, leaving the pager's joins without a join key.
    nearby = nearby.withColumn("ring", distance_ring()).withColumn(
        "search", evaluate_once(lit(1))
    )
    page_request = create_report_df(
        silver.sparkSession,
        [(1, offset, limit)],
        "search int, page_offset long, page_limit int",
    )
    page = Pager.locate(nearby, page_request, "search", {"ring": "ring"}).cut(
        nearby, sort_keys
    )
    return page.select("rank", "npi", "address_key", "distance_miles", "total")


def count_text_matches(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the directory rows and providers matching each request's text. Terms are deduplicated before matching."""
    searches = prepare_searches(requests).select("request_id", "term")
    matches = substring_join(
        to_directory_entries(repartition_if_small(silver)),
        searches.select("term").distinct(),
    )
    provider_counts = matches.groupBy("term", "npi").count()
    term_stats = provider_counts.groupBy("term").agg(
        expr("sum(count) AS total"),
        expr("count(*) AS providers"),
        expr("min(npi) AS first_npi"),
    )
    return (
        skew_join(searches, term_stats, "term", "left")
        .drop("term")
        .fillna(0, ["total", "providers"])
    )


def find_locations_within_radius(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Return every directory row within each request's radius, ignoring its search text and pagination."""
    pairs = join_within_radius(
        repartition_if_small(silver.select("npi", "address_key", "lat", "lon")),
        prepare_searches(requests),
    )
    return pairs.select("request_id", "npi", "address_key", "distance_miles")


def estimate_distance_quantiles(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the rows within each request's radius and estimate their 10th, 50th and 90th percentile distances.

    The percentiles come from mergeable sketches, so the request-location pairs are never shuffled.
    """
    quantiles = percentile_approx(
        "distance_miles", [0.1, 0.5, 0.9], QUANTILE_ACCURACY
    ).alias("miles")
    summaries = (
        find_locations_within_radius(requests, silver)
        .groupBy("request_id")
        .agg(expr("count(*) AS matches"), quantiles)
    )
    return summaries.selectExpr(
        "request_id", "matches", "miles[0] AS p10", "miles[1] AS p50", "miles[2] AS p90"
    )


def _check_paging(limit: int, offset: int) -> None:
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"the limit must be between 1 and {MAX_PAGE_SIZE}")
    if offset < 0:
        raise ValueError("the offset must not be negative")
