"""Parse landed registry API responses and track the pagination progress of each lookup.

A *lookup* queries one city, or a whole state if the city is null, in one extractor run. The
API returns pages of 200 records, up to a maximum of 1200 records per lookup.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, transform

from caregrid.functions.parsing import evaluate_once
from caregrid.functions.specialty import parse_primary_flags
from caregrid.operators.json_text import with_json_object
from caregrid.operators.partitioning import repartition_if_small
from caregrid.schemas import RECORD_FIELDS, build_record_schema

PAGE_SIZE = 200
PAGE_OFFSETS = range(0, 1200, PAGE_SIZE)
LOOKUP_KEYS = ["run_id", "state", "city"]


def parse_pages(pages: DataFrame, fields: Collection[str] = RECORD_FIELDS) -> DataFrame:
    """Replace each ``body`` with its parsed ``records`` and their count (``size``), or with null and a ``fault``.

    ``fault`` is http_error, bad_json or no_results. Only the given record ``fields`` are parsed. The primary flag
    is valid only as a JSON boolean, so it is read as a variant first. Supports streaming DataFrames.
    """
    page_columns = [name for name in pages.columns if name != "body"]
    body_schema = f"results array<struct<{build_record_schema(fields, 'variant')}>>"
    documents = with_json_object(
        pages, "document", expr("if(status_code = 200, body, NULL)"), body_schema
    )
    records = col("document.results")
    if "taxonomies" in fields:
        typed_records = transform(
            records,
            lambda row: row.withField(
                "taxonomies", parse_primary_flags(row["taxonomies"])
            ),
        )
        records = evaluate_once(typed_records)
    fault_expr = """CASE WHEN status_code != 200 THEN 'http_error' WHEN NOT is_json THEN 'bad_json'
                    WHEN records IS NULL THEN 'no_results' END"""
    size_expr = "coalesce(array_size(records.number), 0) AS size"
    return documents.withColumn("records", records).selectExpr(
        *page_columns, "records", size_expr, f"{fault_expr} AS fault"
    )


def explode_page_records(parsed_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode parsed pages into one row per record, with ``page_id``, zero-based ``pos`` and the record's fields."""
    exploded = parsed_pages.select(
        "page_id", *page_columns, posexplode("records").alias("pos", "record")
    )
    return exploded.select("page_id", *page_columns, "pos", "record.*")


def summarise_page_records(pages: DataFrame) -> DataFrame:
    """List the providers on each parseable page with taxonomy and address counts, keeping refetches and duplicates."""
    return explode_page_records(parse_pages(repartition_if_small(pages))).selectExpr(
        "page_id",
        "pos",
        "number",
        "enumeration_type",
        "basic.first_name",
        "basic.last_name",
        "coalesce(array_size(taxonomies), 0) AS taxonomy_count",
        "coalesce(array_size(addresses), 0) AS address_count",
    )


def compute_lookup_progress(parsed_pages: DataFrame) -> DataFrame:
    """Return each lookup's pages ``read`` before the first gap, its ``stop_reason`` and its number of ``fetches``.

    Only the latest fetch of each page is used. A single aggregation that supports partial aggregation selects
    all six pages, regardless of how often the lookup was refetched.
    """
    latest_fetch_exprs = ", ".join(
        f"max(if(page_skip = {offset}, struct(fetched_at, page_id, fault, size), NULL))"
        for offset in PAGE_OFFSETS
    )
    lookups = parsed_pages.groupBy(LOOKUP_KEYS).agg(
        expr(f"array({latest_fetch_exprs}) AS pages"), expr("count(*) AS fetches")
    )
    first_gap = "array_position(array_append(transform(pages, page -> coalesce(page.size, 0)), 0), 0)"
    stop_page = "get(pages, pages_read)"
    return lookups.withColumn("pages_read", expr(f"int({first_gap}) - 1")).selectExpr(
        *LOOKUP_KEYS,
        "fetches",
        "pages_read",
        "slice(pages, 1, pages_read) AS read",
        "aggregate(slice(pages.size, 1, pages_read), 0L, (total, size) -> total + size) AS records_read",
        f"""CASE WHEN pages_read = {len(PAGE_OFFSETS)} THEN 'capped' WHEN {stop_page} IS NULL THEN 'missing'
                 WHEN {stop_page}.fault IN ('http_error', 'bad_json') THEN {stop_page}.fault
                 ELSE 'exhausted' END AS stop_reason""",
    )


def audit_page_fetches(pages: DataFrame) -> DataFrame:
    """Report whether each lookup completed, hit the API's result cap or was interrupted, and its resume offset."""
    return compute_lookup_progress(
        parse_pages(repartition_if_small(pages), ["number"])
    ).selectExpr(
        *LOOKUP_KEYS,
        "stop_reason",
        "pages_read",
        "records_read",
        f"if(stop_reason IN ('exhausted', 'capped'), NULL, pages_read * {PAGE_SIZE}) AS resume_skip",
        "fetches - pages_read AS pages_ignored",
    )
