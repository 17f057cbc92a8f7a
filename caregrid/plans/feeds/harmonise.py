"""Mapping of external directory entries with varying column names to a common schema."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nvl2, posexplode_outer, when

from caregrid.functions.address import display_address
from caregrid.functions.parsing import finite_or_null, parse_double
from caregrid.functions.text import full_name
from caregrid.operators.joins import union_by_name
from caregrid.operators.json_text import (
    is_array_text,
    with_json_array,
    with_json_object,
)
from caregrid.operators.quality import with_rejection_reason

# Source column names for each field, in order of precedence.
FIELD_ALIASES = {
    "id": ("id", "provider_id", "npi", "number"),
    "org": ("org_name",),
    "addr1": ("addr1", "address_1", "address"),
    "zip": ("zip", "postal_code"),
    "lat": ("lat", "latitude"),
    "lon": ("lon", "longitude"),
    "distance_miles": ("distance_miles", "distanceMiles"),
}
TEXT_FIELDS = ("org", "addr1", "city", "state", "zip")
NUMBER_FIELDS = ("lat", "lon", "distance_miles")

_SOURCE_FIELDS = (
    "name",
    "first_name",
    "last_name",
    "city",
    "state",
    *chain.from_iterable(FIELD_ALIASES.values()),
)


def harmonise_entries(entries: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and resolve each field from the first non-null alias present in the input.

    Missing text fields default to an empty string, except ``id``. Unparseable or non-finite numbers become null.
    Also supports streaming DataFrames.
    """
    dtypes = dict(entries.dtypes)

    def get_source_columns(field: str) -> list[str]:
        return [name for name in FIELD_ALIASES.get(field, [field]) if name in dtypes]

    def resolve_text(field: str, default: str = "string(NULL)") -> Column:
        cast_exprs = [f"string({name})" for name in get_source_columns(field)]
        return expr(f"coalesce({', '.join([*cast_exprs, default])})")

    def resolve_number(field: str) -> Column:
        result = expr("double(NULL)")
        for name in reversed(get_source_columns(field)):
            raw = col(name)
            value = (
                parse_double(raw)
                if dtypes[name] == "string"
                else finite_or_null(raw.cast("double"))
            )
            result = nvl2(raw, value, result)
        return result

    harmonised = entries.select(
        *passthrough_columns,
        resolve_text("id").alias("id"),
        coalesce(
            resolve_text("name"),
            full_name(resolve_text("first_name"), resolve_text("last_name")),
        ).alias("name"),
        *(resolve_text(field, "''").alias(field) for field in TEXT_FIELDS),
        *(resolve_number(field).alias(field) for field in NUMBER_FIELDS),
    )
    return harmonised.withColumn("display_address", display_address())


def parse_feed_documents(documents: DataFrame) -> DataFrame:
    """Parse JSON documents, each a top-level array or an object with ``items``, into harmonised entries.

    Malformed JSON is rejected. Valid JSON with any other structure yields no entries.
    """
    entry_schema = ", ".join(f"{name} string" for name in _SOURCE_FIELDS)
    body = col("body")
    with_arrays = with_json_array(
        documents, "bare", when(is_array_text(body), body), entry_schema
    )
    with_arrays = with_arrays.withColumnRenamed("is_json", "is_list")
    envelope_schema = f"items {with_arrays.schema['bare'].dataType.simpleString()}"
    parsed = with_json_object(
        with_arrays, "envelope", when(~is_array_text(body), body), envelope_schema
    ).withColumns(
        {
            "is_json": expr("is_json OR is_list"),
            "items": coalesce("bare", "envelope.items"),
        }
    )
    entries = (
        with_rejection_reason(parsed, expr("if(is_json, NULL, 'bad_json')"))
        .withColumn("rejected_row", expr("if(is_json, NULL, body)"))
        .select(
            "document_id",
            "reasons",
            "rejected_row",
            posexplode_outer("items").alias("pos", "entry"),
        )
        .filter("pos IS NOT NULL OR reasons IS NOT NULL")
    )
    passthrough_columns = ["document_id", "pos", "reasons", "rejected_row"]
    return harmonise_entries(
        entries.select(*passthrough_columns, "entry.*"), *passthrough_columns
    )


def union_address_sources(
    address: DataFrame, silver: DataFrame, feed: DataFrame
) -> DataFrame:
    """Union the three tables' address rows under common column names, tagged by ``source``. Values are unchanged."""
    sources = {
        "stg_address": address.withColumnsRenamed(
            {
                "number": "npi",
                "address_1": "addr1",
                "address_2": "addr2",
                "postal_code": "zip",
            }
        ),
        "silver_provider": silver.selectExpr(
            "npi", "addr1", "addr2", "city", "state", "zip5 AS zip"
        ),
        "provider_feed": feed.select(
            coalesce("npi", "number").alias("npi"),
            *(
                coalesce(*FIELD_ALIASES[field]).alias(field)
                for field in ("addr1", "zip")
            ),
            "city",
            "state",
            "org_name",
        ),
    }
    combined = union_by_name(
        *(df.withColumn("source", lit(name)) for name, df in sources.items())
    )
    return combined.select(
        "source",
        "npi",
        "addr1",
        "addr2",
        "city",
        "state",
        "zip",
        "address_purpose",
        "org_name",
    )
