"""Schema definitions for the input, staging, bronze and silver tables."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length in code points, ``bound`` the maximum absolute value."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False
    bound: int | None = None


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered fields and primary key columns."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each column that defines one."""
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


COORDINATE_TYPE = "decimal(9,6)"

STAGED_TAXONOMY = TableSchema(
    "stg_taxonomy",
    (
        Field("number", width=20, required=True),
        Field("first_name", width=200),
        Field("last_name", width=200),
        Field("taxonomy_code", width=20),
        Field("specialty", width=255),
        Field("is_primary", "boolean"),
    ),
    key=("number", "taxonomy_code", "is_primary"),
)

STAGED_ADDRESS = TableSchema(
    "stg_address",
    (
        Field("number", width=20, required=True),
        Field("address_1", width=255),
        Field("address_2", width=255),
        Field("city", width=120),
        Field("state", width=10),
        Field("postal_code", width=20),
        Field("address_purpose", width=20),
    ),
    key=("number", "address_1", "postal_code", "address_purpose"),
)

BRONZE = TableSchema(
    "bronze_provider",
    (
        Field("npi", width=12, required=True),
        Field("first_name", width=64),
        Field("last_name", width=64),
        Field("address_1", width=128),
        Field("address_2", width=128),
        Field("city", width=64),
        Field("state", width=2),
        Field("postal_code", width=10),
        Field("latitude", COORDINATE_TYPE),
        Field("longitude", COORDINATE_TYPE),
        Field("ingested_at", "timestamp_ntz", required=True),
    ),
)

SILVER = TableSchema(
    "silver_provider",
    (
        Field("npi", width=10, required=True),
        Field("first_name", width=64),
        Field("last_name", width=64),
        Field("addr1", width=128, required=True),
        Field("addr2", width=128),
        Field("city", width=64, required=True),
        Field("state", width=2, required=True),
        Field("zip5", width=5, required=True),
        Field("address_key", width=256, required=True),
        Field("lat", COORDINATE_TYPE, bound=90),
        Field("lon", COORDINATE_TYPE, bound=180),
        Field("source_hash", width=64, required=True),
        Field("ingested_at", "timestamp_ntz", required=True),
        Field("updated_at", "timestamp_ntz"),
    ),
    key=("npi", "address_key"),
)

# Silver plus the number of consecutive deliveries that did not confirm each row, and its soft-delete timestamp.
REFRESHED_DIRECTORY = TableSchema(
    "directory",
    (
        *SILVER.fields,
        Field("missed_loads", "int"),
        Field("retired_at", "timestamp_ntz"),
    ),
    SILVER.key,
)

# The fields of a nested registry record. ``{flag}`` is a placeholder for the data type of the primary flag.
RECORD_FIELDS = {
    "number": "string",
    "enumeration_type": "string",
    "basic": "struct<first_name string, last_name string, organization_name string>",
    "taxonomies": "array<struct<code string, `desc` string, `primary` {flag}>>",
    "addresses": """array<struct<address_1 string, address_2 string, city string, state string,
                                 postal_code string, address_purpose string>>""",
}


def build_record_schema(
    fields: Iterable[str] = RECORD_FIELDS, flag_type: str = "boolean"
) -> str:
    """Build a DDL schema string for the given registry record fields (all by default)."""
    return ", ".join(
        f"{name} {RECORD_FIELDS[name].format(flag=flag_type)}" for name in fields
    )


# DDL schemas of the input tables, keyed by table name. All timestamps are UTC.
INPUT_TABLES = {
    STAGED_TAXONOMY.name: STAGED_TAXONOMY.ddl,
    STAGED_ADDRESS.name: STAGED_ADDRESS.ddl,
    SILVER.name: SILVER.ddl,
    "registry_records": f"""
        record_id bigint, delivered_at timestamp_ntz, source_file string, last_updated timestamp_ntz,
        {build_record_schema()}""",
    "registry_pages": """
        page_id bigint, run_id bigint, state string, city string, city_rank int, page_skip int,
        status_code int, fetched_at timestamp_ntz, body string""",
    "geocodes": """
        geocode_id bigint, address_1 string, postal_code string, lat string, lon string, geocoded_at timestamp_ntz""",
    "postal_areas": "zip5 string, city string, state string, lat double, lon double, population int",
    "provider_feed": """
        entry_id bigint, listed_at timestamp_ntz, id string, provider_id bigint, npi string, number string,
        name string, first_name string, last_name string, org_name string,
        addr1 string, address_1 string, address string, city string, state string, zip string, postal_code string,
        lat double, lon double, latitude string, longitude string, distance_miles double""",
    "feed_documents": "document_id bigint, body string",
    "match_labels": "pair_id bigint, entry_id bigint, npi string, is_match boolean",
    "reviews": """
        review_id bigint, reviewed_at timestamp_ntz, rating int, place_name string, address string,
        postal_code string""",
    "search_requests": """
        request_id bigint, q string, lat double, lon double, radius double, page_limit int, page_offset int""",
    "search_log": """
        search_id bigint, visitor_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz,
        q string, lat double, lon double, radius double, page_limit int, page_offset int""",
}
