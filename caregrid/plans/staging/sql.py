"""DuckDB reference SQL for the staging queries."""

from caregrid.plans.registry.sql import SAVED_RECORDS_CTE
from caregrid.plans.shared_sql import NEUROLOGY_CODE, upper_trim

TAXONOMY_WIDTHS = {
    "number": 20,
    "first_name": 200,
    "last_name": 200,
    "taxonomy_code": 20,
    "specialty": 255,
}
ADDRESS_WIDTHS = {
    "number": 20,
    "address_1": 255,
    "address_2": 255,
    "city": 120,
    "state": 10,
    "postal_code": 20,
    "address_purpose": 20,
}
BRONZE_WIDTHS = {
    "first_name": 64,
    "last_name": 64,
    "address_1": 128,
    "address_2": 128,
    "city": 64,
    "state": 2,
    "postal_code": 10,
}


def fits_column_widths(widths: dict[str, int]) -> str:
    """Build a SQL predicate that checks that no column exceeds its maximum length."""
    return (
        "("
        + " AND ".join(
            f"coalesce(length({name}), 0) <= {width}" for name, width in widths.items()
        )
        + ")"
    )


def staged(records: str, arrival: str | None = None) -> str:
    """Build the ``taxonomy`` and ``address`` CTEs and their unvalidated inputs. ``records`` needs a ``load`` column."""
    arrival_expr = f"({arrival or 0}, place) AS arrival"
    return f"""
    flat_taxonomy AS (
        SELECT load, {arrival_expr}, number, basic.first_name, basic.last_name,
               t.code AS taxonomy_code, t['desc'] AS specialty, t['primary'] AS is_primary
        FROM {records}, unnest(taxonomies) WITH ORDINALITY AS element(t, place)),
    flat_address AS (
        SELECT load, {arrival_expr}, number, trim(a.address_1, ' ') AS address_1, trim(a.address_2, ' ') AS address_2,
               {upper_trim("a.city")} AS city, {upper_trim("a.state")} AS state, trim(a.postal_code, ' ') AS postal_code,
               {upper_trim("a.address_purpose")} AS address_purpose
        FROM {records}, unnest(addresses) WITH ORDINALITY AS element(a, place)),
    taxonomy AS (
        SELECT * EXCLUDE (arrival) FROM flat_taxonomy WHERE number IS NOT NULL AND {fits_column_widths(TAXONOMY_WIDTHS)}
        QUALIFY row_number() OVER (PARTITION BY load, number, taxonomy_code, is_primary
                                   ORDER BY {"arrival" if arrival else "first_name, last_name, specialty"}) = 1),
    address AS (
        SELECT * EXCLUDE (arrival) FROM flat_address WHERE number IS NOT NULL AND {fits_column_widths(ADDRESS_WIDTHS)}
        QUALIFY row_number() OVER (PARTITION BY load, number, address_1, postal_code, address_purpose
                                   ORDER BY {"arrival" if arrival else "address_2, city, state"}) = 1)"""


ALL_STAGED_CTE = staged("(SELECT *, 1 AS load FROM registry_records)")

STAGE_TAXONOMY = f"WITH {ALL_STAGED_CTE} SELECT * EXCLUDE (load) FROM taxonomy"

STAGE_ADDRESS = f"WITH {ALL_STAGED_CTE} SELECT * EXCLUDE (load) FROM address"

STAGE_DATABASE_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {table} WHERE {fits_column_widths(widths)}"""
    for table, widths, *extra_cols in (
        ("stg_taxonomy", TAXONOMY_WIDTHS, "is_primary"),
        ("stg_address", ADDRESS_WIDTHS),
    )
    for column in (*widths, *extra_cols)
)

STAGING_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count,
               count(*) FILTER (regexp_full_match({column}, ' *')) AS blank_count,
               count(*) FILTER (({column} LIKE ' %' OR {column} LIKE '% ') AND regexp_matches({column}, '[^ ]'))
                   AS padded_count,
               count(DISTINCT {column}) AS distinct_count, max(length({column}))::INT AS max_length,
               {f"count(*) FILTER (length({column}) > {width})" if width else "NULL::BIGINT"} AS too_wide_count
        FROM {table}"""
    for table, columns in (
        ("stg_taxonomy", TAXONOMY_WIDTHS),
        ("stg_address", ADDRESS_WIDTHS),
    )
    for column in columns
    for width in [{**BRONZE_WIDTHS, "number": 12}.get(column)]
)

FLATTEN_LOSSES = f"""
    SELECT record_id, source_file, number,
           CASE WHEN number IS NULL THEN 'no_number'
                WHEN taxonomies IS NULL OR len(taxonomies) = 0 THEN 'no_taxonomies'
                WHEN addresses IS NULL OR len(addresses) = 0 THEN 'no_addresses'
                WHEN len([t FOR t IN taxonomies IF t['primary']]) = 0 THEN 'no_primary'
                WHEN len([a FOR a IN addresses IF {upper_trim("a.address_purpose")} = 'LOCATION']) = 0 THEN 'no_location'
           END AS reason
    FROM registry_records WHERE reason IS NOT NULL"""

STAGING_DEDUPE_CONFLICTS = f"""
    WITH {ALL_STAGED_CTE}
    SELECT number, address_1, postal_code, address_purpose, count(*) AS row_count,
           count(DISTINCT [address_2, city, state]) AS variants,
           count(DISTINCT [address_2]) > 1 AS differs_in_address_2, count(DISTINCT [city]) > 1 AS differs_in_city,
           count(DISTINCT [state]) > 1 AS differs_in_state
    FROM flat_address WHERE number IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING variants > 1"""

STAGING_AUDIT = """
    WITH provider AS (SELECT DISTINCT number FROM stg_taxonomy), home AS (FROM stg_address WHERE state = 'MA')
    SELECT 'taxonomy_rows' AS metric, count(*) AS value FROM stg_taxonomy
    UNION ALL SELECT 'address_rows', count(*) FROM stg_address
    UNION ALL SELECT 'joined_rows', count(*) FROM stg_taxonomy JOIN stg_address USING (number)
    UNION ALL SELECT 'distinct_states', count(DISTINCT [state]) FROM stg_address
    UNION ALL SELECT 'providers', count(*) FROM provider
    UNION ALL SELECT 'providers_without_address', count(*) FROM provider ANTI JOIN stg_address USING (number)
    UNION ALL SELECT 'providers_without_ma', count(*) FROM provider ANTI JOIN home USING (number)
    UNION ALL SELECT 'providers_ma_without_practice', count(*) FROM provider SEMI JOIN home USING (number)
              ANTI JOIN (FROM home WHERE address_purpose = 'LOCATION') USING (number)
    UNION ALL SELECT 'numbers_without_taxonomy', count(DISTINCT number)
              FROM stg_address ANTI JOIN provider USING (number)"""

PROVIDER_LOOKUP = (
    "FROM stg_taxonomy JOIN stg_address USING (number) WHERE number = '8000000001'"
)

DISTINCT_STATES = """
    SELECT state, count(*) AS address_rows, count(DISTINCT number) AS providers,
           count(DISTINCT number) FILTER (address_purpose = 'LOCATION') AS practising_providers,
           count(DISTINCT number) FILTER (number IN (SELECT number FROM stg_address WHERE state = 'MA'))
               AS providers_also_in_ma
    FROM stg_address GROUP BY state"""

PROVIDERS_WITHOUT_STATE = """
    SELECT number FROM stg_taxonomy ANTI JOIN (FROM stg_address WHERE state = 'MA') USING (number)"""

PRIMARY_TAXONOMY_ANOMALIES = f"""
    SELECT number, if(count(*) FILTER (is_primary) = 0, 'no_primary', 'several_primary') AS problem,
           count(DISTINCT [taxonomy_code]) FILTER (is_primary)::INT AS primary_count,
           list_sort(list_distinct(list(if(is_primary, taxonomy_code, NULL)))) AS primary_codes,
           count(*) FILTER (taxonomy_code = {NEUROLOGY_CODE}) > 0 AS has_neurology
    FROM stg_taxonomy GROUP BY number HAVING primary_count != 1"""

PROVIDER_PROFILES = f"""
    SELECT number, list_sort(list_distinct(list(taxonomy_code))) AS taxonomy_codes,
           count(*) FILTER (taxonomy_code = {NEUROLOGY_CODE} AND is_primary) > 0 AS is_neurologist,
           count(DISTINCT [address_1, postal_code]) FILTER (address_purpose = 'LOCATION') AS locations,
           count(DISTINCT [address_1, postal_code]) FILTER (address_purpose = 'MAILING') AS mailing_addresses,
           list_sort(list_distinct(list(if(address_purpose = 'LOCATION', state, NULL)))) AS practice_states
    FROM (FROM stg_taxonomy UNION ALL BY NAME FROM stg_address) GROUP BY number"""

SPECIALTY_COUNTS_BY_PLACE = """
    WITH pair AS (
        FROM stg_taxonomy JOIN stg_address USING (number)
        WHERE is_primary AND taxonomy_code IS NOT NULL AND address_purpose = 'LOCATION')
    SELECT 'city' AS level, taxonomy_code, state, city, count(DISTINCT number) AS providers FROM pair GROUP BY ALL
    UNION ALL SELECT 'state', taxonomy_code, state, NULL, count(DISTINCT number) FROM pair GROUP BY ALL
    UNION ALL SELECT 'all', taxonomy_code, NULL, NULL, count(DISTINCT number) FROM pair GROUP BY ALL"""

LABELLED_ADDRESSES = """
    SELECT number, address_1, address_2, city, state, postal_code,
           CASE WHEN bool_or(address_purpose = 'LOCATION') THEN true
                WHEN bool_or(address_purpose = 'MAILING') THEN false END AS is_practice,
           number LIKE '%0' OR number LIKE '%5' AS held_out
    FROM stg_address GROUP BY ALL"""

_LUHN_SUM = """list_sum([if(i % 2 = 0, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(digit) - 47], ascii(digit) - 48)
                         FOR digit, i IN string_split('80840' || number, '')])"""

PROVIDER_NUMBER_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name,
               CASE WHEN number IS NULL OR NOT regexp_full_match(number, '[0-9]{{10}}') THEN 'not_ten_digits'
                    WHEN {_LUHN_SUM} % 10 = 0 THEN 'ok' ELSE 'wrong_check_digit' END AS status,
               count(*) AS row_count, count(DISTINCT [number]) AS numbers
        FROM (SELECT {"npi" if table == "silver_provider" else "number"} AS number FROM {table}) GROUP BY status"""
    for table in ("registry_records", "stg_taxonomy", "stg_address", "silver_provider")
)

EXTRACT_TO_STAGING = f"""
    WITH {SAVED_RECORDS_CTE}, {staged("(SELECT *, 0 AS load FROM saved)")}
    SELECT number, count(*) AS records_read,
           (SELECT count(*) FROM flat_taxonomy WHERE number = s.number AND NOT {fits_column_widths(TAXONOMY_WIDTHS)})
           + (SELECT count(*) FROM flat_address WHERE number = s.number AND NOT {fits_column_widths(ADDRESS_WIDTHS)})
               AS rejected_rows,
           (SELECT count(*) FROM taxonomy WHERE number = s.number) AS taxonomy_rows,
           (SELECT count(*) FROM address WHERE number = s.number) AS address_rows
    FROM saved s GROUP BY number"""
