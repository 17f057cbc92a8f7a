"""DuckDB reference SQL for the bronze and silver queries."""

from caregrid.plans.geography.sql import ATTACH_COORDINATES
from caregrid.plans.registry.sql import SAVED_RECORDS_CTE
from caregrid.plans.shared_sql import (
    ADDRESS_KEY,
    LOAD_TIME,
    normalise_address_text,
    upper_trim,
    zip5,
)
from caregrid.plans.staging.sql import BRONZE_WIDTHS, fits_column_widths, staged

_STANDARD_ADDRESS = f"""
    {normalise_address_text("address_1")} AS addr1, {normalise_address_text("address_2")} AS addr2, {normalise_address_text("city")} AS city, {upper_trim("state")} AS state,
    {zip5("postal_code")} AS zip5, {ADDRESS_KEY} AS address_key"""
_SOURCE_HASH = "sha256(concat_ws('|', address_1, address_2, city, state, postal_code)) AS source_hash"
_NULL_COORDINATE = "NULL::DECIMAL(9, 6)"

# Requires the taxonomy and address CTEs, each with a load column holding the load timestamp.
_LAYERS_CTE = f"""
    candidate AS (
        SELECT DISTINCT number AS npi, first_name, last_name, address_1, address_2, city, state, postal_code, load
        FROM taxonomy JOIN address USING (load, number) WHERE is_primary AND address_purpose = 'LOCATION'),
    bronze AS (FROM candidate WHERE {fits_column_widths({"npi": 12, **BRONZE_WIDTHS})}),
    cleaned AS (
        SELECT npi, first_name, last_name, {_STANDARD_ADDRESS}, {_NULL_COORDINATE} AS lat, {_NULL_COORDINATE} AS lon,
               {_SOURCE_HASH}, load AS ingested_at, NULL::TIMESTAMP AS updated_at
        FROM bronze WHERE address_1 IS NOT NULL),
    valid AS (
        FROM cleaned WHERE city IS NOT NULL AND state IS NOT NULL AND zip5 IS NOT NULL
        AND {fits_column_widths({"npi": 10, "addr1": 128, "addr2": 128, "city": 64, "state": 2})}),
    source AS (
        FROM valid QUALIFY row_number() OVER (
            PARTITION BY npi, address_key, ingested_at ORDER BY source_hash, first_name, last_name) = 1)"""

_STAGED_SOURCE_CTE = f"""
    taxonomy AS (SELECT *, {LOAD_TIME} AS load FROM stg_taxonomy),
    address AS (SELECT *, {LOAD_TIME} AS load FROM stg_address), {_LAYERS_CTE}"""

_MERGED_CTE = """
    merged AS (
        SELECT s.*, 'insert' AS action FROM source s ANTI JOIN silver_provider t USING (npi, address_key)
        UNION ALL
        SELECT s.* REPLACE (t.ingested_at AS ingested_at, s.ingested_at AS updated_at), 'update'
        FROM source s JOIN silver_provider t USING (npi, address_key) WHERE s.source_hash != t.source_hash
        UNION ALL
        SELECT t.*, 'same' FROM silver_provider t SEMI JOIN source s USING (npi, address_key, source_hash)
        UNION ALL
        SELECT t.*, 'keep' FROM silver_provider t ANTI JOIN source s USING (npi, address_key))"""

CLEAN_ADDRESSES = f"""
    SELECT number AS npi, {_STANDARD_ADDRESS}, {_SOURCE_HASH}
    FROM (SELECT DISTINCT * EXCLUDE (address_purpose) FROM stg_address WHERE address_1 IS NOT NULL)"""

BRONZE_REFRESH = f"""
    WITH {_STAGED_SOURCE_CTE}
    SELECT * EXCLUDE (load), {_NULL_COORDINATE} AS latitude, {_NULL_COORDINATE} AS longitude, load AS ingested_at FROM bronze"""

SILVER_INITIAL_LOAD = f"WITH {_STAGED_SOURCE_CTE} FROM source"

SILVER_MERGE = f"WITH {_STAGED_SOURCE_CTE}, {_MERGED_CTE} FROM merged"

PAGES_TO_SILVER = f"""
    WITH {SAVED_RECORDS_CTE}, {staged(f"(SELECT *, {LOAD_TIME} AS load FROM saved)", "page_id, pos")}, {_LAYERS_CTE}, {_MERGED_CTE}
    SELECT * EXCLUDE (action) FROM merged"""

_DELIVERY_SOURCES_CTE = f"""{staged("(SELECT *, delivered_at AS load FROM registry_records)", "record_id")}, {_LAYERS_CTE}"""

SILVER_BACKFILL_RESUME = f"""
    WITH {_DELIVERY_SOURCES_CTE},
    step AS (
        SELECT ingested_at AS delivered_at, source_hash,
               lag(source_hash) OVER (PARTITION BY npi, address_key ORDER BY ingested_at) AS earlier
        FROM source)
    SELECT delivered_at, count(source_hash) AS source_rows, count(source_hash) - count(earlier) AS inserted,
           count(*) FILTER (source_hash != earlier) AS updated, count(*) FILTER (source_hash = earlier) AS unchanged,
           sum(inserted) OVER (ORDER BY delivered_at)::BIGINT AS silver_rows
    FROM (SELECT DISTINCT delivered_at FROM registry_records) LEFT JOIN step USING (delivered_at)
    GROUP BY delivered_at"""

SILVER_AFTER_DELIVERIES = f"""
    WITH {_DELIVERY_SOURCES_CTE},
    step AS (
        SELECT *, lag(source_hash) OVER in_turn AS earlier, first(ingested_at) OVER in_turn AS created_at
        FROM (SELECT *, NULL AS turn FROM silver_provider UNION ALL SELECT *, ingested_at FROM source)
        WINDOW in_turn AS (PARTITION BY npi, address_key ORDER BY turn NULLS FIRST))
    SELECT * EXCLUDE (turn, earlier, created_at)
             REPLACE (created_at AS ingested_at, if(earlier IS NULL, updated_at, turn) AS updated_at)
    FROM step WHERE source_hash IS DISTINCT FROM earlier
    QUALIFY row_number() OVER (PARTITION BY npi, address_key ORDER BY turn DESC NULLS LAST) = 1"""

_DUPLICATE_KEYS = """
    SELECT npi, address_key, count(*) AS row_count, count(DISTINCT source_hash) AS hash_count,
           count(DISTINCT [first_name, last_name]) AS name_count,
           EXISTS (FROM silver_provider t WHERE t.npi = v.npi AND t.address_key = v.address_key) AS in_target
    FROM valid v GROUP BY npi, address_key HAVING count(*) > 1"""

DUPLICATE_MERGE_KEYS = f"WITH {_STAGED_SOURCE_CTE} {_DUPLICATE_KEYS}"

STRICT_MERGE_GATE = f"""
    WITH {_STAGED_SOURCE_CTE}, {_MERGED_CTE},
    figures AS (
        SELECT (SELECT count(*) FROM candidate) - (SELECT count(*) FROM bronze)
                   + (SELECT count(*) FROM cleaned) - (SELECT count(*) FROM valid) AS bad_rows,
               (SELECT count(*) FROM ({_DUPLICATE_KEYS})) AS duplicate_keys,
               (SELECT count(*) FROM silver_provider) AS old_size, (SELECT count(*) FROM merged) AS new_size)
    SELECT 'raw' AS attempt, bad_rows, duplicate_keys, bad_rows + duplicate_keys = 0 AS committed,
           old_size AS rows_before, if(committed, new_size, old_size) AS rows_after
    FROM figures
    UNION ALL
    SELECT 'repaired', 0, 0, true, if(bad_rows + duplicate_keys = 0, new_size, old_size), new_size FROM figures"""

_VIOLATION_EXPRS = [
    *(
        f"if({name} IS NULL, 'missing:{name}', NULL)"
        for name in ("address_1", "city", "state", "postal_code")
    ),
    *(
        f"if(length({name}) > {width}, 'too_long:{name}', NULL)"
        for name, width in {"npi": 10, **BRONZE_WIDTHS}.items()
    ),
]

SILVER_REJECTS = f"""
    WITH {_STAGED_SOURCE_CTE}
    SELECT * EXCLUDE (load), list_sort(list_distinct([{", ".join(_VIOLATION_EXPRS)}])) AS reasons
    FROM candidate WHERE len(reasons) > 0"""

MERGE_MISSED_CHANGES = f"""
    WITH {_STAGED_SOURCE_CTE}
    SELECT npi, address_key, t.first_name AS old_first_name, t.last_name AS old_last_name,
           s.first_name AS new_first_name, s.last_name AS new_last_name,
           {upper_trim("concat(t.first_name)")} = {upper_trim("concat(s.first_name)")}
               AND {upper_trim("concat(t.last_name)")} = {upper_trim("concat(s.last_name)")} AS cosmetic
    FROM source s JOIN silver_provider t USING (npi, address_key, source_hash)
    WHERE s.first_name IS DISTINCT FROM t.first_name OR s.last_name IS DISTINCT FROM t.last_name"""

STALE_SILVER_ROWS = f"""
    WITH {_STAGED_SOURCE_CTE}, {_MERGED_CTE}
    SELECT npi, address_key, if(held IS NULL, 'provider_gone', 'address_gone') AS cause,
           coalesce(held, 0) AS current_addresses, coalesce(updated_at, ingested_at) AS last_change,
           ({LOAD_TIME}::DATE - last_change::DATE)::INT AS age_days
    FROM merged LEFT JOIN (SELECT npi, count(*) AS held FROM source GROUP BY npi) USING (npi) WHERE action = 'keep'"""

SILVER_VERSION_DIFF = f"WITH {_STAGED_SOURCE_CTE}, {_MERGED_CTE} " + " UNION ALL ".join(
    f"""SELECT npi, address_key, '{name}' AS column_name, action AS change,
               t.{name}::VARCHAR AS old_value, m.{name}::VARCHAR AS new_value
        FROM merged m LEFT JOIN silver_provider t USING (npi, address_key) WHERE t.{name} IS DISTINCT FROM m.{name}"""
    for name in (
        "first_name",
        "last_name",
        "addr1",
        "addr2",
        "city",
        "state",
        "zip5",
        "lat",
        "lon",
        "source_hash",
    )
)

WAREHOUSE_PUBLISH = """
    SELECT state, count(*) AS row_count, count(DISTINCT npi) AS providers, count(lat + lon) AS located_rows,
           min(npi) AS min_npi, max(npi) AS max_npi, max(coalesce(updated_at, ingested_at)) AS last_change
    FROM silver_provider GROUP BY state"""

_SILVER_WIDTHS = dict(
    npi=10,
    first_name=64,
    last_name=64,
    addr1=128,
    addr2=128,
    city=64,
    state=2,
    zip5=5,
    address_key=256,
    source_hash=64,
)
_SILVER_RULES = {
    **{
        f"missing:{name}": f"{name} IS NULL"
        for name in (
            "npi",
            "addr1",
            "city",
            "state",
            "zip5",
            "address_key",
            "source_hash",
            "ingested_at",
        )
    },
    **{
        f"too_long:{name}": f"length({name}) > {width}"
        for name, width in _SILVER_WIDTHS.items()
    },
    "out_of_range:lat": "lat NOT BETWEEN -90 AND 90",
    "out_of_range:lon": "lon NOT BETWEEN -180 AND 180",
    "inconsistent:address_key": "address_key != addr1 || '|' || city || '|' || state || '|' || zip5",
    "repeated:key": "occurrence > 1",
}

SILVER_CONSTRAINT_AUDIT = (
    "WITH counted AS (SELECT *, row_number() OVER (PARTITION BY npi, address_key) AS occurrence FROM silver_provider) "
    + " UNION ALL ".join(
        f"SELECT '{rule}' AS rule, count(*) AS row_count FROM counted WHERE {violation_condition}"
        for rule, violation_condition in _SILVER_RULES.items()
    )
)

PROVIDER_ORGANISATIONS = f"""
    WITH newest AS (
        FROM registry_records WHERE number IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY number ORDER BY last_updated DESC NULLS LAST, delivered_at DESC, record_id DESC) = 1),
    organisation AS (
        SELECT number, trim(basic.organization_name, ' ') AS name, addresses
        FROM newest WHERE {upper_trim("enumeration_type")} = 'NPI-2' AND name != ''),
    named AS (
        SELECT {ADDRESS_KEY} AS address_key, name, count(DISTINCT number) AS bearers
        FROM (SELECT number, name, unnest(addresses, recursive := true) FROM organisation)
        WHERE address_1 IS NOT NULL AND {upper_trim("address_purpose")} = 'LOCATION' GROUP BY ALL),
    site AS (
        SELECT address_key, first(name ORDER BY bearers DESC, name) AS name, sum(bearers)::BIGINT AS size
        FROM named GROUP BY address_key)
    SELECT npi, address_key, coalesce(own.name, site.name) AS org_name,
           CASE WHEN own.name IS NOT NULL THEN 'own' WHEN site.name IS NOT NULL THEN 'site' ELSE 'none' END AS origin,
           coalesce(size, 0) AS organisations
    FROM silver_provider LEFT JOIN site USING (address_key) LEFT JOIN organisation own ON npi = number"""

_REFRESHED_COLUMNS = (
    "first_name, last_name, addr1, addr2, city, state, zip5, source_hash"
)

# Derive each key's final row from its full history instead of merging one delivery at a time.
SILVER_REFRESH_MERGE = f"""
    WITH {_DELIVERY_SOURCES_CTE},
    located AS (WITH stg_address AS (FROM address) FROM ({ATTACH_COORDINATES})),
    answer AS (
        SELECT DISTINCT npi, {ADDRESS_KEY} AS address_key, {_SOURCE_HASH}, latitude, longitude
        FROM bronze JOIN (SELECT number AS npi, * FROM located) USING (npi, address_1, postal_code)),
    history AS (
        SELECT *, lag([{_REFRESHED_COLUMNS}]) OVER earlier IS DISTINCT FROM [{_REFRESHED_COLUMNS}]
                  OR (lat + lon IS NOT NULL AND count(lat + lon) OVER earlier = 1) AS changed,
               row_number() OVER earlier AS step
        FROM (SELECT *, TIMESTAMP '-infinity' AS turn FROM silver_provider
              UNION ALL
              SELECT s.* REPLACE (latitude AS lat, longitude AS lon), ingested_at
              FROM source s LEFT JOIN answer USING (npi, address_key, source_hash))
        WINDOW earlier AS (PARTITION BY npi, address_key ORDER BY turn)),
    final AS (
        SELECT npi, address_key, max(turn) AS turn, arg_min(ingested_at, step) AS created_at,
               first([lat, lon] ORDER BY lat + lon IS NULL, step) AS position,
               coalesce(max(turn) FILTER (changed AND step > 1), max(updated_at)) AS changed_at
        FROM history GROUP BY ALL),
    missed AS (
        SELECT f.npi, f.address_key, list_sort(list(DISTINCT s.ingested_at)) AS loads
        FROM final f JOIN source s ON f.npi = s.npi AND s.ingested_at > f.turn GROUP BY ALL)
    SELECT npi, first_name, last_name, addr1, addr2, city, state, zip5, address_key, position[1] AS lat,
           position[2] AS lon, source_hash, created_at AS ingested_at, changed_at AS updated_at,
           coalesce(len(loads), 0)::INT AS missed_loads, loads[2] AS retired_at
    FROM final JOIN history USING (npi, address_key, turn) LEFT JOIN missed USING (npi, address_key)"""
