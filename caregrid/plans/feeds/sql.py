"""DuckDB reference SQL for the external directory feed queries."""

from caregrid.plans.shared_sql import (
    DECIMAL_PATTERN,
    FULL_NAME,
    normalise_address_text,
    build_connected_components_ctes,
    zip5,
)

_HARMONISED_COLUMNS = f"""
    coalesce(id, provider_id::VARCHAR, npi, number) AS id, coalesce(name, {FULL_NAME}) AS name,
    coalesce(org_name, '') AS org, coalesce(addr1, address_1, address, '') AS addr1, coalesce(city, '') AS city,
    coalesce(state, '') AS state, coalesce(zip, postal_code, '') AS zip"""


def _parse_coordinate(numeric_col: str, text_col: str) -> str:
    parsed = f"if(regexp_full_match(trim({text_col}, ' '), {DECIMAL_PATTERN}), try_cast({text_col} AS DOUBLE), NULL)"
    return f"if(isfinite(coalesce({numeric_col}, {parsed})), coalesce({numeric_col}, {parsed}), NULL)"


ENTRIES_CTE = f"""
    entry AS (
        SELECT *, addr1 || ', ' || city || ', ' || state || ' ' || zip AS display_address,
               lower(concat_ws(' ', name, org, addr1, city, state, zip)) AS search_text
        FROM (SELECT entry_id, listed_at, {_HARMONISED_COLUMNS}, {_parse_coordinate("lat", "latitude")} AS lat,
                     {_parse_coordinate("lon", "longitude")} AS lon,
                     if(isfinite(distance_miles), distance_miles, NULL) AS distance_miles
              FROM provider_feed))"""

HARMONISE_FEED = (
    f"WITH {ENTRIES_CTE} SELECT * EXCLUDE (listed_at, search_text) FROM entry"
)

_SOURCE_FIELDS = """id provider_id npi number name first_name last_name org_name addr1 address_1 address city state zip
           postal_code""".split()

UNWRAP_FEED_DOCUMENTS = f"""
    WITH document AS (
        SELECT document_id, CASE WHEN json_valid(body) THEN
            if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), json_extract(body, '$.items[*]')) END AS items
        FROM feed_documents),
    sent AS (
        SELECT document_id, (place - 1)::INT AS pos, {", ".join(f"item ->> '{name}' AS {name}" for name in _SOURCE_FIELDS)}
        FROM document, unnest(items) WITH ORDINALITY AS element(item, place))
    SELECT document_id, pos, {_HARMONISED_COLUMNS} FROM sent"""

UNION_PROVIDER_SOURCES = """
    SELECT 'stg_address' AS source, number AS npi, address_1 AS addr1, address_2 AS addr2, city, state,
           postal_code AS zip, address_purpose, NULL AS org_name
    FROM stg_address
    UNION ALL SELECT 'silver_provider', npi, addr1, addr2, city, state, zip5, NULL, NULL FROM silver_provider
    UNION ALL SELECT 'provider_feed', coalesce(npi, number), coalesce(addr1, address_1, address), NULL, city, state,
                     coalesce(zip, postal_code), NULL, org_name
              FROM provider_feed"""

FEED_DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE {ENTRIES_CTE},
    keyed AS (
        SELECT entry_id AS node, listed_at, nullif(id, '') AS id, nullif({normalise_address_text("name")}, '') AS name,
               nullif({normalise_address_text("addr1")}, '') AS addr1, nullif({zip5("zip")}, '') AS zip5
        FROM entry),
    link AS (
        SELECT x.node AS a, y.node AS b FROM keyed x JOIN keyed y USING (id)
        UNION SELECT x.node, y.node FROM keyed x JOIN keyed y USING (name, addr1, zip5)),
    {build_connected_components_ctes("keyed", "link")}
    SELECT node AS entry_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size,
           row_number() OVER (PARTITION BY root ORDER BY listed_at DESC, node DESC) = 1 AS is_survivor
    FROM component JOIN keyed USING (node)"""

ALL_SIMILAR_ENTRIES = f"""
    WITH {ENTRIES_CTE},
    line AS (
        SELECT lower(concat_ws(' ', name, addr1, city)) AS text, min(entry_id) AS id
        FROM entry WHERE name != '' GROUP BY text),
    gram AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS size
        FROM (SELECT DISTINCT id, substr(text, start, 3) AS gram
              FROM (SELECT *, unnest(range(1, length(text) - 1)) AS start FROM line)))
    SELECT a.id AS entry_a, b.id AS entry_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM gram a JOIN gram b ON a.gram = b.gram AND a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.8"""

FEED_ADDRESS_ACCURACY = f"""
    WITH {ENTRIES_CTE},
    listed AS (
        SELECT entry_id, coalesce(f.npi, f.number) AS npi, {zip5("e.zip")} AS zip5, {normalise_address_text("e.addr1")} AS addr1
        FROM entry e JOIN provider_feed f USING (entry_id))
    SELECT entry_id, npi,
           CASE WHEN bool_or(l.zip5 = s.zip5 AND l.addr1 = s.addr1) THEN 'confirmed'
                WHEN bool_or(l.zip5 = s.zip5) THEN 'same_area'
                WHEN count(s.npi) > 0 THEN 'elsewhere' ELSE 'unknown_provider' END AS verdict
    FROM listed l LEFT JOIN silver_provider s USING (npi) WHERE npi != '' GROUP BY entry_id, npi"""
