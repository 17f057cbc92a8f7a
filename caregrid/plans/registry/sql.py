"""DuckDB reference SQL for the registry queries."""

from caregrid.plans.shared_sql import ADDRESS_KEY, IS_NEUROLOGIST, upper_trim

_ADDRESSES_SCHEMA = """[{"address_1": "VARCHAR", "address_2": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR",
                  "postal_code": "VARCHAR", "address_purpose": "VARCHAR"}]"""

PAGE_RECORDS_CTE = f"""
    parsed AS (
        SELECT * EXCLUDE (body), coalesce(json_valid(body), false) AS is_json,
               CASE WHEN status_code = 200 AND is_json THEN
                   CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]') END
               END AS results
        FROM registry_pages),
    page_record AS (
        SELECT page_id, run_id, state, city, city_rank, page_skip, (place - 1)::INT AS pos,
               record ->> 'number' AS number, record ->> 'enumeration_type' AS enumeration_type,
               {{'first_name': record ->> '$.basic.first_name', 'last_name': record ->> '$.basic.last_name'}} AS basic,
               [{{'code': t ->> 'code', 'desc': t ->> 'desc',
                  'primary': if(json_type(t, 'primary') = 'BOOLEAN', (t ->> 'primary') = 'true', NULL)}}
                FOR t IN json_extract(record, '$.taxonomies[*]')] AS taxonomies,
               json_transform(record -> 'addresses', '{_ADDRESSES_SCHEMA}') AS addresses
        FROM parsed, unnest(results) WITH ORDINALITY AS element(record, place))"""

_PAGINATION_CTE = f"""{PAGE_RECORDS_CTE},
    latest AS (
        FROM parsed QUALIFY row_number() OVER (
            PARTITION BY run_id, state, city, page_skip ORDER BY fetched_at DESC, page_id DESC) = 1),
    step AS (
        SELECT l.*, skip, p.page_id, len(p.results) AS size,
               CASE WHEN p.page_id IS NULL THEN 'missing' WHEN status_code != 200 THEN 'http_error'
                    WHEN NOT is_json THEN 'bad_json' WHEN coalesce(size, 0) = 0 THEN 'exhausted' END AS stop
        FROM (SELECT run_id, state, city, count(*) AS landed FROM registry_pages GROUP BY ALL) l
        CROSS JOIN range(0, 1200, 200) AS skips(skip)
        LEFT JOIN latest p ON p.run_id = l.run_id AND p.state = l.state AND p.city IS NOT DISTINCT FROM l.city
                          AND p.page_skip = skip),
    walk AS (SELECT *, count(stop) OVER (PARTITION BY run_id, state, city ORDER BY skip) = 0 AS is_read FROM step)"""

SAVED_RECORDS_CTE = f"""{_PAGINATION_CTE},
    found AS (FROM page_record WHERE page_id IN (SELECT page_id FROM walk WHERE is_read) AND {IS_NEUROLOGIST}),
    saved AS (
        FROM found WHERE number IS NOT NULL
        QUALIFY city IS NULL OR row_number() OVER (
            PARTITION BY run_id, state, number, city IS NULL ORDER BY city_rank, page_skip, page_id, pos) = 1)"""

REGISTRY_EXTRACT = f"""
    WITH {SAVED_RECORDS_CTE}
    SELECT page_id, pos, run_id, state, number, basic.first_name, basic.last_name FROM saved"""

UNWRAP_REGISTRY_PAGES = f"""
    WITH {PAGE_RECORDS_CTE}
    SELECT page_id, pos, number, enumeration_type, basic.first_name, basic.last_name,
           coalesce(len(taxonomies), 0)::INT AS taxonomy_count, coalesce(len(addresses), 0)::INT AS address_count
    FROM page_record"""

PAGE_FETCH_AUDIT = f"""
    WITH {_PAGINATION_CTE}
    SELECT run_id, state, city, coalesce(arg_min(stop, skip) FILTER (NOT is_read), 'capped') AS stop_reason,
           count(*) FILTER (is_read)::INT AS pages_read,
           coalesce(sum(size) FILTER (is_read), 0)::BIGINT AS records_read,
           if(stop_reason = 'exhausted', NULL, min(skip) FILTER (NOT is_read))::INT AS resume_skip,
           landed - pages_read AS pages_ignored
    FROM walk GROUP BY run_id, state, city, landed"""

EXTRACT_COUNTS_BY_CITY = f"""
    WITH {SAVED_RECORDS_CTE}
    SELECT state, city, count(DISTINCT run_id) AS runs,
           coalesce(sum(size) FILTER (is_read), 0)::BIGINT AS records_read,
           (SELECT count(*) FROM found f WHERE f.state = w.state AND f.city IS NOT DISTINCT FROM w.city) AS found,
           (SELECT count(*) FROM saved s WHERE s.state = w.state AND s.city IS NOT DISTINCT FROM w.city) AS saved
    FROM walk w GROUP BY state, city"""

REGISTRY_FIELD_PROFILE = rf"""
    WITH {PAGE_RECORDS_CTE}
    SELECT replace(regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
           CASE WHEN node.type = 'VARCHAR' THEN 'string' WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(node.type) END AS json_type,
           count(*) AS value_count, count(DISTINCT (page_id, place)) AS record_count
    FROM parsed, unnest(results) WITH ORDINALITY AS element(record, place), json_tree(record) AS node
    WHERE json_type(record) = 'OBJECT' AND fullkey != '$' GROUP BY 1, 2"""

FILTER_REGISTRY = f"""
    SELECT DISTINCT p.state, p.city, record_id, number, {IS_NEUROLOGIST} AS is_primary_neurologist
    FROM (SELECT *, unnest(addresses) AS a FROM registry_records)
    JOIN (SELECT DISTINCT {upper_trim("state")} AS state, {upper_trim("city")} AS city FROM registry_pages) p
      ON p.state = {upper_trim("a.state")} AND (p.city IS NULL OR p.city = {upper_trim("a.city")})
    WHERE {upper_trim("enumeration_type")} = 'NPI-1' AND len([t FOR t IN taxonomies IF t['desc'] ILIKE '%neurology%']) > 0"""

LATEST_REGISTRY_RECORD = """
    SELECT number, record_id, delivered_at, last_updated, basic.first_name, basic.last_name,
           count(*) OVER (PARTITION BY number) AS record_count,
           row_number() OVER (PARTITION BY number ORDER BY delivered_at DESC, record_id DESC) > 1 AS overtaken
    FROM registry_records WHERE number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY number ORDER BY last_updated DESC NULLS LAST, delivered_at DESC, record_id DESC) = 1"""

_PRACTICES_CTE = f"""
    practice AS (
        FROM (SELECT record_id, number, delivered_at, unnest(addresses, recursive := true) FROM registry_records)
        WHERE number IS NOT NULL AND {upper_trim("address_purpose")} = 'LOCATION')"""

LOCATION_HISTORY = f"""
    WITH {_PRACTICES_CTE},
    held AS (
        SELECT DISTINCT number, delivered_at, {ADDRESS_KEY} AS address_key FROM practice WHERE address_1 IS NOT NULL),
    absent AS (
        SELECT number, delivered_at, address_key
        FROM (SELECT DISTINCT number, delivered_at FROM registry_records)
        JOIN (SELECT DISTINCT number, address_key FROM held) USING (number)
        EXCEPT FROM held),
    ended AS (
        SELECT h.*, (SELECT min(a.delivered_at) FROM absent a WHERE a.number = h.number
                     AND a.address_key = h.address_key AND a.delivered_at > h.delivered_at) AS valid_to
        FROM held h)
    SELECT number, address_key, min(delivered_at) AS valid_from, valid_to, count(*)::INT AS sightings
    FROM ended GROUP BY ALL"""

EXACT_PROVIDERS_BY_PLACE = f"""
    WITH {_PRACTICES_CTE}
    SELECT place AS state, delivered_at, count(DISTINCT record_id) AS records, count(DISTINCT number) AS providers
    FROM (SELECT *, {upper_trim("state")} AS place FROM practice WHERE state IS NOT NULL)
    GROUP BY GROUPING SETS ((place, delivered_at), (place))"""

STATE_PROVIDER_TURNOVER = f"""
    WITH {_PRACTICES_CTE},
    held AS (
        SELECT DISTINCT number, delivered_at, {upper_trim("state")} AS state, 1 AS present
        FROM practice WHERE address_1 IS NOT NULL AND practice.state IS NOT NULL),
    step AS (
        SELECT state, delivered_at, coalesce(present, 0)
               - coalesce(lag(present) OVER (PARTITION BY number, state ORDER BY delivered_at), 0) AS change
        FROM (SELECT DISTINCT number, delivered_at FROM registry_records)
        JOIN (SELECT DISTINCT number, state FROM held) USING (number)
        LEFT JOIN held USING (number, state, delivered_at))
    SELECT state, delivered_at, count(*) FILTER (change = 1) AS started, count(*) FILTER (change = -1) AS stopped,
           sum(sum(change)) OVER (PARTITION BY state ORDER BY delivered_at)::BIGINT AS practising
    FROM step WHERE change != 0 GROUP BY state, delivered_at"""
