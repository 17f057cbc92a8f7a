"""DuckDB reference SQL for the listing and search queries."""

from caregrid.plans.feeds.sql import ENTRIES_CTE
from caregrid.plans.shared_sql import (
    FULL_NAME,
    edits,
    is_within_radius,
    located,
    miles,
    term,
)

_LISTING_COLUMNS = (
    "first_name",
    "last_name",
    "address_1",
    "city",
    "state",
    "postal_code",
)
_SERVED_PRACTICES_JOIN = """
    stg_taxonomy JOIN stg_address USING (number) WHERE state IN ('MA', 'RI') AND address_purpose = 'LOCATION'"""

PROVIDER_LISTING = f"""
    SELECT {FULL_NAME} AS name, address_1 AS addr1, city, state, postal_code AS zip
    FROM {_SERVED_PRACTICES_JOIN} GROUP BY {", ".join(_LISTING_COLUMNS)}"""

PROVIDER_LISTING_CASELESS = f"""
    SELECT {", ".join(f"lower(rtrim({name}, ' ')) AS {name}" for name in _LISTING_COLUMNS)},
           count(DISTINCT [{", ".join(_LISTING_COLUMNS)}]) AS spellings
    FROM stg_taxonomy t JOIN stg_address a ON lower(rtrim(t.number, ' ')) = lower(rtrim(a.number, ' '))
    WHERE lower(rtrim(state, ' ')) IN ('ma', 'ri') AND lower(rtrim(address_purpose, ' ')) = 'location'
    GROUP BY 1, 2, 3, 4, 5, 6"""

LISTING_MERGED_NAMESAKES = f"""
    SELECT {", ".join(_LISTING_COLUMNS)}, count(DISTINCT number) AS providers,
           min(number) AS first_number, max(number) AS last_number
    FROM {_SERVED_PRACTICES_JOIN} AND first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL HAVING providers > 1"""

DIRECTORY_ORDER = f"""
    WITH {ENTRIES_CTE}
    SELECT *, (rank + 999) // 1000 AS page_number
    FROM (SELECT entry_id, city, name,
                 row_number() OVER (ORDER BY city COLLATE en_us, name COLLATE en_us, entry_id) AS rank
          FROM entry)"""

_DIRECTORY_CTE = f"""
    directory AS (
        SELECT *, {FULL_NAME} AS name, lower(concat_ws(' ', name, '', addr1, city, state, zip5)) AS search_text
        FROM silver_provider),
    request AS (
        SELECT * REPLACE (coalesce(page_limit, 1000) AS page_limit, coalesce(page_offset, 0)::BIGINT AS page_offset),
               {term("q")} AS term
        FROM search_requests)"""

_PAGES_CTE = f"""{_DIRECTORY_CTE},
    valid AS (FROM request WHERE page_limit BETWEEN 1 AND 1000 AND page_offset >= 0),
    matched AS (
        SELECT request_id, page_limit, page_offset, d.*, r.lat IS NULL OR r.lon IS NULL AS unplaced,
               {miles("r", "d")} AS distance_miles
        FROM valid r JOIN directory d ON contains(search_text, term)
        WHERE state IN ('MA', 'RI') AND (unplaced OR {is_within_radius("distance_miles")})),
    page AS (
        SELECT request_id,
               row_number() OVER (PARTITION BY request_id ORDER BY distance_miles, if(unplaced, city, '') COLLATE en_us,
                   if(unplaced, name, '') COLLATE en_us, npi, address_key) AS rank,
               npi, name, addr1, city, state, zip5 AS zip, distance_miles,
               count(*) OVER (PARTITION BY request_id) AS total
        FROM matched QUALIFY rank > page_offset AND rank <= page_offset + page_limit)"""

PROVIDER_SEARCH = f"WITH {_PAGES_CTE} FROM page"

RESPONSE_SUMMARIES = f"""
    WITH {_PAGES_CTE}
    SELECT request_id, 200 AS status, (SELECT count(*) FROM matched m WHERE m.request_id = v.request_id) AS total,
           count(rank)::INT AS item_count, coalesce(list(npi ORDER BY rank) FILTER (rank IS NOT NULL), []) AS npis
    FROM valid v LEFT JOIN page USING (request_id) GROUP BY v.request_id
    UNION ALL SELECT request_id, 422, NULL, NULL, NULL FROM request ANTI JOIN valid USING (request_id)"""

NEAREST_PAGE = f"""
    SELECT row_number() OVER (ORDER BY distance_miles, npi, address_key) AS rank, *, count(*) OVER () AS total
    FROM (SELECT npi, address_key, {miles("here", "s")} AS distance_miles
          FROM silver_provider s, (SELECT 42.36 AS lat, -71.07 AS lon) here)
    WHERE distance_miles <= 50 QUALIFY rank <= 1000"""

TEXT_SEARCH_BATCH = f"""
    WITH {_DIRECTORY_CTE}
    SELECT request_id, count(npi) AS total, count(DISTINCT npi) AS providers, min(npi) AS first_npi
    FROM request LEFT JOIN directory ON contains(search_text, term) GROUP BY request_id"""

RADIUS_JOIN = f"""
    SELECT request_id, npi, address_key, {miles("r", "s")} AS distance_miles
    FROM search_requests r, silver_provider s WHERE {is_within_radius("distance_miles")}"""

CLIENT_RANKING = f"""
    WITH {ENTRIES_CTE},
    request AS (
        SELECT *, {term("q")} AS term, {located("r")} AS placed, if(isnan(radius) OR radius = 0, NULL, radius) AS reach
        FROM search_requests r),
    matched AS (
        SELECT request_id, entry_id, name, city, display_address, placed,
               if(placed, coalesce(e.distance_miles, {miles("r", "e")}), NULL) AS distance,
               {is_within_radius("distance", "reach")} AS is_near
        FROM request r JOIN entry e ON contains(search_text, term))
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY NOT is_near, if(is_near, distance, 0),
               if(placed, '', city) COLLATE en_us, if(placed, '', name) COLLATE en_us, entry_id)::INT AS rank,
           entry_id, name, display_address, is_near, round(distance, 1) AS miles,
           count(*) OVER (PARTITION BY request_id) AS total
    FROM matched QUALIFY rank <= 100"""

VALIDATE_SEARCH_LOG = f"""
    SELECT search_id, {term("q")} AS term, coalesce(page_limit, 1000) AS page_limit,
           coalesce(page_offset, 0) AS page_offset,
           CASE WHEN s.page_limit < 1 OR s.page_limit > 1000 THEN 'bad_limit' WHEN s.page_offset < 0 THEN 'bad_offset'
                ELSE 'ok' END AS status,
           CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_position' WHEN NOT {located("s")} THEN 'bad_position'
                WHEN radius IS NULL THEN 'unlimited' ELSE 'radius' END AS mode
    FROM (SELECT DISTINCT * FROM search_log) s"""

TOP_SEARCH_TERMS = f"""
    SELECT term, count(*) AS searches_estimate, sum(count(*)) OVER ()::BIGINT AS total_searches
    FROM ({VALIDATE_SEARCH_LOG}) WHERE term != '' GROUP BY term QUALIFY 500 * searches_estimate >= total_searches"""

FUZZY_NAME_SEARCH = f"""
    WITH name AS (
        SELECT {term("last_name")} AS word, count(DISTINCT npi) AS providers
        FROM silver_provider WHERE last_name IS NOT NULL GROUP BY word),
    typed AS (SELECT {term("q")} AS term FROM search_log WHERE length(term) >= 5 EXCEPT SELECT word FROM name),
    pair AS (
        SELECT *, {edits("term", "word")} AS edits FROM typed JOIN name ON abs(length(term) - length(word)) <= 2)
    SELECT term, row_number() OVER (PARTITION BY term ORDER BY edits, providers DESC, word)::INT AS rank,
           word AS last_name, edits, providers
    FROM pair WHERE edits <= 2 QUALIFY rank <= 3"""

NEAREST_PROVIDERS_FOR_LOG = f"""
    WITH pair AS (
        SELECT search_id, npi, address_key, {miles("l", "s")} AS distance_miles
        FROM (SELECT DISTINCT * FROM search_log) l, silver_provider s WHERE {is_within_radius("distance_miles")}),
    best AS (SELECT search_id, min((distance_miles, npi, address_key), 5) AS found FROM pair GROUP BY search_id)
    SELECT search_id, place::INT AS rank, near[2] AS npi, near[3] AS address_key, near[1] AS distance_miles
    FROM best, unnest(found) WITH ORDINALITY AS element(near, place)"""

ZERO_RESULT_SEARCHES = f"""
    WITH {_DIRECTORY_CTE},
    asked AS (
        SELECT {term("q")} AS term, count(DISTINCT search_id) AS searches, count(DISTINCT visitor_id) AS visitors,
               max(requested_at) AS last_requested_at
        FROM search_log WHERE term != '' GROUP BY ALL)
    FROM asked ANTI JOIN (FROM directory WHERE state IN ('MA', 'RI')) ON contains(search_text, term)"""

SINGLE_SEARCH = f"""
    WITH search_requests(request_id, q, lat, lon, radius, page_limit, page_offset) AS (
        VALUES (0, 'ave', 42.36::DOUBLE, -71.07::DOUBLE, 50::DOUBLE, 1000, 0)), {_PAGES_CTE}
    SELECT * EXCLUDE (request_id) FROM page"""
