"""DuckDB reference queries for the expected output of each streaming job once all input has been processed."""

from caregrid.plans.feeds.sql import ENTRIES_CTE
from caregrid.plans.geography.sql import GEOCODES_CTE
from caregrid.plans.registry.sql import PAGE_RECORDS_CTE
from caregrid.plans.shared_sql import (
    NEUROLOGIST_LOCATIONS_CTE,
    IS_NEUROLOGIST,
    is_within_radius,
    located,
    miles,
    term,
    upper_trim,
)

FIRST_SEEN = f"""
    SELECT DISTINCT ON (number) number, record_id, delivered_at, source_file, basic.first_name, basic.last_name
    FROM registry_records WHERE number IS NOT NULL AND {IS_NEUROLOGIST} ORDER BY delivered_at, record_id"""

PROVIDER_CHANGES = f"""
    WITH seen AS (
        SELECT record_id, number, delivered_at,
               [{upper_trim("concat(basic.first_name)")}, {upper_trim("concat(basic.last_name)")}] AS name,
               list_sort(list_distinct([{upper_trim("t.code")} FOR t IN coalesce(taxonomies, []) IF t['primary']])) AS codes,
               list_sort(list_distinct([left({upper_trim("a.postal_code")}, 5) FOR a IN coalesce(addresses, [])
                                        IF {upper_trim("a.address_purpose")} = 'LOCATION'])) AS places
        FROM registry_records WHERE number IS NOT NULL)
    SELECT record_id, number, delivered_at, lag(record_id) OVER arrival AS previous_record_id,
           name != lag(name) OVER arrival AS name_changed, codes != lag(codes) OVER arrival AS specialty_changed,
           places != lag(places) OVER arrival AS places_changed
    FROM seen WINDOW arrival AS (PARTITION BY number ORDER BY delivered_at, record_id)
    QUALIFY name_changed OR specialty_changed OR places_changed"""

PAGE_MESSAGE_TOTALS = f"""
    WITH {PAGE_RECORDS_CTE}
    SELECT run_id, state, count(*) AS messages, count(*) - count(results) AS dead_messages,
           coalesce(sum(len(results)), 0)::BIGINT AS records,
           (SELECT count(*) FROM page_record r WHERE r.run_id = p.run_id AND r.state = p.state AND {IS_NEUROLOGIST})
               AS neurologist_records,
           max(fetched_at) AS last_fetched_at
    FROM parsed p GROUP BY run_id, state"""

CURRENT_COORDINATES = f"""
    WITH {GEOCODES_CTE}
    SELECT DISTINCT ON (address_1, postal_code) address_1, postal_code, north AS lat, east AS lon, geocode_id,
           geocoded_at, count(*) OVER (PARTITION BY address_1, postal_code) AS answers
    FROM usable ORDER BY geocoded_at DESC, geocode_id DESC"""

DAILY_DIGESTS = f"""
    WITH {ENTRIES_CTE},
    alert AS (
        SELECT request_id, listed_at::DATE AS listed_on, entry_id, {miles("r", "e")} AS distance
        FROM (SELECT *, {term("q")} AS term FROM search_requests) r JOIN entry e ON contains(search_text, term)
        WHERE {is_within_radius("distance")})
    SELECT request_id, listed_on, count(*) AS entries, min((distance, entry_id))[2] AS nearest_entry_id,
           min(distance) AS nearest_miles
    FROM alert GROUP BY request_id, listed_on"""

NEAREST_ANSWERS = f"""
    WITH {NEUROLOGIST_LOCATIONS_CTE},
    asked AS (SELECT DISTINCT search_id, lat, lon FROM search_log l WHERE {located("l")}),
    best AS (
        SELECT search_id, min(({miles("l", "c")}, npi, address_key)) AS near
        FROM asked l, care c WHERE {miles("l", "c")} <= 50 GROUP BY search_id)
    SELECT search_id, near[2] AS npi, near[3] AS address_key, near[1] AS distance_miles
    FROM asked LEFT JOIN best USING (search_id)"""

HOURLY_TRAFFIC = f"""
    SELECT date_trunc('hour', requested_at) AS hour_start, count(*) FILTER (NOT late) AS searches,
           count(*) FILTER (NOT late AND lat IS NOT NULL AND lon IS NOT NULL) AS with_position,
           count(*) FILTER (NOT late AND {term("q")} != '') AS with_text,
           count(*) FILTER (NOT late AND (page_limit < 1 OR page_limit > 1000 OR page_offset < 0)) AS rejected,
           count(*) FILTER (late) AS late_searches
    FROM (SELECT DISTINCT *, received_at > requested_at + INTERVAL 1 HOUR AS late FROM search_log)
    GROUP BY hour_start"""

SEARCH_SESSIONS = """
    WITH marked AS (
        SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY visitor_id ORDER BY requested_at, search_id)
                                 + INTERVAL 30 MINUTE AS opens
        FROM (SELECT DISTINCT * FROM search_log WHERE visitor_id IS NOT NULL)),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY requested_at, search_id) AS visit
        FROM marked)
    SELECT visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS searches,
           last(q ORDER BY requested_at, search_id) AS final_q
    FROM numbered GROUP BY visitor_id, visit"""
