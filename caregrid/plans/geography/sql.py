"""DuckDB reference SQL for the coordinate and access-to-care queries."""

from caregrid.plans.shared_sql import (
    NEUROLOGIST_LOCATIONS_CTE,
    DECIMAL_PATTERN,
    normalise_address_text,
    build_connected_components_ctes,
    located,
    miles,
    upper_trim,
    zip5,
)

GEOCODES_CTE = f"""
    answer AS (
        SELECT geocode_id, address_1, postal_code, geocoded_at,
               try_cast(lat AS DECIMAL(9, 6)) AS north, try_cast(lon AS DECIMAL(9, 6)) AS east,
               CASE WHEN address_1 IS NULL OR postal_code IS NULL THEN 'no_address'
                    WHEN lat IS NULL OR lon IS NULL OR '' IN (trim(lat, ' '), trim(lon, ' ')) THEN 'missing'
                    WHEN NOT regexp_full_match(trim(lat, ' '), {DECIMAL_PATTERN})
                      OR NOT regexp_full_match(trim(lon, ' '), {DECIMAL_PATTERN}) THEN 'unreadable'
                    WHEN abs(north) <= 90 AND abs(east) <= 180 THEN 'ok' ELSE 'out_of_range' END AS status
        FROM geocodes),
    usable AS (FROM answer WHERE status = 'ok')"""

_AREAS_CTE = f"""
    area AS (
        SELECT zip5, lat, lon, if(population > 0, population, 0) AS people FROM postal_areas p WHERE {located("p")})"""

VALIDATE_GEOCODES = f"""
    WITH {GEOCODES_CTE}
    SELECT geocode_id, status, if(status = 'ok', north, NULL) AS lat, if(status = 'ok', east, NULL) AS lon
    FROM answer"""

ATTACH_COORDINATES = f"""
    WITH {GEOCODES_CTE},
    newest AS (
        SELECT DISTINCT ON (address_1, postal_code) * FROM usable ORDER BY geocoded_at DESC, geocode_id DESC)
    SELECT DISTINCT number, address_1, postal_code, north AS latitude, east AS longitude, geocode_id
    FROM stg_address LEFT JOIN newest USING (address_1, postal_code) WHERE address_purpose = 'LOCATION'"""

SILVER_COORDINATE_BACKFILL = f"""
    WITH {GEOCODES_CTE}, {_AREAS_CTE},
    newest AS (
        SELECT DISTINCT ON (addr1, zip5) {normalise_address_text("address_1")} AS addr1, {zip5("postal_code")} AS zip5, north, east
        FROM usable ORDER BY geocoded_at DESC, geocode_id DESC)
    SELECT npi, address_key, unnest(
        CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL THEN {{'lat': s.lat, 'lon': s.lon, 'origin': 'kept'}}
             WHEN north IS NOT NULL THEN {{'lat': north, 'lon': east, 'origin': 'geocode'}}
             ELSE {{'lat': a.lat::DECIMAL(9, 6), 'lon': a.lon::DECIMAL(9, 6),
                    'origin': if(a.lat IS NULL, 'none', 'postal_area')}} END)
    FROM silver_provider s LEFT JOIN newest USING (addr1, zip5) LEFT JOIN area a USING (zip5)"""

COORDINATE_OUTLIERS = f"""
    SELECT npi, address_key, zip5, {miles("a", "s")} AS distance_miles,
           CASE WHEN s.lat = 0 AND s.lon = 0 THEN 'zero' WHEN {miles("a", "mirrored")} <= 50 THEN 'flipped_longitude'
                ELSE 'other' END AS cause
    FROM (SELECT *, {{'lat': lat, 'lon': -lon}} AS mirrored FROM silver_provider) s JOIN postal_areas a USING (zip5)
    WHERE distance_miles > 50"""

POSTAL_MISMATCHES = f"""
    WITH stated AS (
        SELECT number, {zip5("postal_code")} AS zip5, {upper_trim("state")} AS state, {normalise_address_text("city")} AS city
        FROM stg_address),
    area AS (SELECT zip5, {upper_trim("state")} AS expected_state, {normalise_address_text("city")} AS expected_city FROM postal_areas)
    SELECT s.zip5, state, city,
           CASE WHEN s.zip5 IS NULL OR s.zip5 = '' THEN 'no_code' WHEN a.zip5 IS NULL THEN 'unknown_code'
                WHEN state IS DISTINCT FROM expected_state THEN 'wrong_state'
                WHEN city IS DISTINCT FROM expected_city THEN 'wrong_city' END AS problem,
           count(*) AS address_rows, count(DISTINCT number) AS providers, expected_state, expected_city
    FROM stated s LEFT JOIN area a ON a.zip5 = s.zip5 WHERE problem IS NOT NULL GROUP BY ALL"""

NEAREST_NEUROLOGIST_BY_AREA = f"""
    WITH {NEUROLOGIST_LOCATIONS_CTE}, {_AREAS_CTE},
    pair AS (SELECT a.zip5, npi, address_key, {miles("a", "c")} AS distance FROM area a LEFT JOIN care c ON true)
    SELECT zip5, min((distance, npi, address_key))[2] AS npi, min((distance, npi, address_key))[3] AS address_key,
           min(distance) AS distance_miles, count(DISTINCT npi) FILTER (distance <= 10) AS within_10,
           count(DISTINCT npi) FILTER (distance <= 50) AS within_50
    FROM pair GROUP BY zip5"""

AREA_ACCESS_INDEX = f"""
    WITH {NEUROLOGIST_LOCATIONS_CTE}, {_AREAS_CTE},
    pair AS (
        SELECT a.zip5, supply, sum(people) OVER (PARTITION BY npi, address_key) AS demand
        FROM area a, (SELECT *, 1 / count(*) OVER (PARTITION BY npi) AS supply FROM care) c
        WHERE {miles("a", "c")} <= 50)
    SELECT zip5, coalesce(sum(supply), 0) AS supply_in_reach,
           coalesce(100000 * sum(supply / demand) FILTER (demand > 0), 0) AS access_index
    FROM area LEFT JOIN pair USING (zip5) GROUP BY zip5"""

UNMET_SEARCH_DEMAND = f"""
    WITH {NEUROLOGIST_LOCATIONS_CTE}, {_AREAS_CTE},
    asked AS (SELECT DISTINCT * FROM search_log l WHERE {located("l")} AND isfinite(radius) AND radius > 0),
    home AS (
        SELECT search_id, min(({miles("l", "a")}, zip5))[2] AS zip5
        FROM asked l, area a WHERE {miles("l", "a")} <= 50 GROUP BY search_id),
    met AS (SELECT DISTINCT search_id, true AS is_met FROM asked l, care c WHERE {miles("l", "c")} <= radius)
    SELECT zip5, count(*) AS searches, count(*) - count(is_met) AS unmet_searches,
           unmet_searches / searches AS unmet_share
    FROM asked LEFT JOIN home USING (search_id) LEFT JOIN met USING (search_id) GROUP BY zip5"""

CLINIC_PLACEMENT = f"""
    WITH RECURSIVE {NEUROLOGIST_LOCATIONS_CTE}, {_AREAS_CTE},
    uncovered AS (FROM area a WHERE NOT EXISTS (FROM care c WHERE {miles("a", "c")} <= 25)),
    reach AS (SELECT a.zip5, u.zip5 AS served, u.people FROM area a, uncovered u WHERE {miles("a", "u")} <= 25),
    choice AS (
        SELECT 0 AS round_number, NULL::VARCHAR AS zip5, 0::BIGINT AS areas_gained, 0::BIGINT AS population_gained,
               (SELECT sum(people) FROM uncovered)::BIGINT AS population_left, []::VARCHAR[] AS covered
        UNION ALL (
            SELECT round_number + 1, r.zip5, count(*), sum(people), population_left - sum(people),
                   covered || list(served)
            FROM choice, reach r WHERE round_number < 10 AND NOT list_contains(covered, served)
            GROUP BY round_number, r.zip5, population_left, covered HAVING sum(people) > 0
            ORDER BY sum(people) DESC, r.zip5 LIMIT 1))
    SELECT * EXCLUDE (covered) FROM choice WHERE round_number > 0"""

MEDICAL_CAMPUSES = f"""
    WITH RECURSIVE point AS (
        SELECT *, row_number() OVER (ORDER BY lat, lon) AS node
        FROM (SELECT DISTINCT lat, lon FROM silver_provider s WHERE {located("s")})),
    link AS (
        SELECT p.node AS a, q.node AS b FROM point p JOIN point q ON q.lat BETWEEN p.lat - 0.002 AND p.lat + 0.002
        WHERE {miles("p", "q")} <= 0.1),
    {build_connected_components_ctes("point", "link")},
    campus AS (
        SELECT root, count(DISTINCT node) AS campus_points, count(DISTINCT npi) AS campus_providers
        FROM component JOIN point USING (node) JOIN silver_provider USING (lat, lon) GROUP BY root)
    SELECT p.lat, p.lon, r.lat AS campus_lat, r.lon AS campus_lon, campus_points, campus_providers
    FROM component JOIN point p USING (node) JOIN campus USING (root) JOIN point r ON r.node = root"""

GEOCODE_BACKLOG = f"""
    WITH {GEOCODES_CTE},
    attempt AS (SELECT *, {normalise_address_text("address_1")} AS addr1, {zip5("postal_code")} AS zip5 FROM answer),
    waiting AS (
        SELECT addr1, zip5, count(DISTINCT npi) AS providers FROM silver_provider WHERE lat + lon IS NULL GROUP BY ALL)
    SELECT addr1, zip5, providers, count(status) AS failed_attempts, max(geocoded_at) AS last_attempt_at
    FROM waiting LEFT JOIN attempt USING (addr1, zip5) GROUP BY ALL HAVING count(*) FILTER (status = 'ok') = 0"""
