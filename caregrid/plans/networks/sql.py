"""DuckDB reference SQL for the practice site and network queries."""

from caregrid.plans.shared_sql import (
    NEUROLOGISTS,
    build_connected_components_ctes,
    edits,
)

TOP_PRACTICE_SITES = f"""
    WITH site AS (
        SELECT state, address_key, count(DISTINCT npi) FILTER (npi IN {NEUROLOGISTS}) AS neurologists,
               count(DISTINCT npi) AS providers
        FROM silver_provider GROUP BY ALL),
    whole AS (
        SELECT state, count(DISTINCT npi) AS statewide FROM silver_provider WHERE npi IN {NEUROLOGISTS} GROUP BY state)
    SELECT state,
           row_number() OVER (PARTITION BY state ORDER BY neurologists DESC, providers DESC, address_key)::INT AS rank,
           address_key, neurologists, providers, neurologists / statewide AS state_share
    FROM site JOIN whole USING (state) WHERE neurologists > 0 QUALIFY rank <= 10"""

ADDRESS_KEY_NEAR_MISSES = f"""
    WITH numbered AS (SELECT *, regexp_extract(addr1, '^[0-9]+') AS house FROM silver_provider WHERE house != '')
    FROM (SELECT npi, a.address_key AS key_a, b.address_key AS key_b, {edits("a.address_key", "b.address_key")} AS edits
          FROM numbered a JOIN numbered b USING (npi, zip5, house) WHERE a.address_key < b.address_key)
    WHERE edits <= 4"""

PRACTICE_NETWORKS = f"""
    WITH RECURSIVE provider AS (SELECT DISTINCT npi AS node FROM silver_provider),
    star AS (SELECT npi, min(npi) OVER (PARTITION BY address_key) AS anchor FROM silver_provider),
    link AS (SELECT npi AS a, anchor AS b FROM star UNION SELECT anchor, npi FROM star),
    {build_connected_components_ctes("provider", "link")},
    network AS (
        SELECT root, count(DISTINCT npi) AS network_providers, count(DISTINCT address_key) AS network_sites
        FROM component JOIN silver_provider ON npi = node GROUP BY root)
    SELECT node AS npi, root AS network_id, network_providers, network_sites FROM component JOIN network USING (root)"""

COLLEAGUE_HOPS = f"""
    WITH RECURSIVE reached(npi, hops, neurologist_npi) USING KEY (npi) AS (
        SELECT DISTINCT npi, 0, npi FROM silver_provider WHERE npi IN {NEUROLOGISTS}
        UNION ALL
        SELECT other.npi, min(hops) + 1, min(nearest)
        FROM (SELECT address_key, min(hops) AS hops, min(neurologist_npi) AS nearest
              FROM reached JOIN silver_provider USING (npi) GROUP BY address_key)
        JOIN silver_provider other USING (address_key)
        WHERE other.npi NOT IN (SELECT npi FROM recurring.reached) GROUP BY other.npi)
    FROM (SELECT DISTINCT npi FROM silver_provider) LEFT JOIN reached USING (npi)"""
