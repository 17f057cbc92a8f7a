"""DuckDB SQL fragments shared by the ``sql`` modules. They favour readability over speed and use no job code."""

NEUROLOGY_CODE = "'2084N0400X'"
LOAD_TIME = "TIMESTAMP '2025-07-01'"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def strip(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def term(expr: str) -> str:
    """Return SQL that normalises query text into a trimmed, lowercase search term."""
    return "lower(" + strip(f"coalesce({expr}, '')") + ")"


def normalise_address_text(expr: str) -> str:
    """Return SQL that normalises a street line or city."""
    return upper_trim(f"replace(regexp_replace({expr}, '[.,]', '', 'g'), '#', ' ')")


def upper_trim(expr: str) -> str:
    """Return SQL that trims spaces and uppercases. Expands sharp s to SS, which DuckDB's ``upper`` does not do."""
    return f"upper(replace(trim({expr}, ' '), 'ß', 'SS'))"


def zip5(expr: str) -> str:
    """Return SQL that extracts the five-character ZIP code from a postal code."""
    return f"left(trim({expr}, ' '), 5)"


def located(alias: str) -> str:
    """Return a SQL predicate that checks whether a row has valid coordinates.

    Parquet statistics exclude NaN, so a range check alone could let NaN values through.
    """
    in_range = f"{alias}.lat BETWEEN -90 AND 90 AND {alias}.lon BETWEEN -180 AND 180"
    return f"coalesce(isfinite({alias}.lat::DOUBLE) AND isfinite({alias}.lon::DOUBLE) AND {in_range}, false)"


def miles(a: str, b: str) -> str:
    """Return SQL for the haversine distance in miles; null unless both rows have a valid ``lat`` and ``lon``."""
    return f"""(CASE WHEN {located(a)} AND {located(b)} THEN 2 * 3958.7613::DOUBLE * asin(least(1, sqrt(
        pow(sin(radians({b}.lat::DOUBLE - {a}.lat::DOUBLE) / 2), 2) + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.lon::DOUBLE - {a}.lon::DOUBLE) / 2), 2)))) END)"""


def is_within_radius(distance: str, radius: str = "radius") -> str:
    """Return a SQL predicate that checks whether a distance is non-null and within a radius.

    A null radius is unlimited; a NaN radius matches nothing.
    """
    return f"({distance} IS NOT NULL AND ({radius} IS NULL OR (NOT isnan({radius}) AND {distance} <= {radius})))"


def edits(a: str, b: str) -> str:
    """Return SQL for the character-level Levenshtein distance between two strings.

    DuckDB counts bytes, so the characters of non-ASCII pairs are first mapped to single bytes.
    """
    alphabet = f"list_distinct(string_split({a} || {b}, ''))"
    encoded = (
        f"array_to_string([chr(list_position(list_sort({alphabet}), c)) FOR c IN string_split({expr}, '')], '')"
        for expr in (a, b)
    )
    return f"""(CASE WHEN strlen({a} || {b}) = length({a} || {b}) THEN levenshtein({a}, {b})
                     ELSE levenshtein({", ".join(encoded)}) END)::INT"""


def build_connected_components_ctes(nodes: str, edges: str) -> str:
    """Build recursive CTEs that compute ``component(node, root)`` from ``nodes(node)`` and symmetric ``edges(a, b)``."""
    return f"""
    component(node, root) USING KEY (node) AS (
        SELECT node, node FROM {nodes}
        UNION ALL
        SELECT l.b, min(c.root) FROM component c JOIN {edges} l ON l.a = c.node
        JOIN recurring.component known ON known.node = l.b WHERE c.root < known.root GROUP BY l.b)"""


FULL_NAME = strip("concat(first_name, ' ', last_name)")
ADDRESS_KEY = f"concat({normalise_address_text('address_1')}, '|', {normalise_address_text('city')}, '|', {upper_trim('state')}, '|', {zip5('postal_code')})"
IS_NEUROLOGIST = f"coalesce(len([t FOR t IN taxonomies IF t.code = {NEUROLOGY_CODE} AND t['primary']]) > 0, false)"
NEUROLOGISTS = f"(SELECT number FROM stg_taxonomy WHERE taxonomy_code = {NEUROLOGY_CODE} AND is_primary)"
NEUROLOGIST_LOCATIONS_CTE = f"care AS (SELECT * FROM silver_provider s WHERE {located('s')} AND npi IN {NEUROLOGISTS})"
