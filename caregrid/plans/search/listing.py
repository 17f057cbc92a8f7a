"""Build the base directory listing of provider names and practice addresses in the served states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from caregrid.defaults import MAX_PAGE_SIZE, SERVED_STATES
from caregrid.functions.text import alphabetical_sort_key, folded, full_name
from caregrid.operators.joins import skew_join
from caregrid.operators.ranking import number_rows

NAME_COLUMNS = ["first_name", "last_name"]
ADDRESS_COLUMNS = ["address_1", "city", "state", "postal_code"]


def _join_provider_names(taxonomy: DataFrame, practices: DataFrame) -> DataFrame:
    return skew_join(
        practices.select("number", *ADDRESS_COLUMNS),
        taxonomy.select("number", *NAME_COLUMNS).distinct(),
        "number",
    )


def _filter_practice_addresses(address: DataFrame, states: Sequence[str]) -> DataFrame:
    return address.filter(col("state").isin(*states)).filter(
        "address_purpose = 'LOCATION'"
    )


def build_base_listing(
    taxonomy: DataFrame, address: DataFrame, states: Sequence[str] = SERVED_STATES
) -> DataFrame:
    """Return one entry per name and address. Provider numbers are omitted, so providers sharing both are merged."""
    entries = (
        _join_provider_names(taxonomy, _filter_practice_addresses(address, states))
        .select(*NAME_COLUMNS, *ADDRESS_COLUMNS)
        .distinct()
    )
    return entries.withColumn("name", full_name()).selectExpr(
        "name", "address_1 AS addr1", "city", "state", "postal_code AS zip"
    )


def build_case_insensitive_listing(
    taxonomy: DataFrame, address: DataFrame, states: Sequence[str] = SERVED_STATES
) -> DataFrame:
    """Build the base listing ignoring case and trailing spaces, counting each entry's variants in ``spellings``."""
    is_served_practice = folded("state").isin(*(state.lower() for state in states)) & (
        folded("address_purpose") == "location"
    )
    taxonomy, practices = (
        df.withColumn("number", folded("number"))
        for df in (taxonomy, address.filter(is_served_practice))
    )
    spellings = (
        _join_provider_names(taxonomy, practices)
        .select(*NAME_COLUMNS, *ADDRESS_COLUMNS)
        .distinct()
    )
    return spellings.groupBy(
        *(folded(name).alias(name) for name in NAME_COLUMNS + ADDRESS_COLUMNS)
    ).agg(expr("count(*) AS spellings"))


def find_merged_namesakes(
    taxonomy: DataFrame, address: DataFrame, states: Sequence[str] = SERVED_STATES
) -> DataFrame:
    """Find base listing entries with non-null first and last names that map to multiple provider numbers."""
    provider_entries = _join_provider_names(
        taxonomy.dropna(subset=NAME_COLUMNS),
        _filter_practice_addresses(address, states),
    ).distinct()
    entries = provider_entries.groupBy(*NAME_COLUMNS, *ADDRESS_COLUMNS).agg(
        expr("count(*) AS providers"),
        expr("min(number) AS first_number"),
        expr("max(number) AS last_number"),
    )
    return entries.filter("providers > 1")


def paginate_alphabetically(
    entries: DataFrame, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Assign each harmonised entry a ``rank`` and ``page_number``, sorted globally by city and name."""
    sort_keys = [
        alphabetical_sort_key("city"),
        alphabetical_sort_key("name"),
        "entry_id",
    ]
    numbered = number_rows(entries.select("entry_id", "city", "name"), sort_keys).rows
    return numbered.selectExpr(
        "entry_id",
        "city",
        "name",
        "position + 1 AS rank",
        f"position DIV {page_size} + 1 AS page_number",
    )
