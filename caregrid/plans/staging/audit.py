"""Audit and profiling queries for the staging tables. All string comparisons are exact."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, lit

from caregrid.defaults import HOME_STATE, NEUROLOGY_CODE
from caregrid.functions.identifiers import number_status
from caregrid.functions.specialty import is_primary_specialty
from caregrid.operators.joins import skew_join, union_by_name
from caregrid.operators.partitioning import repartition_if_small


def get_specialists(taxonomy: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """Return the distinct ``npi`` values of providers whose primary specialty is ``code``."""
    return (
        taxonomy.filter(is_primary_specialty(code))
        .selectExpr("number AS npi")
        .distinct()
    )


def build_consistency_report(
    taxonomy: DataFrame, address: DataFrame, state: str = HOME_STATE
) -> DataFrame:
    """Return metrics on referential integrity between the tables and whether every provider practises in ``state``.

    Join cardinality is computed by multiplying the row counts per provider number, without running the join.
    """
    combined = union_by_name(
        taxonomy.selectExpr("number", "true AS is_taxonomy"),
        address.select(
            "number", col("state").eqNullSafe(state).alias("at_home"), "address_purpose"
        ),
    )
    counts_by_provider = combined.groupBy("number").agg(
        expr("count(is_taxonomy) AS taxonomies"),
        expr("count(at_home) AS addresses"),
        expr("count_if(at_home) AS homes"),
        expr("count_if(at_home AND address_purpose = 'LOCATION') AS practices"),
    )
    metrics = {
        "taxonomy_rows": "sum(taxonomies)",
        "address_rows": "sum(addresses)",
        "joined_rows": "sum(taxonomies * addresses)",
        "providers": "count_if(taxonomies > 0)",
        "providers_without_address": "count_if(addresses = 0)",
        f"providers_without_{state.lower()}": "count_if(taxonomies > 0 AND homes = 0)",
        f"providers_{state.lower()}_without_practice": "count_if(taxonomies > 0 AND homes > 0 AND practices = 0)",
        "numbers_without_taxonomy": "count_if(taxonomies = 0)",
    }
    totals = counts_by_provider.agg(
        *(
            expr(f"coalesce({metric}, 0)").alias(name)
            for name, metric in metrics.items()
        )
    )
    state_count = (
        address.select("state")
        .distinct()
        .selectExpr("'distinct_states' AS metric", "count(*) AS value")
    )
    return totals.unpivot([], None, "metric", "value").union(state_count)


def get_provider_rows(
    taxonomy: DataFrame, address: DataFrame, number: str
) -> DataFrame:
    """Join one provider's specialties to its addresses. The filter is pushed down to both scans."""
    provider_filter = col("number") == str(number)
    joined = skew_join(
        repartition_if_small(address.filter(provider_filter)),
        taxonomy.filter(provider_filter),
        "number",
    )
    return joined.select(
        *taxonomy.columns, *(name for name in address.columns if name != "number")
    )


def summarise_states(address: DataFrame, home_state: str = HOME_STATE) -> DataFrame:
    """Count addresses, providers, practising providers and providers also in ``home_state`` per state value."""
    home_providers = (
        address.filter(col("state") == home_state)
        .selectExpr("number", "true AS at_home")
        .distinct()
    )
    providers = (
        skew_join(
            address.select("number", "state", "address_purpose"),
            home_providers,
            "number",
            "left",
        )
        .groupBy("state", "number", "at_home")
        .agg(
            expr("count(*) AS addresses"),
            expr("bool_or(address_purpose = 'LOCATION') AS practises"),
        )
    )
    return providers.groupBy("state").agg(
        expr("sum(addresses) AS address_rows"),
        expr("count(*) AS providers"),
        expr("count_if(practises) AS practising_providers"),
        count("at_home").alias(f"providers_also_in_{home_state.lower()}"),
    )


def find_out_of_state_providers(
    taxonomy: DataFrame, address: DataFrame, state: str = HOME_STATE
) -> DataFrame:
    """Return the ``number`` of every taxonomy row whose provider has no address of any kind in ``state``."""
    in_state_providers = (
        address.filter(col("state") == state).select("number").distinct()
    )
    return skew_join(
        taxonomy.select("number"), in_state_providers, "number", "left_anti"
    )


def find_primary_specialty_anomalies(taxonomy: DataFrame) -> DataFrame:
    """Find providers with no primary specialty (dropped in bronze) or with several (deduplicated in bronze)."""
    # Wrap the code in a struct so that collect_set keeps null as a distinct value.
    providers = taxonomy.groupBy("number").agg(
        expr(
            "collect_set(if(is_primary, struct(taxonomy_code), NULL)).taxonomy_code AS codes"
        ),
        bool_or(col("taxonomy_code").eqNullSafe(NEUROLOGY_CODE)).alias("has_neurology"),
    )
    return providers.filter("size(codes) != 1").selectExpr(
        "number",
        "if(size(codes) = 0, 'no_primary', 'several_primary') AS problem",
        "size(codes) AS primary_count",
        "sort_array(array_compact(codes)) AS primary_codes",
        "has_neurology",
    )


def build_provider_profiles(taxonomy: DataFrame, address: DataFrame) -> DataFrame:
    """Return one row per provider in either table, summarising its specialties and practice locations."""
    distinct_addresses = address.groupBy(
        "number", "address_purpose", "address_1", "postal_code"
    ).agg(expr("collect_set(if(address_purpose = 'LOCATION', state, NULL)) AS states"))
    # An address with several states explodes into several rows; only the first counts as a location.
    combined = union_by_name(
        taxonomy.select(
            "number", "taxonomy_code", is_primary_specialty().alias("is_neurologist")
        ),
        distinct_addresses.selectExpr(
            "number", "address_purpose", "posexplode_outer(states) AS (repeat, state)"
        ),
    )
    return combined.groupBy("number").agg(
        expr("sort_array(collect_set(taxonomy_code)) AS taxonomy_codes"),
        expr("count_if(is_neurologist) > 0 AS is_neurologist"),
        expr(
            "count_if(address_purpose = 'LOCATION' AND coalesce(repeat, 0) = 0) AS locations"
        ),
        expr("count_if(address_purpose = 'MAILING') AS mailing_addresses"),
        expr("sort_array(collect_set(state)) AS practice_states"),
    )


def count_providers_by_specialty(taxonomy: DataFrame, address: DataFrame) -> DataFrame:
    """Count distinct practising providers per primary specialty by city, by state and overall."""
    codes = (
        taxonomy.filter("is_primary AND taxonomy_code IS NOT NULL")
        .select("number", "taxonomy_code")
        .distinct()
    )
    practices = address.filter("address_purpose = 'LOCATION'").select(
        "number", "state", "city"
    )
    dimensions = ["taxonomy_code", "state", "city"]
    grouped = skew_join(practices, codes, "number").groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    )
    counts = grouped.agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level"
        ),
        expr("count(DISTINCT number) AS providers"),
    )
    return counts.select("level", *dimensions, "providers")


def audit_provider_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each table's ``number`` column and count rows and distinct numbers per table and ``status``."""
    numbers = union_by_name(
        *(
            df.select(lit(name).alias("table_name"), "number")
            for name, df in tables.items()
        )
    )
    checked = (
        numbers.groupBy("table_name", "number")
        .count()
        .withColumn("status", number_status("number"))
    )
    return checked.groupBy("table_name", "status").agg(
        expr("sum(count) AS row_count"), expr("count(*) AS numbers")
    )
