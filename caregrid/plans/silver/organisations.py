"""Enrich directory rows with hospital or practice names from the registry's organisations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from caregrid.functions.address import standardize_address
from caregrid.operators.joins import skew_join
from caregrid.operators.ranking import first_per_key
from caregrid.plans.registry.records import PRACTICE_ADDRESSES
from caregrid.sources.scratch import store


def get_current_organisations(records: DataFrame) -> DataFrame:
    """Return ``npi``, ``name`` and practice ``sites`` for each NPI whose latest record is a named organisation."""
    name_expr = "if(upper(trim(enumeration_type)) = 'NPI-2', nullif(trim(basic.organization_name), ''), NULL)"
    recency_columns = ["last_updated", "delivered_at", "record_id"]
    # An individual's record is needed only to supersede older ones, so exclude its addresses from the shuffle.
    versions = records.filter("number IS NOT NULL").selectExpr(
        "number AS npi",
        *recency_columns,
        f"{name_expr} AS name",
        f"if({name_expr} IS NULL, NULL, {PRACTICE_ADDRESSES}) AS sites",
    )
    return (
        first_per_key(versions, ["npi"], [desc(column) for column in recency_columns])
        .filter("name IS NOT NULL")
        .drop(*recency_columns)
    )


def add_organisations(silver: DataFrame, records: DataFrame) -> DataFrame:
    """Return each directory row's ``org_name``, its ``origin``, and the count of ``organisations`` at the address.

    Organisations use their own name (origin ``own``). Other providers get the most common organisation name
    at their address (``site``), with ties broken by ascending name. Without either, the origin is ``none``.
    """
    organisations = store(get_current_organisations(records))
    org_addresses = organisations.selectExpr("npi", "name", "inline(sites)").filter(
        "address_1 IS NOT NULL"
    )
    by_address_and_name = org_addresses.groupBy(
        standardize_address()["address_key"].alias("address_key"), "name"
    )
    name_counts_by_address = by_address_and_name.agg(
        expr("count(DISTINCT npi) AS bearers")
    ).groupBy("address_key")
    sites = name_counts_by_address.agg(
        expr("min(struct(-bearers, name)).name AS site_name"),
        expr("sum(bearers) AS size"),
    )

    directory_keys = silver.select("npi", "address_key")
    with_sites = skew_join(directory_keys, store(sites), "address_key", "left")
    return skew_join(
        with_sites,
        organisations.drop("sites"),
        "npi",
        "left",
        sample_from=directory_keys,
    ).selectExpr(
        "npi",
        "address_key",
        "coalesce(name, site_name) AS org_name",
        "CASE WHEN name IS NOT NULL THEN 'own' WHEN site_name IS NOT NULL THEN 'site' ELSE 'none' END AS origin",
        "zeroifnull(size) AS organisations",
    )
