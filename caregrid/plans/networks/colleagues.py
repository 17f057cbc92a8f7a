"""Graph analysis of providers linked by shared addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caregrid.operators.graph import star_edges, with_component
from caregrid.operators.joins import skew_join
from caregrid.operators.paths import nearest_seed


def _build_provider_address_edges(silver: DataFrame) -> DataFrame:
    return silver.selectExpr("npi AS node", "address_key AS hub")


def find_provider_networks(silver: DataFrame) -> DataFrame:
    """Return each provider's connected component in the shared-address graph, identified by its minimum ``npi``."""
    labelled = with_component(
        silver.select("npi", "address_key"),
        "npi",
        star_edges(_build_provider_address_edges(silver)),
    )
    providers = labelled.select("npi", "component").distinct()
    network_sizes = providers.groupBy("component").agg(
        expr("min(npi) AS network_id"), expr("count(*) AS network_providers")
    )
    site_counts = labelled.groupBy("component").agg(
        expr("count(DISTINCT address_key) AS network_sites")
    )
    return skew_join(
        providers,
        network_sizes.join(site_counts, "component"),
        "component",
        sample_from=labelled,
    ).drop("component")


def find_referral_paths(silver: DataFrame, neurologists: DataFrame) -> DataFrame:
    """Return each provider's nearest neurologist in the graph and the number of ``hops``, or nulls if unreachable."""
    paths = nearest_seed(
        _build_provider_address_edges(silver), neurologists.selectExpr("npi AS node")
    )
    return (
        silver.select("npi")
        .distinct()
        .join(paths.toDF("npi", "hops", "neurologist_npi"), "npi", "left")
    )
