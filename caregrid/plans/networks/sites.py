"""Rank practice sites by size and detect near-duplicate addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from caregrid.functions.address import house_number
from caregrid.operators.edits import edit_distance_pairs
from caregrid.operators.joins import skew_join
from caregrid.operators.ranking import top_per_key


def get_largest_sites(
    silver: DataFrame, neurologists: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's top sites by count of ``neurologists`` (unique on ``npi``), with their statewide share."""
    neurologist_flags = neurologists.selectExpr("npi", "true AS is_neurologist")
    # Silver has one row per provider and address, so a site's row count equals its provider count.
    providers = skew_join(
        silver.select("npi", "state", "address_key"), neurologist_flags, "npi", "left"
    )
    site_counts = providers.groupBy("state", "address_key").agg(
        expr("count(is_neurologist) AS neurologists"), expr("count(*) AS providers")
    )
    order_by = [desc("neurologists"), desc("providers"), "address_key"]
    state_totals = (
        providers.filter("is_neurologist")
        .groupBy("state")
        .agg(expr("count(DISTINCT npi) AS statewide"))
    )
    top_sites = top_per_key(
        site_counts.filter("neurologists > 0"), ["state"], order_by, top_n
    ).join(state_totals, "state")
    return top_sites.selectExpr(
        "state",
        "rank",
        "address_key",
        "neurologists",
        "providers",
        "neurologists / statewide AS state_share",
    )


def find_similar_address_keys(silver: DataFrame, max_edits: int = 4) -> DataFrame:
    """Return address key pairs within ``max_edits`` edits, blocking on provider, postal area and house number."""
    with_house_number = silver.withColumn("house", house_number("addr1")).filter(
        "house != ''"
    )
    candidates = with_house_number.selectExpr(
        "struct(npi, zip5, house) AS block", "address_key AS text"
    )
    return edit_distance_pairs(candidates, max_edits).selectExpr(
        "block.npi", "text_a AS key_a", "text_b AS key_b", "edits"
    )
