"""Validation of addresses in external feeds against the provider directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, get, lit, posexplode

from caregrid.functions.address import clean_text, zip5
from caregrid.operators.joins import skew_join
from caregrid.plans.feeds.harmonise import harmonise_entries

# Columns that must match the directory for each verdict, ordered from strongest to weakest match.
MATCH_KEYS_BY_VERDICT = {
    "confirmed": ["npi", "zip5", "addr1"],
    "same_area": ["npi", "zip5"],
    "elsewhere": ["npi"],
}


def listed_address_verdicts(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify each feed entry that has an NPI by how closely its address matches the provider directory.

    The ``verdict`` is a key of :data:`MATCH_KEYS_BY_VERDICT`, or ``unknown_provider`` if the NPI is not found.
    """
    with_npi = feed.withColumn("registered", coalesce("npi", "number")).filter(
        "registered != ''"
    )
    entries = harmonise_entries(with_npi, "entry_id", "registered").select(
        "entry_id",
        col("registered").alias("npi"),
        zip5("zip").alias("zip5"),
        clean_text("addr1").alias("addr1"),
    )
    # Explode both sides into one join key per match level, so a single join covers all three levels.
    join_keys = array(*(array(*columns) for columns in MATCH_KEYS_BY_VERDICT.values()))
    provider_keys = silver.select(
        posexplode(join_keys).alias("level", "place")
    ).distinct()
    entry_keys = entries.select("entry_id", "npi", explode(join_keys).alias("place"))
    verdict = coalesce(
        get(lit(list(MATCH_KEYS_BY_VERDICT)), F.min("level")), lit("unknown_provider")
    )
    return (
        skew_join(entry_keys, provider_keys, "place", "left", growth=3)
        .groupBy("entry_id", "npi")
        .agg(verdict.alias("verdict"))
    )
