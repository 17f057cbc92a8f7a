"""Duplicate provider detection for external directory feeds. Both functions expect harmonised entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from caregrid.functions.address import clean_text, zip5
from caregrid.functions.text import search_text
from caregrid.operators.graph import star_edges, with_component
from caregrid.operators.joins import skew_join
from caregrid.operators.similarity import similar_texts
from caregrid.sources.scratch import store


def cluster_entries(entries: DataFrame) -> DataFrame:
    """Cluster entries transitively by matching ID or by matching name, street and ZIP code.

    ``cluster_id`` is the cluster's smallest ``entry_id``; ``is_survivor`` flags its most recently listed entry.
    """
    name_address_key = array(clean_text("name"), clean_text("addr1"), zip5("zip"))
    keyed = store(
        entries.select(
            "entry_id", "listed_at", array(array("id"), name_address_key).alias("hubs")
        )
    )
    memberships = keyed.selectExpr("entry_id AS node", "explode(hubs) AS hub").filter(
        "NOT array_contains(hub, '')"
    )
    labelled = with_component(keyed.drop("hubs"), "entry_id", star_edges(memberships))
    clusters = labelled.groupBy("component").agg(
        expr("min(entry_id) AS cluster_id"),
        expr("count(*) AS cluster_size"),
        expr("max(struct(listed_at, entry_id)).entry_id AS survivor"),
    )
    return skew_join(labelled, clusters, "component").selectExpr(
        "entry_id", "cluster_id", "cluster_size", "entry_id = survivor AS is_survivor"
    )


def find_similar_entries(entries: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find near-duplicate pairs by name, street and city, after dropping unnamed entries and exact duplicates."""
    grouped = entries.filter("name != ''").groupBy(
        search_text("name", "addr1", "city").alias("text")
    )
    pairs = similar_texts(store(grouped.agg(expr("min(entry_id) AS id"))), threshold)
    return pairs.toDF("entry_a", "entry_b", "similarity")
