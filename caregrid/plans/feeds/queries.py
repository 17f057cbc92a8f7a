"""External directory feed jobs that run on a folder of tables. All writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caregrid.operators.partitioning import repartition_if_small
from caregrid.plans.feeds import duplicates, linkage
from caregrid.plans.feeds.accuracy import listed_address_verdicts
from caregrid.plans.feeds.harmonise import (
    TEXT_FIELDS,
    union_address_sources,
    parse_feed_documents,
    harmonise_entries,
)
from caregrid.plans.feeds.reviews import add_review_stats
from caregrid.sources.scratch import scratch_path
from caregrid.sources.tables import read_table, read_tables
from caregrid.sources.versioned import VersionedTable


def harmonise_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Map feed entries to a common schema, including display name and address."""
    return harmonise_entries(read_table(spark, folder, "provider_feed"), "entry_id")


def unwrap_feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Extract entries from JSON provider lists, quarantining malformed documents."""
    table = VersionedTable(spark, scratch_path(spark, "document-entries"))
    table.publish(
        parse_feed_documents(
            repartition_if_small(read_table(spark, folder, "feed_documents"))
        )
    )
    return table.read().select("document_id", "pos", "id", "name", *TEXT_FIELDS)


def union_provider_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union the addresses from the staging table, the provider directory and the feed."""
    return union_address_sources(
        *read_tables(spark, folder, "stg_address", "silver_provider", "provider_feed")
    )


def feed_address_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the address of each feed entry that has an NPI against the provider directory."""
    return listed_address_verdicts(
        *read_tables(spark, folder, "provider_feed", "silver_provider")
    )


def feed_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster duplicate provider entries by shared ID or by matching name and address."""
    return duplicates.cluster_entries(
        harmonise_entries(
            read_table(spark, folder, "provider_feed"), "entry_id", "listed_at"
        )
    )


def approx_similar_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate entries, such as those differing only by a title, typo or street suffix."""
    return duplicates.find_similar_entries(harmonise_feed(spark, folder))


def learned_feed_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Score candidate matches between entries and providers, holding out every fifth entry from training."""
    pairs, silver = read_tables(spark, folder, "match_labels", "silver_provider")
    return linkage.score_pairs(
        pairs, harmonise_feed(spark, folder), silver, expr("entry_id % 5 = 0")
    )


def review_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each directory row with the public review count and mean rating for its provider and site."""
    return add_review_stats(*read_tables(spark, folder, "silver_provider", "reviews"))
