"""Tests for physical plan properties that determine how jobs scale."""

import re

import pytest
from pyspark.sql import SparkSession

from caregrid.catalog import QUERIES
from tests.support import get_data_dir, get_physical_plan


def get_query_plan(spark: SparkSession, name: str) -> str:
    return get_physical_plan(QUERIES[name](spark, get_data_dir("sf0.001")))


@pytest.mark.parametrize(
    "name",
    ["harmonise_feed", "validate_geocodes", "flatten_losses", "union_provider_sources"],
)
def test_row_level_jobs_do_not_shuffle(spark, name):
    assert "Exchange" not in get_query_plan(spark, name)


def test_unwrapping_large_pages_does_not_shuffle(large_spark):
    assert "Exchange" not in get_query_plan(large_spark, "unwrap_registry_pages")


def test_provider_lookup_pushes_filter_down_to_both_scans(spark):
    assert (
        get_query_plan(spark, "provider_lookup").count("EqualTo(number,8000000001)")
        == 2
    )


def test_provider_listing_pushes_down_filters_and_prunes_columns(spark):
    plan = get_query_plan(spark, "provider_listing")
    assert "In(state, [MA,RI])" in plan and "EqualTo(address_purpose,LOCATION)" in plan
    assert not re.search("ReadSchema.*(specialty|address_2)", plan)


def test_unused_nested_fields_are_pruned(spark):
    assert not re.search(
        "ReadSchema.*(addresses|organization_name)",
        get_query_plan(spark, "latest_registry_record"),
    )


def test_single_search_pushes_down_latitude_filter(spark):
    assert "GreaterThanOrEqual(lat,41.6" in get_query_plan(spark, "nearest_page")


@pytest.mark.parametrize(
    "name",
    ["directory_order", "nearest_page", "location_history", "top_practice_sites"],
)
def test_ordered_queries_avoid_single_partition_shuffle(large_spark, name):
    assert "SinglePartition" not in get_query_plan(large_spark, name)


def test_small_term_set_is_broadcast_at_any_threshold_unless_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "BroadcastHashJoin" in get_query_plan(session, "text_search_batch")
    assert "BroadcastHashJoin" not in get_query_plan(session, "provider_listing")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" not in get_query_plan(session, "text_search_batch")


def test_shallow_pagination_uses_per_partition_top_k(large_spark):
    assert "TakeOrderedAndProject" in get_query_plan(large_spark, "nearest_page")
