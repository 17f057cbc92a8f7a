"""Tests for joins, row numbering and pagination on skewed data, where one key holds a third of the rows."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from caregrid.operators.joins import group_join, probe_join, skew_join, sparse_join
from caregrid.operators.paging import BAND_ROWS, Pager
from caregrid.operators.ranking import (
    EARLY_LIMIT,
    number_rows,
    top_per_key,
    with_previous,
)
from caregrid.sources.scratch import store
from tests.support import (
    as_if_large,
    assert_rows_equal,
    create_dataframe,
    jobs_started,
    get_physical_plan,
    collect_tuples,
)

ROWS = [(0 if i % 3 == 0 else i % 40, i * 7 % 600) for i in range(600)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large_spark, how):
    df = create_dataframe(
        large_spark,
        "key int, value int",
        [*ROWS, *[(None, 1)] * 200, *[(99, 1)] * 200, *[(0, 1)] * 50],
    )
    lookup_df = create_dataframe(
        large_spark,
        "key int, label string",
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (77, "e")],
    )
    salted_df = skew_join(df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows_equal(salted_df, collect_tuples(df.join(lookup_df, "key", how)))


def test_salting_distributes_hot_key_across_partitions(spark):
    with as_if_large(spark, partitions=16) as session:
        df = session.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
        joined_df = skew_join(df, session.range(30_000).toDF("key"), "key")
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 16


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    df = spark.range(10**6)
    lookup_df = spark.range(1000)
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_join(df, lookup_df, "id", "left")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_join(df, lookup_df, "id", "left", growth=10**6)
    )
    assert "Broadcast" not in get_physical_plan(
        skew_join(df, spark.range(10**9), "id", "left")
    )


def test_highly_compressed_large_lookup_is_not_broadcast(spark):
    lookup_df = store(
        spark.range(20_000).selectExpr("id", "repeat('x', 20000) AS text")
    )
    for join_fn in (skew_join, probe_join):
        assert "Broadcast" not in get_physical_plan(
            join_fn(spark.range(10**6), lookup_df, "id")
        )


def test_probe_join_does_not_broadcast_when_disabled_in_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in get_physical_plan(
        probe_join(session.range(1000), session.range(10), "id")
    )


def test_table_is_sampled_once_per_join_key(large_spark):
    df = store(create_dataframe(large_spark, "key int, value int", ROWS))
    skew_join(df, large_spark.range(5).toDF("key"), "key")
    with jobs_started(large_spark) as job_ids:
        second_join_df = skew_join(df, large_spark.range(9).toDF("key"), "key", "left")
    assert not job_ids
    assert "_salt" in get_physical_plan(second_join_df)


def test_group_join_distributes_large_groups_across_partitions(spark):
    with as_if_large(spark, partitions=16) as session:
        df = session.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
        joined_df = group_join(df, df.groupBy("key").count(), "key", "count")
        partition_stats = collect_tuples(
            joined_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("count"))
        )
    assert sum(total for *_, total in partition_stats) == 10_000**2 + 20_000
    assert max(size for _, size, _ in partition_stats) < 2 * 30_000 / 16


def test_skew_join_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(10**6).selectExpr("id % 3 AS key", "id"),
        ["key"],
        ["id"],
        EARLY_LIMIT,
    )
    assert re.search(
        rf"row_number\(\), {EARLY_LIMIT}, Partial", get_physical_plan(top_df)
    )


def test_rows_are_numbered_across_partitions(large_spark):
    numbered = number_rows(
        create_dataframe(large_spark, "key int, value int", ROWS), ["key", "value"]
    )
    assert numbered.total == len(ROWS)
    assert_rows_equal(
        numbered.rows, [(*row, position) for position, row in enumerate(sorted(ROWS))]
    )


def test_with_previous_finds_preceding_row_across_partitions(large_spark):
    lagged_df = with_previous(
        create_dataframe(large_spark, "key int, value int", ROWS), ["key"], ["value"]
    )
    expected = [
        (*row, previous[1])
        for previous, row in pairwise(sorted(ROWS))
        if previous[0] == row[0]
    ]
    assert_rows_equal(lagged_df.select("key", "value", "previous.value"), expected)


@pytest.mark.parametrize(
    "band_rows",
    [5, BAND_ROWS],
    ids=["bands_sorted_by_many_tasks", "bands_sorted_by_one"],
)
def test_pages_match_slices_of_sorted_rows(spark, band_rows):
    values_by_key = {0: range(0, 7500, 3), 1: range(10), 2: []}
    page_requests = [
        (0, 0, 1),
        (0, 995, 10),
        (0, 1000, 1000),
        (0, 2490, 1000),
        (1, 3, 2),
        (1, 2**31 - 1, 1000),
        (2, 0, 5),
    ]
    df = create_dataframe(
        spark,
        "key int, value int",
        [(key, value) for key, values in values_by_key.items() for value in values],
    )
    df = df.withColumn("band", expr("least(value DIV 100, 50)"))
    requests_df = create_dataframe(
        spark, "key int, page_offset int, page_limit int", page_requests
    )
    pager = Pager.locate(df, requests_df, "key", {"band": "band"})

    expected = [
        (key, offset, rank, value, len(values_by_key[key]))
        for key, offset, limit in page_requests
        for rank, value in enumerate(
            values_by_key[key][offset : offset + limit], offset + 1
        )
    ]
    assert_rows_equal(
        pager.cut(df, ["value"], band_rows).select(
            "key", "page_offset", "rank", "value", "total"
        ),
        expected,
    )
    assert_rows_equal(
        pager.totals(),
        [(*request, len(values_by_key[request[0]])) for request in page_requests],
    )


@pytest.mark.parametrize("words", [1, 2**10])
def test_sparse_join_matches_plain_join_even_with_saturated_filter(
    large_spark, monkeypatch, words
):
    monkeypatch.setattr("caregrid.operators.joins.FILTER_WORDS", words)
    df = create_dataframe(
        large_spark,
        "key long, own long",
        [(None, -1), *((i % 150, i) for i in range(300))],
    )
    lookup_df = create_dataframe(
        large_spark,
        "key long, other long",
        [(None, 0), (3, -3), *((key, key) for key in range(0, 200, 3))],
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_rows_equal(
            sparse_join(df, lookup_df, "key", how),
            collect_tuples(df.join(lookup_df, "key", how)),
        )
