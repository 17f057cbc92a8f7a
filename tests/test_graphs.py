"""Tests for connected components and shortest paths on graphs with long chains and high-degree hubs."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import collect_list

from caregrid.operators.graph import with_component
from caregrid.operators.paths import MAX_COMPONENT_ROWS, nearest_seed
from tests.support import (
    assert_rows_equal,
    find_connected_components,
    create_dataframe,
    collect_tuples,
)


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain_nodes = rng.sample(range(1000), 1000)
    star_edges = [(1000, leaf) for leaf in range(1001, 1600)]
    random_edges = [
        (rng.randrange(1600, 2000), rng.randrange(1600, 2000)) for _ in range(200)
    ]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *random_edges,
        *random_edges,
        (2000, 2000),
    ]
    components_df = with_component(
        spark.range(2002), "id", create_dataframe(spark, "a long, b long", edges)
    )
    actual = {
        frozenset(ids)
        for _, ids in collect_tuples(
            components_df.groupBy("component").agg(collect_list("id"))
        )
    }
    assert actual == find_connected_components(range(2002), edges)


def shortest_paths(memberships: list[tuple], seeds: list[str]) -> list[tuple]:
    edges = {
        (a, b)
        for (a, hub_a), (b, hub_b) in product(memberships, memberships)
        if hub_a == hub_b
    }
    best_paths = {node: (0, node) for node, _ in memberships if node in seeds}
    while True:
        previous_paths = dict(best_paths)
        for a, b in edges:
            if a in best_paths:
                candidate = (best_paths[a][0] + 1, best_paths[a][1])
                best_paths[b] = min(best_paths.get(b, candidate), candidate)
        if best_paths == previous_paths:
            return [(node, *path) for node, path in best_paths.items()]


@pytest.mark.parametrize(
    "length, part_rows",
    [(301, MAX_COMPONENT_ROWS), (11, 8)],
    ids=["small_parts", "a_large_part"],
)
def test_nearest_seed_finds_shortest_paths_and_breaks_ties_by_smallest_seed(
    spark, length, part_rows
):
    chain = [
        (f"chain{i + offset}", f"link{i}")
        for i in range(length - 1)
        for offset in (0, 1)
    ]
    large_hub = [(f"staff{i}", "hospital") for i in range(100)] + [
        ("chain1", "hospital")
    ]
    unreachable = [("castaway", "island"), ("friend", "island")]
    memberships = chain + large_hub + unreachable
    seeds = ["chain0", f"chain{length - 1}", "retired"]
    paths_df = nearest_seed(
        create_dataframe(spark, "node string, hub string", memberships),
        create_dataframe(spark, "node string", zip(seeds)),
        2,
        part_rows,
    )
    assert_rows_equal(paths_df, shortest_paths(memberships, seeds))
