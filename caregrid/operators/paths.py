"""Multi-source shortest paths in a graph where nodes are adjacent if they share a hub."""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from caregrid.operators.graph import star_edges, with_component
from caregrid.operators.joins import skew_join, union_by_name
from caregrid.operators.partitioning import shuffle_partitions
from caregrid.operators.tasks import shipped
from caregrid.sources.scratch import store, store_with_metric

# Interval, in hops, at which the remaining graph is split into connected components.
HOPS_BETWEEN_SPLITS = 10
# Components with at most this many membership rows are fully traversed within a single task.
MAX_COMPONENT_ROWS = 500_000


def nearest_seed(
    memberships: DataFrame,
    seeds: DataFrame,
    split_interval: int = HOPS_BETWEEN_SPLITS,
    max_component_rows: int = MAX_COMPONENT_ROWS,
) -> DataFrame:
    """Return the nearest ``seed`` and its distance in ``hops`` for each reachable ``node``.
    Ties go to the smallest seed. ``seeds`` must be distinct.

    The breadth-first search (BFS) joins through ``hub``, so it never enumerates a hub's node pairs. Each iteration
    is materialised and drops visited memberships. A long chain would need one iteration per edge, so unreachable
    components are periodically pruned and small ones are completed with a local BFS.
    """
    layers = []
    unvisited = memberships
    reached = seeds.selectExpr("node", "node AS seed")
    for hops in count():
        marked = skew_join(unvisited, reached, "node", "left")
        if hops and hops % split_interval == 0:
            local_paths, marked = _search_small_components(
                store(marked), max_component_rows
            )
            layers = [
                store(
                    union_by_name(
                        *layers, local_paths.withColumn("hops", col("hops") + hops)
                    ).distinct()
                )
            ]
        marked, frontier_count = store_with_metric(marked, "count(seed)")
        frontier = marked.filter("seed IS NOT NULL")
        layers.append(frontier.selectExpr("node", f"{hops} AS hops", "seed"))
        if not frontier_count:
            return union_by_name(*layers).distinct()
        unvisited = marked.filter("seed IS NULL").drop("seed")
        hubs = frontier.groupBy("hub").agg(expr("min(seed) AS seed"))
        reached = (
            skew_join(unvisited, hubs, "hub")
            .groupBy("node")
            .agg(expr("min(seed) AS seed"))
        )


def _search_small_components(
    marked: DataFrame, max_component_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return shortest paths from the frontier in small components, and the memberships of large reachable ones."""
    labelled = with_component(marked, "node", star_edges(marked))
    components = labelled.groupBy("component").agg(
        expr("count(*) AS size"), expr("count(seed) > 0 AS reachable")
    )
    reachable, row_count = store_with_metric(
        skew_join(labelled, components.filter("reachable"), "component")
    )
    num_buckets = max(
        shuffle_partitions(marked.sparkSession), row_count // max_component_rows
    )
    small = reachable.filter(f"size <= {max_component_rows}").withColumn(
        "bundle", expr(f"pmod(xxhash64(component), {num_buckets})")
    )
    node_type = dict(marked.dtypes)["node"]
    local_paths = small.groupBy("bundle").applyInArrow(
        _local_bfs, f"node {node_type}, hops int, seed {node_type}"
    )
    return local_paths, reachable.filter(f"size > {max_component_rows}").select(
        marked.columns
    )


@shipped
def _local_bfs(marked: pa.Table) -> pa.Table:
    hubs_by_node = defaultdict(list)
    nodes_by_hub = defaultdict(list)
    frontier = {}
    for node, hub, seed in zip(
        *(marked[name].to_pylist() for name in ("node", "hub", "seed")), strict=True
    ):
        hubs_by_node[node].append(hub)
        nodes_by_hub[hub].append(node)
        if seed is not None:
            frontier[node] = seed
    # The queue stays sorted by (hops, seed), so the first path to reach a node is optimal.
    queue = [(node, 0, frontier[node]) for node in sorted(frontier, key=frontier.get)]
    visited = set(frontier)
    for node, hops, seed in queue:
        for hub in hubs_by_node[node]:
            discovered = set(nodes_by_hub.pop(hub, ())) - visited
            visited |= discovered
            queue.extend((neighbour, hops + 1, seed) for neighbour in discovered)
    schema = pa.schema(
        {"node": marked["node"].type, "hops": pa.int32(), "seed": marked["seed"].type}
    )
    return pa.table(list(zip(*queue, strict=True)), schema=schema)
