"""Connected components. Each iteration is materialised, so losing an executor recomputes only one iteration."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from caregrid.operators.joins import group_join, skew_join
from caregrid.operators.tasks import shipped
from caregrid.sources.scratch import keeps_only_its_result, store, store_with_metric

# Number of Arrow batches a task contracts at a time (one million edges at the default batch size).
MAX_BUFFERED_BATCHES = 100


def star_edges(memberships: DataFrame) -> DataFrame:
    """Return edges from each ``node`` in a ``hub`` to the hub's minimum node, avoiding all-pairs edges."""
    hubs_df = memberships.groupBy("hub").agg(
        *map(expr, ("min(node) AS b", "max(node) AS last", "count(*) AS rows"))
    )
    return group_join(
        memberships, hubs_df.filter("b < last").drop("last"), "hub", "rows"
    ).selectExpr("node AS a", "b")


@keeps_only_its_result
def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each node's connected component in ``edges`` (``a``, ``b``).

    Each iteration merges every node with a neighbour, as in Boruvka's algorithm, and relabels the edges
    between the merged groups. The graph shrinks geometrically, so even a long chain converges in a logarithmic
    number of iterations, and a high-degree node costs only a ``min`` with map-side aggregation. Before each
    iteration, every task contracts its local edges into stars, which merge fully in a single iteration.
    """
    mappings = []
    edges, num_edges = store_with_metric(_contract_to_stars(edges))
    while num_edges:
        mappings.append(store(_merge_neighbours(edges, seed=len(mappings))))
        relabelled_df = _relabel(
            _relabel(edges, "a", mappings[-1]), "b", mappings[-1], sample_from=edges
        )
        edges, num_edges = store_with_metric(_contract_to_stars(relabelled_df))

    labelled_df = rows.withColumn("component", col(node))
    if not mappings:
        return labelled_df
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = _relabel(mapping_df, "label", labels_df)
    return _relabel(labelled_df, "component", labels_df)


@shipped
def star_forest(a: pa.Array, b: pa.Array) -> list[pa.Array]:
    """Return the endpoints of a minimal edge set linking each node directly to its component's root."""
    nodes = pa.concat_arrays([a, b]).dictionary_encode()
    node_ids = np.arange(len(nodes.dictionary))
    parents, endpoints = node_ids.copy(), nodes.indices.to_numpy().reshape(2, len(a))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return [
        nodes.dictionary.take(indices[parents != node_ids])
        for indices in (node_ids, parents)
    ]


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffered_batches in batched(batches, MAX_BUFFERED_BATCHES):
            yield pa.record_batch(
                star_forest(*pa.concat_batches(buffered_batches).columns),
                names=["a", "b"],
            )

    normalised_df = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    # The rebalance hint co-locates each node's edges but still splits skewed partitions.
    return normalised_df.hint("rebalance", "a").mapInArrow(
        contract_partition, normalised_df.schema
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a nearby node as its ``label``, so that neighbours tend to share a label.

    Each node points to its neighbour with the lowest hash. Pointer chains quickly end in a two-node cycle,
    whose smaller node becomes the label for the nodes leading to it.
    """
    arcs_df = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    pointers = store(
        arcs_df.groupBy("node").agg(
            expr(f"min(struct(xxhash64(other, {seed}), other)).other AS label")
        )
    )
    two_hop_df = _relabel(pointers, "label", pointers).selectExpr("*", "label AS next")
    three_hop_df = _relabel(two_hop_df, "next", pointers)
    return three_hop_df.selectExpr("node", "least(label, next) AS label")


def _relabel(
    rows: DataFrame,
    column: str,
    labels_df: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    lookup_df = labels_df.selectExpr(f"node AS {column}", "label AS _new")
    joined_df = skew_join(rows, lookup_df, column, "left", sample_from=sample_from)
    return joined_df.withColumn(column, coalesce("_new", column)).drop("_new")
