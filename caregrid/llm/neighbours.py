"""Approximate nearest neighbours by inner product, using beam search over one graph per size-bounded shard."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, expr, row_number, size

from caregrid.llm.arrays import enumerate_runs, slice_by_weight, to_lists
from caregrid.llm.frames import arrow_schema
from caregrid.llm.neighbour_graph import (
    ENTRY_NODES,
    beam_search,
    build_graph,
    rescale_vectors,
)
from caregrid.operators.partitioning import shuffle_partitions
from caregrid.sources.scratch import store

SEARCH_BEAM = 160

_NODES_SCHEMA = "shard int, node int, vec_ids array<long>, vector array<double>, neighbours array<int>"
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class GraphIndex:
    """Graph index with one node per distinct vector in each shard. ``nodes`` can be saved and loaded like any table."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
) -> GraphIndex:
    """Build a graph index over all valid rows of ``vec_id`` and ``embedding``.

    Rows are hash-partitioned by id into shards of about ``shard_rows``, so dense regions and heavily duplicated
    vectors do not cause task skew. Rows with a null id are skipped, as are vectors that are null, empty,
    all zero or contain a null or non-finite component.
    """
    valid_df = _filter_valid_vectors(vectors)
    schema = arrow_schema(_NODES_SCHEMA)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def build_shard(shard: pa.Table) -> pa.Table:
        unique_vectors, node_ids = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        node_ids, vec_ids = np.unique([node_ids, shard["vec_id"].to_numpy()], axis=1)
        edges = build_graph(unique_vectors, degree, beam, alpha)
        columns = [
            shard["shard"][: len(edges)],
            np.arange(len(edges)),
            to_lists(np.bincount(node_ids), vec_ids),
        ]
        return pa.table(
            [*columns, _to_list_array(unique_vectors), _to_list_array(edges)],
            schema=schema,
        )

    sharded_df = valid_df.withColumn(
        "shard", expr(f"int(pmod(xxhash64(vec_id), {num_shards}))")
    )
    return GraphIndex(
        store(
            _group_without_coalescing(
                sharded_df, num_shards, "shard", "dimensions"
            ).applyInArrow(build_shard, _NODES_SCHEMA)
        ),
        num_shards,
    )


def nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 20,
    beam: int | None = SEARCH_BEAM,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` neighbours found per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding``, and runs against every shard in blocks of about ``block_rows``.
    A wider ``beam`` improves recall; None uses brute-force search instead. The score is the inner product of the
    original vectors in double precision, with ties broken by ascending ``vec_id``. Results exclude the query's
    own id and vectors of a different dimension. Invalid queries return no rows, and repeated ids are
    deduplicated, keeping the highest score.
    """
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    schema = arrow_schema(_RESULTS_SCHEMA)
    queries_df = _filter_valid_vectors(queries).selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block"
    )
    queries_df = queries_df.selectExpr(
        "*", f"explode(sequence(0, {index.shards - 1})) AS shard"
    )
    nodes_df = index.nodes.selectExpr(
        "*",
        "size(vector) AS dimensions",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )

    def search_block(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return schema.empty_table()
        return pa.table(
            _search_shard(query_block, shard.sort_by("node"), k, beam), schema=schema
        )

    grouped_inputs = [
        _group_without_coalescing(
            df, index.shards * num_blocks, "shard", "dimensions", "block"
        )
        for df in (queries_df, nodes_df)
    ]
    candidates_df = (
        grouped_inputs[0]
        .cogroup(grouped_inputs[1])
        .applyInArrow(search_block, _RESULTS_SCHEMA)
    )
    # Each id belongs to one shard, so pairs need no deduplication and the top-k limit applies before the shuffle.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def measure_recall(
    index: GraphIndex, queries: DataFrame, k: int = 20, beam: int = SEARCH_BEAM
) -> float:
    """Return recall@k for the given ``beam`` width, or 1 if the queries have no true neighbours.

    Ground truth comes from a blockwise brute-force search. A result that ties with the last true neighbour
    counts as a hit.
    """

    def collect_scores(beam_width: int | None, alias: str) -> DataFrame:
        neighbours_df = nearest_neighbours(index, queries, k, beam_width)
        return neighbours_df.groupBy("query_id").agg(collect_list("score").alias(alias))

    scores_df = collect_scores(None, "best").join(
        collect_scores(beam, "found"), "query_id", "left"
    )
    hit_count_expr = (
        "zeroifnull(array_size(filter(found, score -> score >= array_min(best))))"
    )
    return scores_df.selectExpr(
        f"coalesce(sum({hit_count_expr}) / sum(size(best)), 1D)"
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite_nonzero = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    return typed_df.filter(f"vec_id IS NOT NULL AND {is_finite_nonzero}").withColumn(
        "dimensions", size("vector")
    )


def _group_without_coalescing(df: DataFrame, num_groups: int, *keys: str):
    """Group by ``keys`` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        min(4 * num_groups, 16 * shuffle_partitions(df.sparkSession)), *keys
    ).groupBy(*keys)


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, beam: int | None
) -> list[np.ndarray]:
    """Return the top ``k`` matches within one shard for each query id."""
    queries = _to_matrix(query_block["vector"])
    vectors = _to_matrix(shard["vector"])
    # Fetch 2 * k candidates for rescoring, since rounding errors may have reordered near-ties.
    if beam is None:
        candidates = _search_brute_force(vectors, queries, 2 * k)
    else:
        candidates = _search_graph(
            vectors, _to_matrix(shard["neighbours"]), queries, max(beam, 2 * k)
        )

    rows, columns = np.nonzero(candidates[:, : 2 * k] >= 0)
    nodes = candidates[rows, columns]
    scores = np.empty(len(rows))
    for chunk in slice_by_weight(np.full(len(rows), queries.shape[1]), 2**20):
        scores[chunk] = np.cumsum(queries[rows[chunk]] * vectors[nodes[chunk]], axis=1)[
            :, -1
        ]

    ids_by_node = shard["vec_ids"].combine_chunks()
    hit_indices, id_positions = enumerate_runs(
        np.minimum(ids_by_node.value_lengths().to_numpy()[nodes], k + 1)
    )
    query_ids = query_block["vec_id"].to_numpy()[rows[hit_indices]]
    scores = scores[hit_indices]
    vec_ids = ids_by_node.values.to_numpy()[
        ids_by_node.offsets.to_numpy()[nodes[hit_indices]] + id_positions
    ]
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[
        np.sort(
            np.unique([query_ids[order], vec_ids[order]], axis=1, return_index=True)[1]
        )
    ]
    top_k = order[
        enumerate_runs(np.unique(query_ids[order], return_counts=True)[1])[1] < k
    ]
    return [query_ids[top_k], vec_ids[top_k], scores[top_k]]


def _search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Run beam search per query, adding the highest-norm vectors as entry nodes since they tend to score highest."""
    scaled_vectors = rescale_vectors(vectors)
    high_norm_nodes = np.argsort(np.linalg.norm(scaled_vectors, axis=1), kind="stable")[
        -ENTRY_NODES:
    ]
    return beam_search(
        scaled_vectors,
        edges.astype(np.int64),
        rescale_vectors(queries, 1),
        beam,
        high_norm_nodes,
    )


def _search_brute_force(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` nodes by inner product for each query, in no particular order."""
    top_k = np.empty((len(queries), k := min(k, len(vectors))), np.int64)
    for chunk in slice_by_weight(np.full(len(queries), len(vectors)), 2**20):
        top_k[chunk] = np.argpartition(queries[chunk] @ vectors.T, -k, axis=1)[:, -k:]
    return top_k


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel())
