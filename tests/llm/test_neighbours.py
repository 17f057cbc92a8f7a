"""Tests comparing graph-based nearest neighbour search with brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from caregrid.llm import queries
from caregrid.llm.neighbour_graph import build_graph
from caregrid.llm.neighbours import build_index, measure_recall, nearest_neighbours
from tests.llm.corpora import add_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_dataframe,
    collect_tuples,
)

VECTOR_DISTRIBUTIONS = {
    "lengths that vary widely": lambda rng: rng.normal(size=(3000, 32))
    * rng.lognormal(0, 1, (3000, 1)),
    "separate clusters": lambda rng: rng.normal(size=(30, 32)).repeat(100, 0)
    + rng.normal(0, 0.1, (3000, 32)),
    "a third alike": lambda rng: np.vstack(
        [rng.normal(size=(2000, 32)), 1 + rng.normal(0, 0.05, (1000, 32))]
    ),
    "a third equal": lambda rng: np.vstack(
        [rng.normal(size=(2000, 32)), np.ones((1000, 32))]
    ),
}


def embeddings(spark, rows):
    return add_conflicting_columns(
        create_dataframe(spark, "vec_id long, embedding array<float>", rows)
    )


def recall(results: list[tuple], vectors: np.ndarray) -> float:
    """Validate the ranks and scores in `results` and return recall@20. Vector IDs are row indices into `vectors`."""
    scores = vectors[::20].astype(np.float64) @ vectors.T.astype(np.float64)
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    assert all(
        math.isclose(score, scores[query_id // 20, neighbour_id], rel_tol=1e-11)
        for query_id, _, neighbour_id, score in results
    )
    assert [
        row[1] for row in sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    ] == [*range(1, 21)] * len(scores)
    exact_top_k = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :20]
    return (
        sum(
            neighbour_id in exact_top_k[query_id // 20]
            for query_id, _, neighbour_id, _ in results
        )
        / exact_top_k.size
    )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    vectors = VECTOR_DISTRIBUTIONS[shape](np.random.default_rng(0)).astype(np.float32)
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        build_index(vectors_df, shard_rows=1500),
        vectors_df.filter("vec_id % 20 = 0"),
        block_rows=60,
    )
    assert recall(collect_tuples(result_df), vectors) >= 0.95


def test_measured_recall_matches_true_recall_on_low_quality_graph(spark):
    vectors = np.random.default_rng(0).normal(size=(1000, 32)).astype(np.float32)
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=500, degree=3, beam=4)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        recall(collect_tuples(nearest_neighbours(index, query_df, beam=None)), vectors)
        == 1
    )
    expected = recall(
        collect_tuples(nearest_neighbours(index, query_df, beam=40)), vectors
    )
    assert expected < 0.9 and measure_recall(index, query_df, beam=40) == pytest.approx(
        expected
    )
    assert measure_recall(index, embeddings(spark, [(0, None)])) == 1


def test_neighbour_search_query_recall(spark):
    data_dir = get_data_dir("sf0.1")
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(collect_tuples(queries.neighbour_search(spark, data_dir)), vectors)
        >= 0.97
    )


def test_pruning_keeps_diverse_edges_and_higher_alpha_adds_longer_edges():
    angles = np.linspace(0, 2 * np.pi, 40, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    strict, relaxed = (
        set(build_graph(circle, 8, 40, alpha)[10, :-1]) - {-1} for alpha in (1.0, 1.5)
    )
    assert {9, 11} == strict < relaxed


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (2, [1, 1]),
        (1, [-3e38, 0]),
        (4, [9]),
        (None, [9, 9]),
    ]
    vectors_df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT BETWEEN 1 AND 3")
    )
    assert_rows_equal(
        result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, float(np.float32(-3e38)))]
    )
    assert nearest_neighbours(build_index(embeddings(spark, [])), vectors_df).isEmpty()
    assert nearest_neighbours(build_index(vectors_df), embeddings(spark, [])).isEmpty()
