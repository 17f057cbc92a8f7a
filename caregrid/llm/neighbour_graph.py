"""Vectorised construction and search of a single shard's robust-pruned graph (Subramanya et al., 2019)."""

import numpy as np

from caregrid.llm.arrays import enumerate_runs, slice_by_weight

# Number of evenly spaced entry nodes for every search, in addition to any supplied by the caller.
ENTRY_NODES = 32

_POINTS_PER_BATCH = 256
_EMPTY_SLOT = np.iinfo(np.int64).max


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Build an inner-product search graph over distinct vectors, returning adjacency lists padded with -1.

    Starting from random edges, a greedy search finds candidate neighbours for each point and pruning selects a
    diverse subset; the reverse of each selected edge also becomes a candidate. The first pass prunes strictly,
    and the second relaxes pruning by ``alpha``. One extra edge per node forms a random cycle, so that searches
    cannot get stuck in a tight cluster.
    """
    num_nodes = len(vectors)
    rng = np.random.default_rng(0)
    points = rescale_vectors(vectors)
    unit_vectors = rescale_vectors(vectors, 1)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    permutation = rng.permutation(num_nodes)
    edges = permutation[
        (np.argsort(permutation)[:, None] + np.arange(1, min(degree, num_nodes) + 1))
        % num_nodes
    ]
    cycle_edges = edges[:, :1]
    for pass_alpha in (1.0, alpha):
        candidates = np.hstack([beam_search(points, edges, unit_vectors, beam), edges])
        edges = _robust_prune(points, unit_vectors, candidates, degree, pass_alpha)
        edges = _robust_prune(
            points,
            unit_vectors,
            np.hstack([edges, _reverse_edges(edges, degree)]),
            degree,
            pass_alpha,
        )
    return np.hstack(
        [
            edges,
            np.where(
                (edges == cycle_edges).any(axis=1, keepdims=True), -1, cycle_edges
            ),
        ]
    )


def beam_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam: int,
    entry_nodes: np.ndarray | None = None,
) -> np.ndarray:
    """Return the top ``beam`` nodes found for each query, by descending inner product and padded with -1."""
    default_entries = np.linspace(0, len(vectors) - 1, ENTRY_NODES).astype(np.int64)
    entry_nodes = np.union1d(
        default_entries, default_entries if entry_nodes is None else entry_nodes
    )
    chunks = slice_by_weight(np.ones(len(queries), np.int64), _POINTS_PER_BATCH)
    return np.vstack(
        [_search(vectors, edges, queries[chunk], beam, entry_nodes) for chunk in chunks]
    )


def rescale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Apply max-abs scaling and cast to float32, so that inner products stay within float32 range."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam: int,
    entry_nodes: np.ndarray,
) -> np.ndarray:
    """Run beam search for a batch of queries.

    Each beam slot is a sortable int64 that packs the negated inner product, the node and an expanded flag (lowest bit).
    """
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, -1] = True
    beams = np.full((len(queries), beam), _EMPTY_SLOT)
    active = np.arange(len(queries))
    candidates = np.tile(entry_nodes, (len(queries), 1))
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], candidates])
        query_indices = active[rows]
        nodes = candidates[rows, columns]
        visited[query_indices, nodes] = True
        score_bits = (
            -np.einsum(
                "ij,ij->i",
                vectors.take(nodes, axis=0),
                queries.take(query_indices, axis=0),
            )
        ).view(np.int32)
        slots = np.hstack([beams[active], np.full(candidates.shape, _EMPTY_SLOT)])
        slots[rows, columns + beam] = (
            score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)
        ).astype(np.int64) << 32 | nodes << 1
        slots = np.sort(slots, axis=1)[:, :beam]

        first_unexpanded = (np.arange(len(active)), (slots & 1).argmin(axis=1))
        best_slots = slots[first_unexpanded]
        slots[first_unexpanded] |= 1
        beams[active] = slots
        has_unexpanded = best_slots & 1 == 0
        active = active[has_unexpanded]
        candidates = edges[(best_slots[has_unexpanded] & 0xFFFFFFFF) >> 1]
    return np.where(beams == _EMPTY_SLOT, -1, (beams & 0xFFFFFFFF) >> 1)


def _robust_prune(
    points: np.ndarray,
    unit_vectors: np.ndarray,
    candidate_edges: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select neighbours best first, skipping any ``alpha`` times closer to a selected neighbour than to the point.

    Candidates are ranked by inner product, and distances are measured between unit vectors. With equal norms,
    both match the Euclidean ordering; otherwise, edges favour the high-norm vectors that searches converge on.
    """
    pruned = np.full((len(points), degree), -1)
    for chunk in slice_by_weight(np.ones(len(points), np.int64), _POINTS_PER_BATCH):
        sources = np.arange(len(points))[chunk, None]
        candidates = np.sort(candidate_edges[chunk], axis=1)
        is_valid = (np.diff(candidates, axis=1, prepend=-1) > 0) & (
            candidates != sources
        )
        deltas = unit_vectors[candidates] - unit_vectors[sources]
        sq_dists = np.einsum("ijk,ijk->ij", deltas, deltas)
        pairwise_sq_dists = (
            sq_dists[:, :, None]
            + sq_dists[:, None, :]
            - 2 * deltas @ deltas.transpose(0, 2, 1).copy()
        )
        prune_mask = alpha**2 * pairwise_sq_dists <= sq_dists[:, None, :]

        scores = np.einsum("ijk,ik->ij", points[candidates], unit_vectors[chunk])
        rows = np.arange(len(sources))
        costs = np.where(is_valid, -scores, np.inf)
        for slot in range(degree):
            nearest = costs.argmin(axis=1)
            pruned[chunk, slot] = np.where(
                costs[rows, nearest] < np.inf, candidates[rows, nearest], -1
            )
            costs[rows, nearest] = np.inf
            np.putmask(costs, prune_mask[rows, nearest], np.inf)
    return pruned


def _reverse_edges(edges: np.ndarray, max_degree: int) -> np.ndarray:
    """Return up to ``max_degree`` in-neighbours per node, starting with those that rank it highest."""
    ranks, sources = np.nonzero(edges.T >= 0)
    targets = edges[sources, ranks]
    sorted_targets, slots = enumerate_runs(np.bincount(targets, minlength=len(edges)))
    in_neighbours = np.full((len(edges), max_degree), -1)
    within_limit = slots < max_degree
    in_neighbours[sorted_targets[within_limit], slots[within_limit]] = sources[
        np.argsort(targets, kind="stable")
    ][within_limit]
    return in_neighbours
