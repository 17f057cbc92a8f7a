"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from caregrid.llm import jaccard_join, queries, shingles
from caregrid.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    near_duplicate_links,
)
from caregrid.llm.shingles import SimilarityRule, ShingleSet, find_similar_pairs
from caregrid.llm.sql import NEAR_DUPLICATE_CLASSES
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, sentence
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    find_connected_components,
    get_data_dir,
)


def shingle_set(text: str | None, length: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: dict[int, frozenset], percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def classes(rows: list[tuple], rule: SimilarityRule = SimilarityRule()) -> list[tuple]:
    sets = {doc_id: shingle_set(text, rule.words) for doc_id, text in rows}
    components = find_connected_components(
        sets, brute_force_similar_pairs(sets, rule.percent)
    )
    return [
        (doc_id, len(sets[doc_id]), min(component))
        for component in components
        for doc_id in component
    ]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.choice((0, 1, 1, 3))] = [
            f"new{rng.randrange(10**9)}"
        ][: rng.choice((0, 1, 1))]
    return words


def make_near_duplicate_clusters() -> list[tuple]:
    """Generate star and chain clusters, a cluster missing its original, templated texts and threshold edge cases."""
    rng, texts = random.Random(0), []
    texts += [
        apply_random_edits(prose(1, 120), rng.randint(0, 6), rng) for _ in range(150)
    ]
    texts += [apply_random_edits(prose(2, 100), 2, rng) for _ in range(80)]
    for seed in range(10, 30):
        texts.append(prose(seed, rng.randint(30, 150)))
        for _ in range(rng.randint(0, 8)):
            texts.append(apply_random_edits(texts[-1], rng.randint(1, 2), rng))
    texts += [prose(3, 40) + prose(100 + seed, seed % 20) for seed in range(60)]
    texts += [prose(4, length) for length in (1, 4, 5, 7, 8, 79, 104, 138)]
    texts += [rng.choices("ab", k=rng.randint(3, 60)) for _ in range(60)]
    return list(
        zip(
            rng.sample(range(-100, 10_000), len(texts)),
            map(" ".join, texts),
            strict=True,
        )
    )


def test_clusters_match_brute_force_including_edge_cases(spark):
    edge_cases = [
        "A b\tC",
        "a B\nc\r",
        "É b c",
        "é b c",
        "a b c",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*make_near_duplicate_clusters(), *enumerate(edge_cases, 20_000)]
    assert_rows_equal(near_duplicate_classes(documents(spark, rows)), classes(rows))


def test_clusters_match_brute_force_with_small_blocks_salting_and_custom_rule(
    large_spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 2000)
    rule = SimilarityRule(words=3, percent=82, random_orders=3)
    assert_rows_equal(
        near_duplicate_classes(
            documents(large_spark, make_near_duplicate_clusters()), rule
        ),
        classes(make_near_duplicate_clusters(), rule),
    )


def test_finds_all_links_between_distinct_shingle_sets(spark):
    sets = {
        doc_id: shingle_set(text, 5)
        for doc_id, text in sorted(make_near_duplicate_clusters(), reverse=True)
    }
    min_ids = {ngrams: doc_id for doc_id, ngrams in sets.items()}
    near_links = [
        (a, b, False)
        for a, b in brute_force_similar_pairs(
            {doc_id: ngrams for ngrams, doc_id in min_ids.items()}, 75
        )
    ]
    exact_links = [
        (min_ids[ngrams], doc_id, True)
        for doc_id, ngrams in sets.items()
        if min_ids[ngrams] != doc_id
    ]
    assert_rows_equal(
        near_duplicate_links(documents(spark, make_near_duplicate_clusters())),
        near_links + exact_links,
    )


def test_comparison_count_is_linear_for_large_cluster_and_shared_boilerplate(
    spark, monkeypatch
):
    comparison_counts = []
    original_links = jaccard_join._links

    def count_comparisons(tiles, *args, **kwargs):
        comparison_counts.append(
            tiles.selectExpr("sum(size(left) * size(right))").first()[0] or 0
        )
        return original_links(tiles, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_links", count_comparisons)
    rng, original = random.Random(0), prose(0, 150)
    texts = [original, *(apply_random_edits(original, 2, rng) for _ in range(999))]
    texts += [prose(1, 60) + prose(seed, 30) for seed in range(1000, 3000)]
    result = near_duplicate_classes(documents(spark, enumerate(map(" ".join, texts))))
    assert_rows_equal(
        result.drop("n_shingles"),
        [(doc_id, 0 if doc_id < 1000 else doc_id) for doc_id in range(3000)],
    )
    assert sum(comparison_counts) < 3000


def test_extra_token_orderings_prune_candidates_without_losing_links(monkeypatch):
    pair_counts, overlaps = [], shingles._overlaps
    monkeypatch.setattr(
        shingles,
        "_overlaps",
        lambda *args: pair_counts.append(args[2].sum()) or overlaps(*args),
    )
    rng = np.random.default_rng(0)
    vocabulary = rng.integers(-(2**62), 2**62, 14)
    sets = [
        ShingleSet(rng.choice(vocabulary, 7, replace=False), vocabulary[:1])
        for _ in range(150)
    ]
    expected = [[len(set(a.tokens) & set(b.tokens)) >= 6 for b in sets] for a in sets]
    assert (
        find_similar_pairs(
            sets, sets, np.ones((150, 150), bool), SimilarityRule()
        ).tolist()
        == expected
    )
    assert pair_counts[-1] < pair_counts[-2] < pair_counts[-3]


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    first, second, third = (sentence(seed, 40) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, f"{first} more"),
        (5, second),
        (None, third),
        (8, None),
        (9, ""),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert deduplicated.columns == documents(spark, rows).columns
    assert_rows_equal(deduplicated.select("doc_id", "text"), [rows[0], *rows[4:]])


def test_handles_empty_table_and_rejects_invalid_rule(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SimilarityRule(percent=0)


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.jaccard_join(spark, data_dir), data_dir, NEAR_DUPLICATE_CLASSES
    )
