"""Compare the text joins with brute-force results. All texts are synthetic random strings."""

import random
from itertools import combinations, product

import pytest

from caregrid.operators import text_match
from caregrid.operators.edits import edit_distance_pairs, join_within_two_edits
from caregrid.operators.similarity import block_pairs, similar_texts
from caregrid.operators.text_match import substring_join
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    shuffled_bytes,
    collect_tuples,
)


def generate_random_text(
    rng: random.Random, length: int, alphabet: str = "abé😀 "
) -> str:
    return "".join(rng.choices(alphabet, k=length))


def add_typos(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "x"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (char_a != char_b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_substring_join_returns_each_matching_pair_once(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    texts = [generate_random_text(rng, length) for length in range(40)] + [
        "a.*b",
        "z" * 5000 + "the end",
    ]
    terms = {generate_random_text(rng, rng.randint(0, 6)) for _ in range(150)} | {
        "",
        ".*",
        "%",
        "the end",
        "z" * 5001,
    }
    matches = substring_join(
        create_dataframe(spark, "id int, search_text string", enumerate(texts)),
        create_dataframe(spark, "term string", zip(terms)),
    )
    assert_rows_equal(
        matches,
        [
            (text_id, term)
            for text_id, text in enumerate(texts)
            for term in terms
            if term in text
        ],
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_substring_join_prunes_candidates_when_terms_share_prefix(
    request, session, monkeypatch
):
    spark = request.getfixturevalue(session)
    join_inputs = []
    original_join = text_match.skew_join
    monkeypatch.setattr(
        text_match,
        "skew_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    monkeypatch.setattr(text_match, "FEW_TERMS_BYTES", 1000)
    texts = spark.range(3000).selectExpr(
        "id", "'doctor ' || md5(string(id)) || ' elm street' AS search_text"
    )
    terms = spark.range(2900, 3100).selectExpr(
        "'doctor ' || left(md5(string(id)), 12) AS term"
    )
    assert_rows_equal(substring_join(texts, terms).select("id"), zip(range(2900, 3000)))
    assert join_inputs[-1].count() < 3000 / 2


def test_join_within_two_edits_matches_brute_force_across_word_lengths(spark):
    rng = random.Random(1)
    words = sorted(
        {
            generate_random_text(rng, length)
            for length in [*range(8), *range(18, 26), 60]
            for _ in range(3)
        }
    )
    terms = {add_typos(rng, word, edits) for word in words for edits in range(5)}
    pairs = join_within_two_edits(
        create_dataframe(spark, "term string", zip(terms)),
        create_dataframe(spark, "word string", zip(words)),
    )
    expected = [
        (term, word, edits)
        for term, word in product(terms, words)
        if (edits := edit_distance(term, word)) < 3
    ]
    assert_rows_equal(pairs.select("term", "word", "edits"), expected)


@pytest.mark.parametrize("max_edits", [1, 4])
def test_edit_distance_pairs_handles_small_and_oversized_blocks(spark, max_edits):
    rng = random.Random(3)
    originals = [
        generate_random_text(rng, length, "abcdefghé😀")
        for length in (0, 3, 8, 12, 17, 22, 35)
        for _ in range(3)
    ]
    variants = product(originals, ("", "|MA"), (0, 1, 4))
    texts = sorted(
        {add_typos(rng, text + suffix, edits) for text, suffix, edits in variants}
    )
    blocks = {"crowded": texts, "small": texts[:9], "single": texts[:1]}
    members = create_dataframe(
        spark,
        "block string, text string",
        [(block, text) for block in blocks for text in blocks[block]],
    )
    pairs = [
        (block, a, b, edit_distance(a, b))
        for block in blocks
        for a, b in combinations(blocks[block], 2)
    ]
    assert_rows_equal(
        edit_distance_pairs(members, max_edits, crowded=10),
        [pair for pair in pairs if pair[3] <= max_edits],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_jaccard_similarity_is_computed_over_full_text(spark, threshold):
    rng = random.Random(2)
    alphabet = "abcdefghijklmnopqrstuvwxyzé😀"
    originals = [
        generate_random_text(rng, length, alphabet) for length in [*[50] * 40, 5000]
    ]
    shared_prefix_text = originals[-1][:2000] + generate_random_text(
        rng, 3000, alphabet
    )
    variants = {add_typos(rng, text, edits) for text in originals for edits in range(5)}
    texts = sorted(variants | {"", "ab", "aaa", "aaaa", shared_prefix_text})
    trigrams = [
        {text[start : start + 3] for start in range(len(text) - 2)} for text in texts
    ]
    scores = {
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(trigrams), 2)
        if x & y
    }
    expected = {pair for pair in scores if pair[2] >= threshold}

    result = collect_tuples(
        similar_texts(
            create_dataframe(spark, "id long, text string", enumerate(texts)), threshold
        )
    )
    assert set(result) <= expected
    assert len(result) == len(set(result)) >= 0.98 * len(expected)


def test_splitting_oversized_block_preserves_true_matches(spark):
    common_tokens = [f"common{i}" for i in range(5)]
    token_sets = [
        (i, [*common_tokens, f"pair{i // 2}", f"own{i}"], 1) for i in range(300)
    ]
    members = create_dataframe(
        spark, "block long, id long", [(7, i) for i in range(300)]
    )
    pairs = block_pairs(
        members,
        create_dataframe(spark, "id long, tokens array<string>, slack int", token_sets),
        crowded=10,
    )
    assert set(collect_tuples(pairs.select("id_a", "id_b"))) == {
        (i, i + 1) for i in range(0, 300, 2)
    }


def test_small_blocks_are_shuffled_once_and_not_materialised(large_spark):
    members = large_spark.range(3000).selectExpr("id DIV 3 AS block", "id")
    pairs = block_pairs(
        members, members.selectExpr("id", "array(block) AS tokens", "0 AS slack")
    )
    assert 0 < shuffled_bytes(pairs) <= shuffled_bytes(members.repartition("block"))
    assert not pairs.inputFiles()
    expected = [
        pair
        for first_id in range(0, 3000, 3)
        for pair in combinations(range(first_id, first_id + 3), 2)
    ]
    assert_rows_equal(pairs.select("id_a", "id_b"), expected)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_block_still_oversized_after_splitting_keeps_all_pairs(request, session):
    spark = request.getfixturevalue(session)
    token_sets = [(i, ["same" if i < 100 else f"pair{i // 2}"], 0) for i in range(200)]
    members = create_dataframe(
        spark, "block long, id long", [*((7, i) for i in range(200)), (8, 0), (8, 199)]
    )
    pairs = block_pairs(
        members,
        create_dataframe(spark, "id long, tokens array<string>, slack int", token_sets),
        crowded=32,
    )
    expected = [
        *combinations(range(100), 2),
        *((i, i + 1) for i in range(100, 200, 2)),
        (0, 199),
    ]
    assert_rows_equal(pairs.select("id_a", "id_b"), expected)
