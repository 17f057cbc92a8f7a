"""Tests for local alignment against a Smith-Waterman reference, and for detecting injected benchmark items."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caregrid.llm import queries
from caregrid.llm.alignment import GAP, MATCH, MISMATCH, align
from caregrid.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sentence,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_dataframe,
    run_sql,
    collect_tuples,
)

WORDS = st.lists(st.integers(5, 8), min_size=1, max_size=14)


def benchmark(spark, rows):
    return add_conflicting_columns(
        create_dataframe(spark, "item_id long, text string", rows)
    )


def best_alignment_score(pattern: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(pattern) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(pattern), len(passage)):
        diagonal = scores[row, column] + (
            MATCH if pattern[row] == passage[column] else MISMATCH
        )
        scores[row + 1, column + 1] = max(
            0, diagonal, scores[row, column + 1] + GAP, scores[row + 1, column] + GAP
        )
    return scores.max()


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(WORDS, WORDS), min_size=1, max_size=6))
def test_alignment_matches_smith_waterman_reference(pairs):
    alignments = align(
        *([np.array(words) for words in side] for side in zip(*pairs, strict=True))
    )
    for (pattern, passage), (score, start, end) in zip(pairs, alignments, strict=True):
        assert (
            score
            == best_alignment_score(pattern, passage)
            == best_alignment_score(pattern, passage[start:end])
        )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_detects_edited_copies_and_ignores_incidental_overlap(request, session):
    spark = request.getfixturevalue(session)
    item = prose(1, 40)
    copies = [
        item,
        [f"{word.upper()},\n" for word in item],
        [word if i % 5 else "other" for i, word in enumerate(item)],
        [word for i, word in enumerate(item) if i % 6],
        [word if i % 4 else f"{word} put in" for i, word in enumerate(item)],
        item[20:] + item[:20],
        item[10:25],
    ]
    non_matches = [item[:6], item[::-1], item[::2], []]
    injected_texts = [" ".join(words) for words in [*non_matches, *copies * 30]]
    rows = [
        (doc_id, f"{sentence(doc_id + 9, 7 * doc_id)} {text} {sentence(doc_id + 500)}")
        for doc_id, text in enumerate(injected_texts)
    ]
    items = benchmark(
        spark, [(7, " ".join(item)), *((i, sentence(i, 30)) for i in range(1000, 1020))]
    )
    matches = dict(
        collect_tuples(
            find_contamination(documents(spark, rows), items).select(
                "doc_id", "matches"
            )
        )
    )

    assert [[match["item_id"] for match in matches[doc_id]] for doc_id, _ in rows] == [
        []
    ] * 4 + [[7]] * 210
    [verbatim], [reformatted], [reworded] = matches[4], matches[5], matches[6]
    assert rows[4][1][verbatim["start"] : verbatim["end"]] == injected_texts[4]
    assert (
        verbatim["score"] == reformatted["score"] == 1
        and reworded["score"] == (32 * MATCH + 7 * MISMATCH) / 80
    )


def test_handles_edge_case_rows(spark):
    item, long_item = sentence(1), sentence(2, 3000)
    items = benchmark(
        spark,
        [
            (2, item),
            (2, item),
            (None, item),
            (1, item),
            (3, None),
            (4, ""),
            (5, "x"),
            (6, long_item),
        ],
    )
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (20, "twice"), (20, "twice")]
    docs = documents(
        spark,
        [
            *clean,
            (30, f"{item} {item}"),
            (30, f"{item} {item}"),
            (None, f"{'ab ' * 10**5}{long_item}"),
        ],
    )
    contaminated = (
        find_contamination(docs, items)
        .filter("size(matches) > 0")
        .select("doc_id", "matches.item_id", "matches.start")
    )
    assert_rows_equal(
        contaminated, [(30, [1, 2, None], [0, 0, 0])] * 2 + [(None, [6], [300_000])]
    )
    assert_rows_equal(
        drop_contaminated(docs, items).select("doc_id", "text", "matches"),
        [(*row, "extra") for row in clean],
    )


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, sentence(1))]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, sentence(1))])
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark):
    data_dir = get_data_dir("sf0.01")
    normalise_expr = r"regexp_replace(lower({}.text), '[^\pL]+', ' ', 'g')"
    expected_sql = f"""SELECT DISTINCT doc_id FROM documents d, benchmark b
                  WHERE contains({normalise_expr.format("d")}, {normalise_expr.format("b")})"""
    flagged = (
        queries.decontamination(spark, data_dir).filter("contaminated").select("doc_id")
    )
    assert_rows_equal(flagged, collect_tuples(run_sql(data_dir, expected_sql)))
