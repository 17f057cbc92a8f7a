"""Tests for line, paragraph and passage deduplication."""

import random
import re

import pytest
from pyspark.sql.functions import col

from caregrid.llm.substring_dedup import deduplicate_substrings
from caregrid.sources.scratch import store
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, sentence, remove_spans
from tests.support import assert_rows_equal, shuffled_bytes, collect_tuples


def deduplicate_lines(rows: list[tuple]) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            words = tuple(re.findall(r"[^\W_]+", line.lower()))
            if len(words) < 5 or words not in seen:
                retained_lines.append(line)
            seen.add(words)
        result.append((doc_id, "\n".join(retained_lines)))
    return result


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_line_dedup_matches_brute_force_on_skewed_data(request, session):
    rng = random.Random(0)
    pool = ["", "Too short.", *[sentence(0)] * 20, *map(sentence, range(40))]
    formatters = (str, str.upper, lambda line: f" “{line.replace(' ', ',  ')}”\r")
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(formatters)(line)
                for line in rng.choices(pool, k=rng.randint(1, 6))
            ),
        )
        for doc_id in rng.sample(range(-50, 500), 300)
    ]
    result_df = deduplicate_substrings(
        documents(request.getfixturevalue(session), rows), passage_words=None
    )
    actual = collect_tuples(result_df.select("doc_id", "text", "removed"))
    assert sorted(row[:2] for row in actual) == deduplicate_lines(rows)
    assert all(
        remove_spans(dict(rows)[doc_id], spans) == text
        for doc_id, text, spans in actual
    )


def test_removes_inline_duplicate_passages_and_keeps_first_occurrence(spark):
    passages = [sentence(1000 + doc_id // 2, 50) for doc_id in range(200)]
    rows = [
        (doc_id, f"{sentence(doc_id, 30)} {passage} {sentence(500 + doc_id, 30)}")
        for doc_id, passage in enumerate(passages)
    ]
    for doc_id, spans in collect_tuples(
        deduplicate_substrings(documents(spark, rows)).select("doc_id", "removed")
    ):
        removed_texts = [rows[doc_id][1][span["start"] : span["end"]] for span in spans]
        assert len(removed_texts) == doc_id % 2
        assert all(
            text in passages[doc_id] and len(text.split()) >= 25
            for text in removed_texts
        )


@pytest.mark.parametrize("partitions", [1, 4])
def test_removes_entire_duplicate_even_if_earliest_match_is_shorter(spark, partitions):
    rows, expected = [], []
    for base_id in range(0, 240, 4):
        words = prose(1000 + base_id, 50 + base_id // 2)
        passage = " ".join(words)
        prefix = sentence(base_id, 30)
        suffix = sentence(500 + base_id, 30)
        rows += [
            (base_id, " ".join(words[5:-5])),
            (base_id + 1, passage),
            (base_id + 2, f"{prefix} {passage} {suffix}"),
        ]
        intra_doc_duplicate = sentence(2000 + base_id, len(words))
        rows.append(
            (base_id + 3, f"{intra_doc_duplicate} again {intra_doc_duplicate} end")
        )
        expected += [
            (base_id + 2, f"{prefix}  {suffix}"),
            (base_id + 3, f"{intra_doc_duplicate} again  end"),
        ]
    result_df = deduplicate_substrings(documents(spark, rows).repartition(partitions))
    assert_rows_equal(
        result_df.filter("doc_id % 4 >= 2").select("doc_id", "text"), expected
    )


def test_result_is_independent_of_batching(spark, monkeypatch):
    rng = random.Random(1)
    pool = [
        *[sentence(0)] * 10,
        *map(sentence, range(15)),
        *(sentence(seed, 60) for seed in range(20, 25)),
    ]
    rows = [
        (doc_id, rng.choice(" \n").join(rng.choices(pool, k=4)))
        for doc_id in rng.choices(range(-40, 40), k=90)
    ]
    docs_df = documents(spark, rows + rows[::2])
    expected = collect_tuples(
        deduplicate_substrings(docs_df.coalesce(1)).select("doc_id", "text", "removed")
    )
    monkeypatch.setattr("caregrid.llm.substring_dedup.COMBINED_BYTES", 1)
    assert_rows_equal(
        deduplicate_substrings(docs_df.repartition(4)).select(
            "doc_id", "text", "removed"
        ),
        expected,
    )


def test_paragraph_dedup_compares_whole_paragraphs_and_keeps_lowest_rank(spark):
    words = prose(1, 10)
    paragraph, rewrapped = (
        f"{' '.join(words[:wrap_at])}\n{' '.join(words[wrap_at:])}"
        for wrap_at in (5, 7)
    )
    rows = [
        (1, f"Top\n\n{paragraph}\n\nEnd"),
        (2, f"{paragraph}\nmore"),
        (3, rewrapped),
    ]
    result_df = deduplicate_substrings(
        documents(spark, rows), "paragraph", rank=-col("doc_id")
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(1, "Top\n\n\nEnd"), *rows[1:]]
    )


def test_handles_edge_case_rows(spark):
    line, passage = sentence(1), sentence(2, 25)
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (20, line),
        (20, line),
        (None, line),
        (21, f"- {passage}"),
        (22, EDGE_CASE_TEXTS[-1]),
    ]
    expected = [*rows[:-3], (None, ""), rows[-2], (22, "ab  ")]
    result_df = deduplicate_substrings(documents(spark, rows)).select(
        "doc_id", "text", "n_chars", "rank", "`with.dot`"
    )
    assert_rows_equal(
        result_df,
        [
            (*row, None if row[1] is None else len(row[1]), "extra", "extra")
            for row in expected
        ],
    )
    assert deduplicate_substrings(documents(spark, [])).isEmpty()


def test_texts_without_duplicates_are_not_shuffled(large_spark, monkeypatch):
    stored_dfs = []
    monkeypatch.setattr(
        "caregrid.llm.substring_dedup.store",
        lambda df: stored_dfs.append(df) or store(df),
    )
    passage = sentence(0, 80)
    prefix = sentence(1, 30)
    suffix = sentence(2, 30)
    unchanged_rows = [
        *((doc_id, f"text {doc_id} {'x' * 5000}") for doc_id in range(200)),
        (200, passage),
    ]
    docs_df = documents(
        large_spark, [*unchanged_rows, (201, f"{prefix} {passage} {suffix}")]
    )
    result_df = deduplicate_substrings(docs_df).select("doc_id", "text")
    assert (
        0
        < sum(map(shuffled_bytes, [*stored_dfs, result_df]))
        < sum(len(text) for _, text in unchanged_rows) / 4
    )
    assert_rows_equal(result_df, [*unchanged_rows, (201, f"{prefix}  {suffix}")])
