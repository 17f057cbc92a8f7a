"""Tests for the array helpers against pure-Python references, and for sample size limits."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caregrid.llm.arrays import time_major_order, slice_by_weight
from caregrid.llm.frames import sample_rows, limit_by_bytes
from caregrid.llm.texts import WHITE_SPACE, Texts, ngram_hashes
from tests.support import assert_rows_equal, collect_tuples

TEXTS = st.lists(
    st.none() | st.text("ab é😀\n\t\x00", max_size=40) | st.text("ab", max_size=40),
    min_size=1,
)


def assert_hashes_match_values_one_to_one(hashes, values) -> None:
    assert (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_offsets_and_ngram_hashes_match_reference(values):
    texts = Texts.of(pa.array(["skipped", *values], pa.string())[1:])
    spans = texts.words(WHITE_SPACE)
    expected = [list(re.finditer(r"[^ \t\n]+", value or "")) for value in values]
    assert spans.counts.tolist() == [len(words) for words in expected]
    char_offsets = (
        texts.characters_before(byte_offsets, spans.rows)
        for byte_offsets in (spans.starts, spans.ends)
    )
    assert list(zip(*char_offsets, strict=True)) == [
        word.span() for words in expected for word in words
    ]

    hashes = texts.hashes(spans.starts, spans.ends)
    assert_hashes_match_values_one_to_one(
        hashes, [word[0] for words in expected for word in words]
    )
    ngrams = [
        words[start : start + 3]
        for words in expected
        if words
        for start in range(max(len(words) - 2, 1))
    ]
    assert_hashes_match_values_one_to_one(
        ngram_hashes(hashes, spans.counts, 3)[0],
        [tuple(word[0] for word in ngram) for ngram in ngrams],
    )


def test_time_major_order_puts_longer_sequences_first():
    order, steps = time_major_order(np.array([1, 0, 3, 2]))
    assert (order.tolist(), steps.tolist()) == ([1, 4, 0, 2, 5, 3], [0, 3, 5, 6])


def test_slice_by_weight_splits_after_oversized_item():
    assert list(slice_by_weight(np.array([4, 4, 100, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "repeat('x', 100) AS text")
    sample = collect_tuples(sample_rows(df, 70, "id"))
    assert len(sample) == 70
    assert_rows_equal(sample_rows(df.repartition(7), 70, "id"), sample)
    assert limit_by_bytes(sample_rows(df, 70, "id"), "text", 2050).count() == 20
