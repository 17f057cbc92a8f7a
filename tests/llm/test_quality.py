"""Tests for the quality classifier on held-out labels and edge-case rows."""

import shutil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caregrid.llm import queries
from caregrid.llm.quality import filter_by_quality, score_quality, train_quality_model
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
    collect_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed: int, num_words: int = 30) -> str:
    return " ".join(f"{word.upper()}!!" for word in prose(seed, num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, sentence(doc_id, 30) if doc_id % 2 else make_low_quality_text(doc_id))
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(70)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
    ]
    return train_quality_model(
        documents(spark, [*rows, (60, None), (61, "")]),
        add_conflicting_columns(create_dataframe(spark, LABELS_SCHEMA, labels)),
    )


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    labels = dict(
        collect_tuples(
            pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "quality"])
        )
    )
    scored = collect_tuples(queries.quality_scores(spark, data_dir))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in scored
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    shutil.copyfile(f"{data_dir}/documents.parquet", tmp_path / "documents.parquet")
    flipped = {
        doc_id: labels[doc_id] ^ held_out
        for doc_id, held_out, _, _ in scored
        if doc_id in labels
    }
    pq.write_table(
        pa.table({"doc_id": list(flipped), "quality": list(flipped.values())}),
        tmp_path / "labels.parquet",
    )
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scored)


def test_score_uses_full_text_and_is_independent_of_batching(model):
    texts = pa.array(
        [
            sentence(100, 500),
            f"{sentence(100, 500)} {make_low_quality_text(101, 40_000)}",
            *EDGE_CASE_TEXTS,
            "x",
            "x",
        ]
    )
    scores = model.scores(texts)
    assert scores[0] > 0.9 > 0.1 > scores[1]
    assert np.array_equal(
        scores, [model.scores(texts[i : i + 1])[0] for i in range(len(texts))]
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, sentence(7)),
            (None, sentence(7)),
            (30, make_low_quality_text(8)),
        ],
    )
    scored = collect_tuples(
        score_quality(docs_df, model).select("doc_id", "text", "score")
    )
    assert len(scored) == docs_df.count() and all(
        0 <= score <= 1 for _, _, score in scored
    )
    assert len({score for _, text, score in scored if not (text or "").strip()}) == 1
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "score"),
        [(*row[:2], "extra") for row in scored if row[2] >= 0.3],
    )


def test_scores_default_to_one_half_without_training_examples(spark):
    untrained = train_quality_model(
        documents(spark, []), create_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert untrained.scores(pa.array(["any text", None])).tolist() == [0.5, 0.5]
    assert score_quality(documents(spark, []), untrained).isEmpty()
