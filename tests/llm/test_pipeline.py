"""Tests that run the pipeline stages in order on a corpus with one injected test case per stage."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import count

import corpus_pipeline
from caregrid.llm.queries import read_corpus_table, piece_vocabulary
from caregrid.llm.sentence_pieces import decode_documents
from caregrid.sources.scratch import store
from tests.llm.corpora import EDGE_CASE_TEXTS, sentence, add_conflicting_columns
from tests.support import create_arrow_table, assert_rows_equal, collect_tuples

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(data_dir: Path, **rows_by_table) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: sentence(doc_id, 60) for doc_id in range(60)}
    low_quality = {
        doc_id: sentence(doc_id, 60).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    banner = sentence(500, 40)
    benchmark_text = sentence(501, 20)
    texts = {
        doc_id: f"{banner}\n{text}" if doc_id < 20 else text
        for doc_id, text in clean.items()
    }
    # Document 200 only becomes a near-duplicate of document 0 after the banner is removed from document 0.
    injected = {
        200: f"{clean[0]} more",
        201: clean[30],
        202: f"{sentence(202, 60)} {benchmark_text}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, "site", len(text))
            for doc_id, text in (texts | low_quality | injected).items()
        ],
        labels=[(doc_id, int(doc_id in clean), 0) for doc_id in clean | low_quality],
        benchmark=[(1, benchmark_text)],
    )
    docs_df = add_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    expected_by_stage = (
        texts | injected,
        clean | injected,
        clean | {202: injected[202]},
        clean,
    )
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        input_dtypes = docs_df.dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1])) for row in expected.items()],
        )
    assert_rows_equal(
        decode_documents(
            corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), piece_vocabulary()
        ),
        clean.items(),
    )


def test_edge_case_rows_are_preserved_and_deduplicated(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, sentence(1))]
    data_dir = write_corpus(
        tmp_path,
        documents=[(*row, None, None, None) for row in rows * 2],
        benchmark=[(None, None)],
    )
    assert_rows_equal(
        decode_documents(corpus_pipeline.run(spark, data_dir), piece_vocabulary()), rows
    )


def test_empty_tables(spark, tmp_path):
    assert collect_tuples(
        corpus_pipeline.run(spark, write_corpus(tmp_path)).select(count("*"))
    ) == [(0,)]
