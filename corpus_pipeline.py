"""From raw documents to token ids: filter by quality, strip boilerplate, deduplicate, decontaminate, encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve their input columns. See each stage's operator for how it handles edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from caregrid.llm.decontamination import drop_contaminated
from caregrid.llm.jaccard_join import drop_near_duplicates
from caregrid.llm.line_dedup import drop_boilerplate_lines
from caregrid.llm.quality import filter_by_quality
from caregrid.llm.queries import (
    QUALITY_THRESHOLD,
    read_corpus_table,
    piece_vocabulary,
    quality_model,
)
from caregrid.llm.sentence_pieces import encode_documents
from caregrid.session import build_session
from caregrid.sources.scratch import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return filter_by_quality(docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of a source. Documents are kept even if their text ends up empty."""
    return drop_boilerplate_lines(docs, spans=None).select(
        *(f"`{name}`" for name in docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, verified by round-trip decoding. Null text yields null ids."""
    return encode_documents(docs, piece_vocabulary())


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line or from ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
