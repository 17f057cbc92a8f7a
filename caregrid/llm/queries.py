"""Queries that run each operator with its production settings on a folder of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit

from caregrid.llm.decontamination import find_contamination
from caregrid.llm.jaccard_join import near_duplicate_classes
from caregrid.llm.known_licences import known_licences
from caregrid.llm.licences import scan_licences
from caregrid.llm.line_dedup import drop_boilerplate_lines
from caregrid.llm.main_text import extract_main_text, train_labeller
from caregrid.llm.neighbours import build_index, nearest_neighbours
from caregrid.llm.personal_data import PATTERNS, find_personal_data, train_tagger
from caregrid.llm.personal_examples import generate_examples
from caregrid.llm.quality import QualityModel, score_quality, train_quality_model
from caregrid.llm.sentence_pieces import Vocabulary, encode_documents
from caregrid.llm.substring_dedup import deduplicate_substrings
from caregrid.sources.tables import table_path

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3

PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(folder, name))


def held_out() -> Column:
    """Return a predicate on ``doc_id`` that selects the 20% of documents held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the folder's labels, excluding the held-out set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out())
    return train_quality_model(read_corpus_table(spark, folder, "documents"), labels)


def piece_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the SentencePiece vocabulary from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and report the removed spans per document."""
    return _summarise_removals(
        deduplicate_substrings(
            read_corpus_table(spark, folder, "documents").select("doc_id", "text")
        )
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as token ids and check that they decode back to the original text."""
    return encode_documents(
        read_corpus_table(spark, folder, "documents"), piece_vocabulary()
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages, train_labeller(pages))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(
        read_corpus_table(spark, folder, "documents"), known_licences(spark)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise PII per document: match counts by pattern, a digest of those matches, and all ``kind:start:end`` spans."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = find_personal_data(
        read_corpus_table(spark, folder, "documents"),
        train_tagger(generate_examples(spark)),
    )
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each document's highest score and all matches."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_corpus_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "zeroifnull(array_max(matches.score)) AS score",
        "matches",
    )


def neighbour_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all vectors, of each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents, and report the removed spans per document."""
    return _summarise_removals(
        drop_boilerplate_lines(
            read_corpus_table(spark, folder, "documents").select(
                "doc_id", "text", "source"
            )
        )
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return near_duplicate_classes(read_corpus_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out from training."""
    scored = score_quality(
        read_corpus_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _summarise_removals(documents: DataFrame) -> DataFrame:
    removed_chars_sql = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_chars"
    return documents.selectExpr(
        "doc_id", "text", "n_chars", removed_chars_sql, "removed"
    )
