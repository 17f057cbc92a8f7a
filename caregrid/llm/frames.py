"""Shared Spark helpers for corpus operators: size-limited batching, sampling and document editing."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caregrid.llm.arrays import slice_by_weight
from caregrid.operators.joins import split_by_keys

# Approximate bytes of text a task processes at a time, to bound memory use and make good use of CPU caches.
CHUNK_BYTES = 2**20

# Join key between findings and their documents; see :func:`document_key`.
KEY_COLUMNS = ("id_key", "content_key")

# With Spark's default, each Python worker and its input buffers can hold several copies of a 64 MB batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_SPAN_REMOVAL_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already configured, and return ``rows`` unchanged."""
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return rows


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(column).fill_null(0).to_numpy() + np.int64(1), chunk_bytes
    )


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to size-limited chunks of rows. It must return the columns of ``schema``."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch[column], chunk_bytes):
                yield pa.record_batch(
                    list(function(batch[chunk])), schema=output_schema
                )

    return limit_arrow_batch_size(rows).mapInArrow(map_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def select_document_columns(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect, plus any ``extra_columns``."""
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )


def document_key(*extra_keys: Column | str) -> list[Column]:
    """Build the non-null :data:`KEY_COLUMNS`, equal for rows with the same ``doc_id``, ``text`` and ``extra_keys``."""
    id_key = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [
        id_key.alias(KEY_COLUMNS[0]),
        xxhash64("text", *extra_keys).alias(KEY_COLUMNS[1]),
    ]


def pack_documents(documents: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Add the key columns and nest each row in a ``document`` struct to avoid name collisions with working columns."""
    return documents.select(*document_key(*extra_keys), struct("*").alias("document"))


def unpack_documents(rows: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``document`` struct into top-level columns, adding or replacing the given ``columns``."""
    overrides = {name.lower(): column.alias(name) for name, column in columns.items()}
    field_names = rows.schema["document"].dataType.names
    document_columns = [
        overrides.pop(name.lower(), col("document")[name].alias(name))
        for name in field_names
    ]
    return rows.select(*document_columns, *overrides.values())


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or semi join materialized ``findings`` on :data:`KEY_COLUMNS`. Most unmatched texts are not shuffled."""
    candidates, _ = split_by_keys(documents, findings, KEY_COLUMNS)
    return candidates.join(findings.hint("merge"), list(KEY_COLUMNS), how)


def remove_spans(
    documents: DataFrame, spans: DataFrame, spans_column: str | None = "removed"
) -> DataFrame:
    """Remove ``spans`` (key columns, ``start``, ``end``) from the texts in :func:`pack_documents` output and unpack it.

    If set, ``spans_column`` lists the disjoint removed ranges as end-exclusive code point offsets into the original
    text. ``n_chars`` is recomputed. Only texts that may have spans are shuffled, and only those that do are sent
    to Python. ``spans`` is read twice, so it should be materialized.
    """
    arrow_type = pa.struct(arrow_schema(_SPAN_REMOVAL_SCHEMA))

    @arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists.to_pylist(), strict=True)
        return pa.array(
            (
                ranges and _remove_text_spans(text.as_py(), ranges)
                for text, ranges in pairs
            ),
            arrow_type,
            size=len(texts),
        )

    spans_by_document = spans.groupBy(*KEY_COLUMNS).agg(
        collect_list(array("start", "end")).alias("cuts")
    )
    candidates, unaffected = split_by_keys(documents, spans, KEY_COLUMNS)
    joined = candidates.join(spans_by_document.hint("merge"), list(KEY_COLUMNS), "left")
    edited = joined.withColumn(
        "cut",
        remove_spans_udf(when(col("cuts").isNotNull(), col("document.text")), "cuts"),
    )
    edited = edited.select("document", "cut").union(
        unaffected.select("document", lit(None))
    )
    text = coalesce("cut.text", "document.text")
    extra_columns = (
        {spans_column: coalesce("cut.spans", array())} if spans_column else {}
    )
    return unpack_documents(
        edited, text=text, n_chars=length(text).cast("long"), **extra_columns
    )


def sample_rows(rows: DataFrame, max_rows: int, hash_column: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``hash_column``, independent of row order and partitioning."""
    sample_hash = pmod(xxhash64(hash_column), lit(2**62))
    # Without this filter, every task would return its own ``max_rows`` candidates.
    prefilter = sample_hash <= min(
        2**62, 2**62 * (2 * max_rows + 50) // max(rows.count(), 1)
    )
    return (
        rows.where(prefilter)
        .orderBy(sample_hash, xxhash64(*rows.columns))
        .limit(max_rows)
    )


def limit_by_bytes(sample: DataFrame, column: str, max_bytes: int) -> DataFrame:
    """Limit a bounded sample to at most ``max_bytes`` of text in total, without truncating any text."""
    size = coalesce(octet_length(column), lit(0))
    running_total = F.sum(size).over(
        Window.partitionBy(size < 0).orderBy(xxhash64(*sample.columns))
    )
    return (
        sample.where(size <= max_bytes // 10)
        .withColumn("_bytes", running_total)
        .where(col("_bytes") <= max_bytes)
        .drop("_bytes")
    )


def _remove_text_spans(
    text: str, spans: list[list[int]]
) -> tuple[str, list[tuple[int, int]]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(merged.pop()[1], end)
        merged.append((start, end))
    start, end = merged[-1]
    if end > len(text):
        # The last line has no trailing newline, so remove the preceding newline instead.
        merged[-1] = (start - text.endswith("\n", 0, start), len(text))
    retained_ranges = zip(
        [0, *(end for _, end in merged)],
        [*(start for start, _ in merged), len(text)],
        strict=True,
    )
    return "".join(text[start:end] for start, end in retained_ranges), merged
