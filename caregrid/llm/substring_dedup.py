"""Deduplicate lines, paragraphs and passages across a corpus, keeping the earliest occurrence."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lag,
    lead,
    lit,
    when,
    xxhash64,
)

from caregrid.llm.arrays import enumerate_runs, offsets
from caregrid.llm.frames import (
    KEY_COLUMNS,
    remove_spans,
    document_key,
    join_findings,
    map_texts,
    pack_documents,
    text_chunks,
)
from caregrid.llm.texts import (
    MULTIPLIERS,
    NOT_ALPHANUMERIC,
    Spans,
    Texts,
    rolling_hashes,
)
from caregrid.operators.joins import group_join
from caregrid.sources.scratch import store

# Bytes of text per map-side combine. Each chunk is reduced to one candidate per digest before the shuffle.
COMBINED_BYTES = 2**23

_PRECEDENCE = ("rank", *KEY_COLUMNS)
_UNITS_SCHEMA = """rank long, id_key long, content_key long, start int, end int, word int, high long, low long,
    beaten boolean, beats boolean"""

# Sentinel ``word`` value for lines and paragraphs. For a window, ``word`` is its first word's index in the text.
_WHOLE_UNIT = -1


def deduplicate_substrings(
    documents: DataFrame,
    unit: str = "line",
    least_words: int = 5,
    passage_words: int | None = 50,
    rank: Column | str = "doc_id",
) -> DataFrame:
    """Remove duplicate units of text across the corpus, keeping the earliest occurrence of each.

    A ``unit`` is a ``"line"``, or a ``"paragraph"`` delimited by lines without words. Units are compared
    by a 128-bit digest of their words, ignoring case, punctuation and spacing. Units with fewer than
    ``least_words`` words repeat by chance and are always kept. The earliest occurrence has the smallest ``rank``
    (an integer or a timestamp), then the smallest ``doc_id``, then the smallest offset; nulls sort last.

    To also catch passages embedded within a line, windows of half of ``passage_words`` words are treated as
    units. They are selected as minimizers, so any two identical passages of ``passage_words`` words share at
    least one. At the boundaries of each run of duplicate windows, a second pass compares windows at every word
    offset, so the passage is removed in full. Set ``passage_words`` to None to disable passage matching.

    Returns every row with all its columns, the deduplicated ``text``, its ``n_chars``, and the ``removed`` spans
    as code point offsets into the original text. Null and empty texts are unchanged. Rows with the same ``doc_id``,
    ``rank`` and ``text`` count as one document and get the same edits. Empty input returns an empty DataFrame.
    """
    if unit not in ("line", "paragraph"):
        raise ValueError(f"unit must be 'line' or 'paragraph', not {unit!r}")
    rank = coalesce(
        (col(rank) if isinstance(rank, str) else rank).cast("long"), lit(2**63 - 1)
    )
    ranked = documents.select(rank.alias("rank"), *document_key(rank), "text")
    length = (passage_words + 1) // 2 if passage_words else None
    split = partial(
        _extract_units,
        paragraphs=unit == "paragraph",
        least_words=least_words,
        length=length,
    )
    matches = store(
        _flag_duplicates(ranked, split)
        .filter("repeated")
        .select(*KEY_COLUMNS, "start", "end", "word", "high", "later")
    )
    duplicate_spans = matches.filter("later").select(*KEY_COLUMNS, "start", "end")
    if length:
        anchors = store(
            _find_anchors(matches.filter(col("word") != _WHOLE_UNIT), length)
        )
        boundary_windows = _flag_duplicates(
            join_findings(ranked, anchors),
            partial(_windows_around_anchors, length=length),
        )
        duplicate_spans = duplicate_spans.union(
            store(boundary_windows.filter("later").select(duplicate_spans.columns))
        )
    return remove_spans(pack_documents(documents, rank), duplicate_spans)


def _find_anchors(windows: DataFrame, length: int) -> DataFrame:
    """Collect, per document, the word offsets of windows that lie near the edge of a removed run in any document.

    Windows deeper inside a run are skipped, since extending them would only reach words that are already removed.
    """
    by_document = Window.partitionBy(*KEY_COLUMNS).orderBy("word")
    word_index = col("word")
    is_interior = (word_index - lag(word_index).over(by_document) < length) & (
        lead(word_index).over(by_document) - word_index < length
    )
    duplicates = windows.filter("later").withColumn(
        "edge", ~is_interior.eqNullSafe(True)
    )
    near_edge = duplicates.withColumn(
        "near", F.max("edge").over(by_document.rangeBetween(-length, length))
    ).filter("near")
    anchors = group_join(
        windows,
        near_edge.groupBy("high").agg(count("*").alias("uses")),
        "high",
        "uses",
        "left_semi",
    )
    return anchors.groupBy(*KEY_COLUMNS).agg(collect_set("word").alias("anchors"))


def _flag_duplicates(
    ranked: DataFrame, split: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Flag each unit as ``later`` if it has an earlier occurrence, and as ``repeated`` if it occurs more than once."""
    units = map_texts(
        ranked,
        partial(_deduplicate_batch, split),
        _UNITS_SCHEMA,
        chunk_bytes=COMBINED_BYTES,
    )
    # Only a digest's candidates share a partition. Known duplicates are salted by position to avoid skew.
    by_digest = Window.partitionBy("high", "low", "salt")
    salted = units.withColumn(
        "salt", when(col("beaten"), xxhash64(*KEY_COLUMNS, "start"))
    )
    flagged = salted.withColumn(
        "later",
        col("beaten") | (F.rank().over(by_digest.orderBy(*_PRECEDENCE, "start")) > 1),
    )
    return flagged.withColumn("repeated", col("beats") | F.max("later").over(by_digest))


def _deduplicate_batch(
    split: Callable[[pa.RecordBatch], np.ndarray], batch: pa.RecordBatch
) -> list:
    """Extract units from the batch's distinct documents, flagging those with an earlier or later copy in the batch."""
    precedence = np.column_stack([batch[name].to_numpy() for name in _PRECEDENCE])
    sorted_batch = batch.take(np.unique(precedence, axis=0, return_index=True)[1])
    units = np.hstack(
        [split(sorted_batch[chunk]) for chunk in text_chunks(sorted_batch["text"])]
    )
    digests = units[-2:]
    has_earlier_copy = np.zeros(units.shape[1], bool)
    digest_order = np.lexsort(digests)
    has_earlier_copy[digest_order[1:]] = ~np.diff(digests[:, digest_order]).any(axis=0)
    has_later_copy = np.zeros_like(has_earlier_copy)
    has_later_copy[digest_order[:-1]] = has_earlier_copy[digest_order[1:]]
    return [*units, has_earlier_copy, has_later_copy]


def _extract_units(
    batch: pa.RecordBatch, paragraphs: bool, least_words: int, length: int | None
) -> np.ndarray:
    """Extract the lines or paragraphs, plus the ``length``-word windows selected as minimizers."""
    texts, words, hashes = _tokenize_and_hash(batch)
    units = _whole_unit_bounds(texts.lines(), words, paragraphs)
    units = units[:, units[1] - units[0] >= least_words]
    n_whole_units = units.shape[1]
    if length:
        units = np.hstack(
            [
                units,
                _window_bounds(
                    words, _select_minimizers(hashes, words, length), length
                ),
            ]
        )
    return _build_unit_records(batch, texts, words, hashes, units, n_whole_units)


def _windows_around_anchors(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Extract every ``length``-word window that overlaps a window starting at one of the text's ``anchors``."""
    texts, words, hashes = _tokenize_and_hash(batch)
    bounds = offsets(words.counts)
    rows, _ = enumerate_runs(batch["anchors"].value_lengths().to_numpy())
    anchors = bounds[rows] + batch["anchors"].flatten().to_numpy()
    coverage_deltas = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(coverage_deltas, np.maximum(anchors - length + 1, bounds[rows]), 1)
    np.add.at(
        coverage_deltas, np.minimum(anchors + length, bounds[rows + 1] - length + 1), -1
    )
    return _build_unit_records(
        batch,
        texts,
        words,
        hashes,
        _window_bounds(words, np.flatnonzero(np.cumsum(coverage_deltas)), length),
        0,
    )


def _tokenize_and_hash(batch: pa.RecordBatch) -> tuple[Texts, Spans, np.ndarray]:
    texts = Texts.folded(batch["text"])
    words = texts.words(NOT_ALPHANUMERIC)
    return texts, words, texts.hashes(words.starts, words.ends)


def _build_unit_records(
    batch: pa.RecordBatch,
    texts: Texts,
    words: Spans,
    hashes: np.ndarray,
    units: np.ndarray,
    n_whole_units: int,
) -> np.ndarray:
    """Build an array with one column per unit: its document's sort keys, its span, its ``word`` and its digest.

    The first ``n_whole_units`` units are lines or paragraphs. Identical units appear in text order.
    """
    start_words, end_words, start_bytes, end_bytes = units
    high, low = (
        rolling_hashes(hashes, start_words, end_words, multiplier)
        for multiplier in MULTIPLIERS
    )
    # A line must not count as an earlier occurrence of a window that covers exactly the same words.
    low[n_whole_units:] ^= 1
    rows = words.rows[start_words]
    word_indices = start_words - offsets(words.counts)[rows]
    word_indices[:n_whole_units] = _WHOLE_UNIT
    char_offsets = [
        texts.characters_before(positions, rows)
        for positions in (start_bytes, end_bytes)
    ]
    return np.array(
        [
            *(batch[name].to_numpy()[rows] for name in _PRECEDENCE),
            *char_offsets,
            word_indices,
            high,
            low,
        ]
    )


def _window_bounds(words: Spans, start_words: np.ndarray, length: int) -> np.ndarray:
    """Return the bounds of the windows at ``start_words``, in the same layout as :func:`_whole_unit_bounds`."""
    return np.array(
        [
            start_words,
            start_words + length,
            words.starts[start_words],
            words.ends[start_words + length - 1],
        ]
    )


def _whole_unit_bounds(lines: Spans, words: Spans, paragraphs: bool) -> np.ndarray:
    """Return unit bounds as four rows: start word, end word, start byte and end byte (including the line break)."""
    bounds = np.append(np.searchsorted(words.starts, lines.starts), len(words.starts))
    first_lines = last_lines = np.flatnonzero(np.diff(bounds))
    if paragraphs:
        # Add the row index so line numbers are consecutive only within the same text.
        line_numbers = first_lines + lines.rows[first_lines]
        first_lines = first_lines[np.diff(line_numbers, prepend=-2) != 1]
        last_lines = last_lines[np.diff(line_numbers, append=-2) != 1]
    return np.array(
        [
            bounds[first_lines],
            bounds[last_lines + 1],
            lines.starts[first_lines],
            lines.ends[last_lines] + 1,
        ]
    )


def _select_minimizers(hashes: np.ndarray, words: Spans, length: int) -> np.ndarray:
    """Select the window with the smallest hash from every ``length`` consecutive ``length``-word windows."""
    max_hash = np.iinfo(np.int64).max
    start_words = np.flatnonzero(
        np.arange(len(hashes)) + length <= offsets(words.counts)[words.rows + 1]
    )
    values = np.full(len(hashes) + 2 * length, max_hash)
    values[start_words + length - 1] = window_hashes = rolling_hashes(
        hashes, start_words, start_words + length, MULTIPLIERS[0]
    )
    # A hash is a minimizer if and only if it equals the largest sliding minimum among the ranges that contain it.
    for combine in (np.minimum, np.maximum):
        width = 1
        while width < length:
            step = min(width, length - width)
            values = combine(values[:-step], values[step:])
            width = width + step
    return start_words[values[start_words] == window_hashes]
