"""Remove boilerplate lines repeated across a site's pages, such as menus, notices and signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from caregrid.llm.frames import (
    KEY_COLUMNS,
    remove_spans,
    document_key,
    join_findings,
    map_texts,
    pack_documents,
)
from caregrid.llm.jaccard_join import near_duplicate_classes
from caregrid.llm.texts import WHITE_SPACE, Texts, to_binary_column, flatten_bytes
from caregrid.operators.joins import group_join
from caregrid.sources.scratch import store, store_with_metric

_LINES_SCHEMA = (
    "site long, id_key long, content_key long, start int, end int, line long"
)
_SITE_LINE_KEYS = ["site", "line"]


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate_lines(
    documents: DataFrame,
    host: Column | str = "source",
    ratio: float = 0.005,
    min_pages: int = 3,
    spans: str | None = "removed",
    template_ratio: float = 0.1,
) -> DataFrame:
    """Remove every line that appears on more than ``ratio`` of its host's pages.

    Lines are matched exactly after trimming ASCII whitespace, and counted once per page. Blank lines are kept.
    So are lines on fewer than ``min_pages`` pages, since a small site would otherwise lose all its text. Within
    a host, rows with identical text, or with no text, count as one page. Rows without a host form a single site.

    Near-duplicate pages containing a line also count once, so that a widely copied article is not removed from
    every copy. The exception is a line on more than ``template_ratio`` of the pages, which is removed regardless
    of page similarity, because a large template makes distinct pages look like near duplicates.

    Returns all rows and columns, with the remaining lines in ``text`` and its length in ``n_chars``. If ``spans``
    is set, that column holds the removed spans as code point offsets into the original text. Null text stays
    null, and empty input returns no rows.
    """
    pages = documents.select(xxhash64(host).alias("site"), *document_key(host), "text")
    frequent_lines = store(
        _find_frequent_lines(
            store(map_texts(pages, _extract_lines, _LINES_SCHEMA)), ratio, min_pages
        )
    )
    lines = frequent_lines.drop("uses", "site_pages")

    distinct_pages = count_distinct("content_key")
    page_ratio = col("pages") / col("site_pages")
    is_frequent = (col("pages") >= min_pages) & (page_ratio > ratio)
    candidates = (
        frequent_lines.groupBy(*_SITE_LINE_KEYS, "uses", "site_pages")
        .agg(distinct_pages.alias("pages"))
        .filter(is_frequent)
    )
    boilerplate, unconfirmed_count = store_with_metric(
        candidates.withColumn("sure", page_ratio > template_ratio), "count_if(NOT sure)"
    )
    if unconfirmed_count:
        confirmed = _with_deduplicated_page_counts(
            boilerplate.filter("NOT sure"), lines, pages
        ).filter(is_frequent)
        boilerplate = boilerplate.filter("sure").unionByName(confirmed)
    lines_to_remove = group_join(
        lines,
        boilerplate.select(*_SITE_LINE_KEYS, "uses"),
        _SITE_LINE_KEYS,
        "uses",
        "left_semi",
    )
    return remove_spans(pack_documents(documents, host), store(lines_to_remove), spans)


def _find_frequent_lines(lines: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Return occurrences of lines whose occurrence count meets the thresholds, with ``uses`` and ``site_pages``.

    The occurrence count is an upper bound on the distinct page count and is much cheaper to compute.
    """
    site_page_counts = (
        lines.filter("start = 0")
        .groupBy("site")
        .agg(count_distinct("content_key").alias("site_pages"))
    )
    non_blank_lines = lines.filter("line IS NOT NULL")
    occurrence_count = col("uses")
    line_counts = (
        non_blank_lines.groupBy(_SITE_LINE_KEYS)
        .agg(count("*").alias("uses"))
        .filter(occurrence_count >= min_pages)
    )
    frequent_lines = group_join(
        line_counts, site_page_counts, "site", "site_pages"
    ).filter(occurrence_count / col("site_pages") > ratio)
    return group_join(non_blank_lines, frequent_lines, _SITE_LINE_KEYS, "uses")


def _with_deduplicated_page_counts(
    line_counts: DataFrame, lines: DataFrame, pages: DataFrame
) -> DataFrame:
    """Recompute ``pages`` as a count of near-duplicate clusters, built from all pages with any of these lines."""
    line_counts = line_counts.drop("pages")
    occurrences = group_join(lines, line_counts, _SITE_LINE_KEYS, "uses")
    occurrences = store(
        occurrences.groupBy(*line_counts.columns, "content_key").agg(
            F.min("id_key").alias("id_key")
        )
    )
    texts = store(
        join_findings(pages, occurrences, "left_semi").selectExpr(
            "content_key AS doc_id", "text"
        )
    )
    clusters = near_duplicate_classes(texts).selectExpr(
        "doc_id AS content_key", "component_id"
    )
    clustered_occurrences = occurrences.join(clusters, "content_key")
    return clustered_occurrences.groupBy(line_counts.columns).agg(
        count_distinct("component_id").alias("pages")
    )


def _extract_lines(batch: pa.RecordBatch) -> list:
    """Extract and hash non-blank lines. A blank first line is emitted with a null hash so every page has a row."""
    texts = Texts.of(batch["text"])
    lines = texts.lines()
    line_strings = to_binary_column(
        texts.data, np.append(lines.starts, len(texts.data))
    ).view(pa.large_string())
    trimmed = Texts(*flatten_bytes(pc.ascii_trim(line_strings, WHITE_SPACE.decode())))
    is_blank = np.diff(trimmed.bounds) == 0
    line_indices = np.flatnonzero(
        ~is_blank | (lines.starts == texts.bounds[lines.rows])
    )
    hashes = trimmed.hashes(
        trimmed.bounds[line_indices], trimmed.bounds[line_indices + 1]
    )
    rows = lines.rows[line_indices]
    char_offsets = [
        texts.characters_before(byte_offsets[line_indices], rows)
        for byte_offsets in (lines.starts, lines.ends + 1)
    ]
    line_hashes = pa.array(hashes.view(np.int64), mask=is_blank[line_indices])
    return [
        *(batch[name].take(rows) for name in ("site", *KEY_COLUMNS)),
        *char_offsets,
        line_hashes,
    ]
