"""Detect licences by the digest of their canonical form, using only built-in Spark expressions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from caregrid.llm.frames import select_document_columns
from caregrid.operators.joins import skew_join
from caregrid.sources.scratch import store

# Equivalent spellings and phrases in licence text, lowercased and without punctuation. Based on the
# equivalent words in the SPDX matching guidelines.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright line, optionally after comment markers. A year, symbol or placeholder is required,
# because a wrapped line of prose can also start with the word "copyright".
COPYRIGHT_LINE = (
    r"[^\p{L}\p{N}\n(©]*+(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[])|©|\(c\)[ \t]*+\d{4}).*"
)

# Matches numbered and lettered list markers, which vary between copies of a licence.
BULLET = r"[^\p{L}\p{N}\n]*+(?:\d{1,2}|[a-z])[.)][ \t]"

# Patterns for phrases that introduce a licence name, and for optional words and trailing version zeros.
GRANT = (
    r" (?:(?:this )?(?:work|project|software|file|code|content|text|document) is )?"
    r"(?:licensed|released|distributed|published|available) under(?: the terms of)?(?= )"
)
OPTIONAL_WORDS = r" (?:(?:the|an?|version|v|(?<=\d )0)(?= )|v(?=\d))"

_RESERVED = "allrightsreserved"


def canonical_lines(text: Column | str) -> Column:
    """Normalise text to its canonical form, keeping only letters, digits and line breaks.

    Lowercases the text, strips punctuation, spacing, bullets and copyright lines, and unifies equivalent wordings.
    """
    lowercased = _apply_replacement(lower(coalesce(text, lit(""))), ("&", " and "))
    stripped = regexp_replace(lowercased, f"(?md)^(?:{COPYRIGHT_LINE}|{BULLET})", "")
    padded = concat(lit(" "), _apply_replacement(stripped, ("\n", " \n ")), lit(" "))
    words = regexp_replace(padded, r"[^\p{L}\p{N}\n](?:[^\p{L}\p{N}\n]++|(?<! ))", " ")
    # Wrap the expression in an array so it is evaluated once despite being referenced three times.
    normalised_spelling = transform(array(words), _normalise_spelling)[0]
    normalised_wording = regexp_replace(
        regexp_replace(normalised_spelling, GRANT, " licensed under"),
        OPTIONAL_WORDS,
        " ",
    )
    return _apply_replacement(normalised_wording, (" ", ""))


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Build a (``licence``, ``digest``) catalogue from (``licence``, ``text``) rows, skipping texts with no words."""
    canonical = texts.select(
        "licence", _join_lines(canonical_lines("text")).alias("form")
    )
    return canonical.filter("form != ''").select("licence", _digest("form"))


def scan_licences(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``doc_id``, the sorted ``licences`` detected and a ``whole_text`` flag for each input row.

    The full text, each paragraph and each line are looked up in ``catalogue`` (see :func:`build_catalogue`) by the
    SHA-256 of their canonical form. ``whole_text`` is true if the full text matches. A notice on its own line is
    detected, but a licence mentioned mid-sentence or with modified terms is not. A null or empty text has no
    licences, and catalogue rows containing a null are ignored. Either DataFrame may be empty.
    """
    licences_by_digest = store(
        catalogue.filter("licence IS NOT NULL")
        .groupBy("digest")
        .agg(collect_set("licence").alias("licences"))
    )

    full_text = array(_join_lines(col("lines")))
    paragraphs_and_lines = array_union(
        transform(split("lines", "\n\n+"), _join_lines), split("lines", "\n")
    )
    canonical = select_document_columns(documents).select(
        "doc_id", canonical_lines("text").alias("lines")
    )
    segments = canonical.withColumn("content", xxhash64("lines")).select(
        "doc_id",
        "content",
        posexplode(array_union(full_text, paragraphs_and_lines)).alias("place", "form"),
    )
    # Always keep each document's full-text row to avoid joining the result back to the documents.
    digests = store(
        segments.filter("place = 0 OR form != ''").select(
            "doc_id", "content", "place", _digest("form")
        )
    )
    matches = skew_join(digests, licences_by_digest, "digest", "left").filter(
        "place = 0 OR licences IS NOT NULL"
    )
    licences_by_document = matches.groupBy("doc_id", "content").agg(
        expr("array_sort(array_distinct(flatten(collect_set(licences)))) AS licences"),
        expr("bool_or(place = 0 AND licences IS NOT NULL) AS whole_text"),
        expr("count_if(place = 0) AS copies"),
    )
    return licences_by_document.withColumn(
        "copy", expr("explode(sequence(1, copies))")
    ).select("doc_id", "licences", "whole_text")


def _normalise_spelling(words: Column) -> Column:
    replacements = [(f" {old} ", f" {new} ") for old, new in SPELLING_VARIANTS.items()]
    return when(
        words.rlike(f" (?:{'|'.join(SPELLING_VARIANTS)}) "),
        reduce(_apply_replacement, replacements, words),
    ).otherwise(words)


def _apply_replacement(text: Column, pair: tuple[str, str]) -> Column:
    return replace(text, *map(lit, pair))


def _join_lines(lines: Column) -> Column:
    """Concatenate lines, dropping a leading "All rights reserved" left over from the copyright notice."""
    return regexp_replace(
        _apply_replacement(lines, ("\n", "")), f"^{_RESERVED}(?=.)", ""
    )


def _digest(column_name: str) -> Column:
    return unhex(sha2(column_name, 256)).alias("digest")
