"""Personal data (PII) detection and redaction: regexes for verifiable formats, and a trained tagger for the rest."""

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, struct

from caregrid.llm.crf import Span, SpanTagger
from caregrid.llm.frames import (
    select_document_columns,
    limit_arrow_batch_size,
    map_texts,
    sample_rows,
    text_chunks,
    unpack_documents,
    limit_by_bytes,
)

_FINDINGS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind of PII to (prefilter regex, full pattern, match validator).
# The optional domain and the lookbehind do not affect results. They keep matching linear-time on long runs of
# letters or digits.
PATTERNS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (
        r"\.[0-9]+\.[0-9]",
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4_address,
    ),
    "card": (
        r"[0-9][0-9 -]{11}",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    "phone": (
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def train_tagger(
    examples: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 4 * 2**20,
    epochs: int = 8,
    penalty: float = 0.003,
) -> SpanTagger:
    """Train the tagger on a DataFrame of ``text`` and ``spans`` (``kind``, ``start``, ``end``, in code points).

    Uses a hash-based sample of whole texts, capped at ``max_examples`` rows and ``max_bytes``. Null spans are
    treated as empty. A tagger trained on no examples predicts no spans.
    """
    valid_spans_expr = "filter(coalesce(spans, array()), span -> span.kind IS NOT NULL AND span.start < span.end) AS spans"
    sample_df = limit_by_bytes(
        sample_rows(
            examples.selectExpr("text", valid_spans_expr), max_examples, "text"
        ),
        "text",
        max_bytes,
    )
    rows = sorted(
        sample_df.selectExpr("xxhash64(*) AS draw", "*").collect(),
        key=lambda row: row.draw,
    )
    spans = [[(span.kind, span.start, span.end) for span in row.spans] for row in rows]
    return SpanTagger.train([row.text for row in rows], spans, epochs, penalty)


def find_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in the full ``text`` of each row, as end-exclusive code point offsets.

    Spans flagged ``by_pattern`` are the leftmost non-overlapping matches of each kind in :data:`PATTERNS` that
    pass validation. Tagger spans are added only where they overlap no pattern match. Spans are sorted by start,
    then by kind in listed order. Null or empty text has no spans, and empty input returns no rows.
    """
    return map_texts(
        select_document_columns(documents),
        lambda batch: [batch["doc_id"], _spans(batch["text"], tagger)],
        _FINDINGS_SCHEMA,
    )


def redact_personal_data(
    documents: DataFrame, tagger: SpanTagger, mask: str = "[{kind}]"
) -> DataFrame:
    """Replace each span :func:`find_personal_data` detects in ``text`` with ``mask``, keeping all rows and columns.

    Overlapping spans share one mask, using the first span's kind. ``n_chars`` is recomputed. Rows are redacted
    independently, including duplicates. Null or empty text is unchanged, and empty input returns no rows.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        detected_spans = (
            spans
            for chunk in text_chunks(texts)
            for spans in _spans(texts[chunk], tagger)
        )
        rows = zip(texts.to_pylist(), detected_spans, strict=True)
        return pa.array(
            [text and _mask_spans(text, spans, mask) for text, spans in rows],
            pa.string(),
        )

    redacted_df = limit_arrow_batch_size(documents).select(
        struct("*").alias("document"), redact_texts("text").alias("text")
    )
    return unpack_documents(
        redacted_df, text=col("text"), n_chars=length("text").cast("long")
    )


def _spans(texts: pa.Array, tagger: SpanTagger) -> list[list[tuple]]:
    matches_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (prefilter, pattern, is_valid) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            matches = pattern.finditer(texts[row].as_py())
            matches_by_row[row] += [
                (kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    rows = zip(texts, matches_by_row, tagger.spans(texts), strict=True)
    return [
        _merge_spans(text.as_py() if tagger_spans else "", pattern_spans, tagger_spans)
        for text, pattern_spans, tagger_spans in rows
    ]


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask.format(kind=kind)]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _merge_spans(
    text: str, pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[tuple]:
    spans = [(*span, True) for span in sorted(pattern_spans, key=lambda span: span[1])]
    starts = [span[1] for span in spans]
    prefix_max_ends = list(accumulate((span[2] for span in spans), max, initial=0))
    for kind, start, end in tagger_spans:
        # Tokens include adjacent sentence punctuation, so trim it from the end of the span.
        end = start + len(text[start:end].rstrip(".,;:!?"))
        if start < end and prefix_max_ends[bisect_left(starts, end)] <= start:
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: span[1])
