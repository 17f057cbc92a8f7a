"""Detect exact and near copies of benchmark items in training text using rare n-gram seeds and sequence alignment."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    log,
    percent_rank,
    size,
    struct,
    when,
)

from caregrid.llm.alignment import MATCH, align
from caregrid.llm.arrays import from_lists, offsets, to_lists
from caregrid.llm.frames import (
    KEY_COLUMNS,
    arrow_schema,
    document_key,
    map_texts,
    pack_documents,
    text_chunks,
    unpack_documents,
)
from caregrid.llm.texts import NOT_ALPHANUMERIC, Spans, Texts, ngram_hashes
from caregrid.operators.joins import group_join, probe_join, skew_join
from caregrid.sources.scratch import store, store_with_metric

# Bits per seed and maximum size (32 MB) of the Bloom filter that drops non-matching n-grams before the shuffle.
FILTER_BITS_PER_SEED = 4096
MAX_FILTER_BITS = 2**28

_MATCHES_SCHEMA = "array<struct<item_id: long, score: double, start: int, end: int>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for treating a passage as a copy of a benchmark item.

    Seeds are the n-grams of ``seed_words`` words that rank in the rarest ``seed_share`` of their item. The required
    alignment score, in words, is ``least_score`` times the item's length, clipped between ``least_words`` and
    ``enough_words`` and capped at the item's length. Each substitution, insertion or deletion costs half a word.
    """

    seed_words: int = 3
    seed_share: float = 2 / 3
    least_score: float = 0.4
    least_words: int = 8
    enough_words: int = 13

    def points_needed(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score required to match items of the given lengths."""
        return MATCH * np.minimum(
            word_counts,
            np.clip(
                self.least_score * word_counts, self.least_words, self.enough_words
            ),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add a ``matches`` column listing the benchmark items (``item_id``, ``text``) found in each document.

    Matching ignores case and punctuation. Each item that shares a seed with a document is aligned with the
    passage around that seed. A match contains the ``item_id``, the ``score`` of the item's best alignment
    (1 for a complete verbatim copy) and its ``start`` and ``end`` in code points. Matches are sorted by
    descending score, with ties broken by ascending ``item_id``.

    N-gram frequencies come from the benchmark, so an item that leaked into a third of the corpus keeps its seeds,
    and each document's result is independent of the others. Null or empty texts have no matches, items shorter
    than a seed never match, and items are deduplicated. Either DataFrame may be empty.
    """
    return unpack_documents(
        _with_matches(documents, benchmark, rule), matches=col("matches")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents for which :func:`find_contamination` finds a match and return the rest unchanged."""
    return (
        _with_matches(documents, benchmark, rule)
        .filter("size(matches) = 0")
        .select("document.*")
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    unique_items = benchmark.selectExpr(
        "xxhash64(item_id, text) AS item", "bigint(item_id) AS item_id", "text"
    ).distinct()
    tokenized = map_texts(
        unique_items,
        partial(_tokenize_items, rule),
        "item long, item_id long, words array<long>, grams array<long>",
    )
    items = store(tokenized.filter(size("words") >= rule.seed_words))
    seeds, seed_count = store_with_metric(_select_rare_seeds(items, rule))

    find_hits = partial(
        _find_candidate_hits, rule, _build_bloom_filter(seeds, seed_count)
    )
    keyed_texts = documents.select(*document_key(), "text")
    hits = store(
        map_texts(
            keyed_texts,
            find_hits,
            "id_key long, content_key long, position int, gram long",
        )
    )
    # Identify each passage by the item's implied start position, bucketed by the item's length.
    passage = expr("int(floor((position - offset) / length))")
    pairs = store(
        probe_join(hits, seeds, "gram")
        .groupBy(*KEY_COLUMNS, "item")
        .agg(collect_set(passage).alias("passages"))
    )
    enriched = skew_join(pairs, items.drop("grams"), "item")
    candidates = enriched.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("item_id", "words", "passages")).alias("items")
    )

    arrow_type = arrow_schema(f"matches {_MATCHES_SCHEMA}").types[0]

    @arrow_udf(_MATCHES_SCHEMA)
    def find_matches(texts: pa.Array, candidate_items: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for chunk in text_chunks(texts)
                for row in _align_candidates(rule, texts[chunk], candidate_items[chunk])
            ],
            arrow_type,
        )

    joined = pack_documents(documents).join(candidates, list(KEY_COLUMNS), "left")
    return joined.withColumn(
        "matches",
        find_matches(when(col("items").isNotNull(), col("document.text")), "items"),
    )


def _select_rare_seeds(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Select each item's rarest n-grams, ranked by n-gram frequency in the benchmark and then by word frequency."""
    tokens = items.selectExpr(
        "item",
        "size(words) AS length",
        "posexplode(arrays_zip(words, grams)) AS (offset, at)",
    )
    tokens = tokens.selectExpr(
        "item", "length", "offset", "at.words AS word", "at.grams AS gram"
    )
    with_word_counts = group_join(
        tokens,
        tokens.groupBy("word").agg(count("*").alias("word_uses")),
        "word",
        "word_uses",
    )
    window = (
        Window.partitionBy("item").orderBy("offset").rowsBetween(0, rule.seed_words - 1)
    )
    ngrams = with_word_counts.withColumn(
        "commonness", F.sum(log("word_uses")).over(window)
    ).filter("gram IS NOT NULL")
    ngram_counts = (
        tokens.filter("gram IS NOT NULL").groupBy("gram").agg(count("*").alias("uses"))
    )
    frequency_rank = percent_rank().over(
        Window.partitionBy("item").orderBy("uses", "commonness")
    )
    ranked = group_join(ngrams, ngram_counts, "gram", "uses").withColumn(
        "rarity", frequency_rank
    )
    # The passage around an n-gram's first occurrence in an item is wide enough to cover later occurrences too.
    rare_ngrams = ranked.filter(col("rarity") <= rule.seed_share)
    return rare_ngrams.groupBy("gram", "item", "length").agg(
        F.min("offset").alias("offset")
    )


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a Bloom filter indexed by the low bits of each seed's hash. Saturation only adds false positives."""
    num_bits = min(
        2 ** math.ceil(math.log2(FILTER_BITS_PER_SEED * (seed_count + 1))),
        MAX_FILTER_BITS,
    )
    cells = seeds.groupBy(expr(f"int((gram & {num_bits - 1}) DIV 64)")).agg(
        expr("bit_or(shiftleft(1L, int(gram & 63)))")
    )
    indices, masks = cells.toArrow().columns
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[indices.to_numpy()] = masks.to_numpy()
    return bitset


def _tokenize_and_hash(column: pa.Array) -> tuple[Texts, Spans, np.ndarray]:
    texts = Texts.folded(column)
    words = texts.words(NOT_ALPHANUMERIC)
    return texts, words, texts.hashes(words.starts, words.ends)


def _tokenize_items(rule: ContaminationRule, batch: pa.RecordBatch) -> list:
    _, words, hashes = _tokenize_and_hash(batch["text"])
    ngrams, counts = ngram_hashes(hashes, words.counts, rule.seed_words)
    return [
        batch["item"],
        batch["item_id"],
        to_lists(words.counts, hashes.view(np.int64)),
        to_lists(counts, ngrams),
    ]


def _find_candidate_hits(
    rule: ContaminationRule, cells: np.ndarray, batch: pa.RecordBatch
) -> list:
    _, words, hashes = _tokenize_and_hash(batch["text"])
    ngrams, counts = ngram_hashes(hashes, words.counts, rule.seed_words)
    hits = np.flatnonzero(cells[ngrams >> 6 & len(cells) - 1] >> (ngrams & 63) & 1)
    row_offsets = offsets(counts)
    rows = np.searchsorted(row_offsets, hits, "right") - 1
    return [
        *(batch[name].take(rows) for name in KEY_COLUMNS),
        hits - row_offsets[rows],
        ngrams[hits],
    ]


def _align_candidates(
    rule: ContaminationRule, column: pa.Array, candidates: pa.ListArray
) -> list[list[tuple]]:
    """Align each text with its candidate items and return the matches that meet the score threshold."""
    texts, words, hashes = _tokenize_and_hash(column)
    hashes, row_offsets, items = (
        hashes.view(np.int64),
        offsets(words.counts),
        candidates.flatten(),
    )
    rows = np.repeat(
        np.arange(len(column)), candidates.value_lengths().fill_null(0).to_numpy()
    )
    patterns = from_lists(items.field("words"))
    passages = items.field("passages")
    lengths = items.field("words").value_lengths().to_numpy()

    # Pad each passage by one item length beyond the item's possible start and end to allow for insertions.
    item_indices = np.repeat(np.arange(len(items)), passages.value_lengths().to_numpy())
    low = row_offsets[rows[item_indices]]
    high = row_offsets[rows[item_indices] + 1]
    starts, ends = (
        np.clip(
            low + (passages.flatten().to_numpy() + step) * lengths[item_indices],
            low,
            high,
        )
        for step in (-1, 3)
    )
    alignments = align(
        [patterns[index] for index in item_indices],
        [hashes[start:end] for start, end in zip(starts, ends, strict=True)],
    )
    scores = alignments[:, 0]
    first_words = alignments[:, 1] + starts
    last_words = alignments[:, 2] + starts - 1

    order = np.lexsort((last_words, first_words, -scores, item_indices))
    best = order[np.diff(item_indices[order], prepend=-1) > 0]
    matched = np.flatnonzero(scores[best] >= rule.points_needed(lengths))
    best, rows = best[matched], rows[matched]
    match_fields = (
        items.field("item_id").take(matched).to_pylist(),
        (scores[best] / (MATCH * lengths[matched])).tolist(),
        texts.characters_before(words.starts[first_words[best]], rows).tolist(),
        texts.characters_before(words.ends[last_words[best]], rows).tolist(),
    )
    matches: list[list[tuple]] = [[] for _ in range(len(column))]
    for row, *match in zip(rows, *match_fields, strict=True):
        matches[row].append(tuple(match))
    return [
        sorted(
            row,
            key=lambda match: (-match[1], match[0] is None, match[0] or 0, match[2:]),
        )
        for row in matches
    ]
