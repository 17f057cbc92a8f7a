"""Multi-pattern literal substring matching using an equi-join instead of a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from caregrid.functions.parsing import evaluate_once
from caregrid.operators.joins import group_join, skew_join, union_by_name
from caregrid.operators.partitioning import fits_broadcast, probe_broadcast_limit
from caregrid.operators.ranking import first_per_key
from caregrid.sources.scratch import store, store_with_metric

# Lengths are in bytes because byte slicing does not need to scan the text from the start.
_ANCHOR_LENGTHS = "array(0, 1, 2, 4)"
_LONGEST_FITTING = (
    f"array_max(filter({_ANCHOR_LENGTHS}, length -> length <= octet_length(term)))"
)

# Up to this size on disk, there are too few terms for a common prefix to hurt performance.
FEW_TERMS_BYTES = 2**16

# Number of texts sampled to estimate n-gram frequencies. Affects only anchor selection, never the results.
_TYPICAL_TEXTS = 2000

# The anchor Bloom filter has one 64-bit word per term, clamped to these bounds (8 MB at most).
_FEWEST_CELLS, _MOST_CELLS = 2**10, 2**20


def substring_join(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each row of ``texts`` to every row of ``terms`` whose ``term`` occurs in its ``search_text``.

    Each term is indexed by an *anchor*, one of its byte n-grams. Texts are exploded into n-grams and joined on
    the anchor, then the full term is verified at that offset. Cost scales with text length and anchor
    hits, not the number of terms. The empty term matches every text.

    Small term sets are anchored on their prefixes. Larger sets use each term's rarest n-gram, and a bounded Bloom
    filter prunes non-anchor n-grams before any shuffle, so shuffle size scales with candidates, not text length.
    """
    if fits_broadcast(
        terms, limit=min(probe_broadcast_limit(terms.sparkSession), FEW_TERMS_BYTES)
    ):
        prefix_hash = expr(
            f"xxhash64({_LONGEST_FITTING}, substr(binary(term), 1, {_LONGEST_FITTING}))"
        )
        anchored = terms.withColumns({"_anchor": prefix_hash, "_shift": lit(0)})
        candidates = _explode_byte_ngrams(texts, "search_text", _ANCHOR_LENGTHS).join(
            broadcast(anchored), "_anchor"
        )
    else:
        anchored = skew_join(terms, _select_anchors(terms, texts), "term")
        anchored, (term_count, *lengths) = store_with_metric(
            anchored, "array(count(*)) || collect_set(bigint(_length))"
        )
        ngrams = _explode_byte_ngrams(
            texts,
            "search_text",
            f"array({', '.join(map(str, sorted(lengths) or [0]))})",
        )
        candidates = skew_join(
            _filter_by_anchors(ngrams, anchored, term_count),
            anchored.drop("_length"),
            "_anchor",
        )
    is_first_occurrence = """CASE WHEN substr(_bytes, _offset - _shift + 1, octet_length(term)) = binary(term)
                                  THEN octet_length(substring_index(search_text, term, 1)) = _offset - _shift END"""
    return (
        candidates.filter(is_first_occurrence)
        .select(*texts.columns, *terms.columns)
        .drop("search_text")
    )


def _explode_byte_ngrams(rows: DataFrame, column: str, lengths_sql: str) -> DataFrame:
    """Explode ``column`` into byte n-grams of the given lengths, each with its ``_offset`` and hash (``_anchor``)."""
    return (
        rows.withColumn("_bytes", evaluate_once(col(column).cast("binary")))
        .withColumn("_length", expr(f"explode({lengths_sql})"))
        .withColumn(
            "_last", expr("if(_length = 0, 0, greatest(length(_bytes) - _length, 0))")
        )
        .withColumn("_offset", expr("explode(sequence(0, _last))"))
        .withColumn(
            "_anchor", expr("xxhash64(_length, substr(_bytes, _offset + 1, _length))")
        )
    )


def _select_anchors(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Select each distinct term's least frequent n-gram across terms and sampled texts, with its offset in the term."""
    term_ngrams = _explode_byte_ngrams(
        terms.select("term").distinct(), "term", f"array({_LONGEST_FITTING})"
    )
    sample_ngrams = _explode_byte_ngrams(
        texts.select("search_text").limit(_TYPICAL_TEXTS),
        "search_text",
        _ANCHOR_LENGTHS,
    )
    frequencies = (
        term_ngrams.select("_anchor")
        .union(sample_ngrams.select("_anchor"))
        .groupBy("_anchor")
        .agg(count("*").alias("uses"))
    )
    candidates = term_ngrams.selectExpr(
        "term", "_anchor", "_length", "_offset AS _shift"
    )
    return first_per_key(
        group_join(candidates, frequencies, "_anchor", "uses"),
        ["term"],
        ["uses", "_shift"],
    ).drop("uses")


def _filter_by_anchors(
    ngrams: DataFrame, anchored: DataFrame, term_count: int
) -> DataFrame:
    """Filter n-grams with a single-hash Bloom filter of the anchors. The false positive rate is about 1 in 64."""
    num_words = min(max(term_count, _FEWEST_CELLS), _MOST_CELLS)
    word_index = f"pmod(shiftright(_anchor, 6), {num_words})"
    bit_mask = "shiftleft(1L, int(_anchor & 63))"
    masks = union_by_name(
        anchored.selectExpr(f"{word_index} AS id", f"{bit_mask} AS bits"),
        ngrams.sparkSession.range(num_words),
    )
    words = masks.groupBy("id").agg(expr("zeroifnull(bit_or(bits)) AS bits"))
    bloom_filter = store(
        words.selectExpr("sort_array(collect_list(struct(id, bits))).bits AS cells")
    )
    return ngrams.filter(
        bloom_filter.scalar()[expr(f"int({word_index})")].bitwiseAND(expr(bit_mask))
        != 0
    )
