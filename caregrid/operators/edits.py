"""Exact similarity joins on Levenshtein distance, measured in code points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    levenshtein,
    lit,
    pmod,
    transform,
    xxhash64,
)

from caregrid.functions.text import character_ngrams
from caregrid.operators.joins import skew_join, union_by_name
from caregrid.operators.partitioning import repartition_if_small
from caregrid.operators.similarity import LARGE_BLOCK_THRESHOLD
from caregrid.sources.scratch import store, store_with_metric

# Words up to this length are joined on deletion variants; longer words are split into three segments.
_SHORT_WORD_LENGTH = 20

# Candidate chunk lengths for texts in large blocks.
_CHUNK_LENGTHS = "array(0, 2, 3, 4, 6)"
_BITMAP_WORDS = 4


def edit_distance_pairs(
    df: DataFrame, max_edits: int, crowded: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return the pairs ``text_a < text_b`` in each ``block`` whose edit distance, ``edits``, is at most
    ``max_edits``. ``df`` must contain distinct (``block``, ``text``) rows.

    Blocks of up to ``crowded`` rows are compared pairwise. In larger blocks, a text is compared only with
    texts that contain one of its rarest chunks.
    """
    block_sizes, max_size = store_with_metric(
        df.groupBy("block").count().filter("count > 1"), "coalesce(max(count), 0)"
    )
    texts_df = store(
        _with_bitmap(repartition_if_small(skew_join(df, block_sizes, "block")))
    )
    index_df = probe_df = texts_df.filter(f"count <= {crowded}").withColumn(
        "key", xxhash64("block")
    )
    if max_size > crowded:
        ngrams_df = _explode_ngrams(texts_df.filter(f"count > {crowded}"))
        index_df = union_by_name(index_df, ngrams_df.select(index_df.columns))
        probe_df = store(
            union_by_name(
                probe_df, _rarest_chunks(ngrams_df, texts_df.columns, max_edits + 1)
            )
        )

    left_df, right_df = (
        side_df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in texts_df.columns}
        )
        for suffix, side_df in (("a", index_df), ("b", probe_df))
    )
    # An edit removes at most two bigrams and adds at most two, so the bitmaps prune most candidates cheaply.
    hamming_distance = " + ".join(
        f"bit_count(bits{word}_a ^ bits{word}_b)" for word in range(_BITMAP_WORDS)
    )
    edits_expr = f"""CASE WHEN {hamming_distance} <= {4 * max_edits} AND text_a < text_b AND block_a = block_b
                     THEN levenshtein(text_a, text_b, {max_edits}) END"""
    pairs_df = skew_join(left_df, right_df, "key").selectExpr(
        "block_a AS block", "text_a", "text_b", f"{edits_expr} AS edits"
    )
    return pairs_df.filter("edits >= 0").distinct()


def _with_bitmap(df: DataFrame) -> DataFrame:
    """Add bitmap columns (``bits0``, ``bits1``, ...) in which each character bigram sets one bit."""
    positions = transform(
        character_ngrams("text", 2),
        lambda gram: pmod(F.hash(gram), lit(64 * _BITMAP_WORDS)),
    )
    word_template = "aggregate(places, 0L, (bits, place) -> bits | if(place DIV 64 = {}, shiftleft(1L, place % 64), 0))"
    bitmap_cols = {
        f"bits{word}": expr(word_template.format(word)) for word in range(_BITMAP_WORDS)
    }
    return df.withColumn("places", positions).withColumns(bitmap_cols).drop("places")


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Emit each n-gram with its chunk ``length``, ``start`` and block-scoped ``key``, and the empty n-gram once."""
    return (
        df.withColumn("length", expr(f"explode({_CHUNK_LENGTHS})"))
        .filter("length <= length(text)")
        .withColumn(
            "start",
            expr("explode(sequence(0, if(length = 0, 0, length(text) - length)))"),
        )
        .withColumn("key", expr("xxhash64(block, substr(text, start + 1, length))"))
    )


def _rarest_chunks(
    ngrams_df: DataFrame, group_cols: Sequence[str], num_chunks: int
) -> DataFrame:
    """Return the join ``key`` of each text's ``num_chunks`` rarest chunks, at the length rarest in its block.

    Chunks do not overlap, so fewer than ``num_chunks`` edits leave at least one intact (Qin et al., 2011).
    Texts that are too short or too common fall back to the empty chunk, which matches the entire block.
    """
    frequencies_df = store(ngrams_df.groupBy("key").agg(expr("count(*) AS frequency")))
    rarest_expr = f"slice(sort_array(collect_list(struct(frequency, key))), 1, {num_chunks}) AS rarest"
    cost_expr = (
        "aggregate(rarest.frequency, 0L, (total, frequency) -> total + frequency)"
    )
    return (
        skew_join(
            ngrams_df.filter("start % greatest(length, 1) = 0"), frequencies_df, "key"
        )
        .repartition("block", "text")
        .groupBy(*group_cols, "length")
        .agg(expr(rarest_expr))
        .filter(f"length = 0 OR size(rarest) = {num_chunks}")
        .groupBy(*group_cols)
        .agg(expr(f"min(struct({cost_expr} AS cost, rarest.key AS keys)).keys AS keys"))
        .select(*group_cols, explode("keys").alias("key"))
    )


def join_within_two_edits(terms_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Join each ``term`` to every ``word`` within edit distance 2, keeping all columns and adding ``edits``.

    Short matches become equal after deleting up to two characters from each side. For a long word, one of its
    three segments appears unchanged in the term, shifted by at most two positions (Li, Deng, Wang and Feng, 2011).
    Neither rule misses a match, and both generate a bounded number of join keys per string. Rows must be distinct.
    """
    terms_df = repartition_if_small(terms_df)
    words_df = repartition_if_small(words_df)
    term_keys = _deletion_keys(terms_df, "term", _SHORT_WORD_LENGTH + 2).unionByName(
        _segment_keys(terms_df, "term", 2)
    )
    word_keys = _deletion_keys(words_df, "word", _SHORT_WORD_LENGTH).unionByName(
        _segment_keys(words_df, "word", 0)
    )
    candidates_df = skew_join(
        term_keys, word_keys, "_key", growth=_SHORT_WORD_LENGTH**2
    ).drop("_key")
    return (
        candidates_df.withColumn("edits", levenshtein("term", "word", 2))
        .filter("edits >= 0")
        .distinct()
    )


def _deletion_keys(df: DataFrame, text_col: str, max_length: int) -> DataFrame:
    # Deleting past the end of the string is a no-op, which yields the variants with one or zero deletions.
    variants_df = (
        df.filter(f"length({text_col}) <= {max_length}")
        .withColumn("_i", expr(f"explode(sequence(1, length({text_col}) + 1))"))
        .withColumn(
            "_j",
            expr(f"explode(sequence(_i + 1, greatest(_i, length({text_col})) + 1))"),
        )
    )
    variant = f"concat(left({text_col}, _i - 1), substr({text_col}, _i + 1, _j - _i - 1), substr({text_col}, _j + 1))"
    return variants_df.selectExpr(*df.columns, f"xxhash64({variant}) AS _key")


def _segment_keys(df: DataFrame, text_col: str, tolerance: int) -> DataFrame:
    segments_df = (
        df.withColumn(
            "_length",
            expr(
                f"explode(sequence(length({text_col}) - {tolerance}, length({text_col}) + {tolerance}))"
            ),
        )
        .filter(f"_length > {_SHORT_WORD_LENGTH}")
        .withColumn("_part", expr("explode(array(0, 1, 2))"))
        .withColumn("_shift", expr(f"explode(sequence({-tolerance}, {tolerance}))"))
    )
    segment = f"substr({text_col}, greatest(_part * (_length DIV 3) + _shift, 0) + 1, _length DIV 3)"
    return segments_df.selectExpr(
        *df.columns, f"xxhash64(_length, _part, {segment}) AS _key"
    )
