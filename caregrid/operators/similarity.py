"""Trigram similarity join: generate candidate pairs with equi-joins, then verify their exact Jaccard similarity."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    inline,
    size,
    struct,
    xxhash64,
)

from caregrid.functions.parsing import evaluate_once
from caregrid.operators.joins import skew_join, sparse_join
from caregrid.operators.minhash import BITMAP_COLUMNS, trigram_sketches
from caregrid.operators.partitioning import repartition_if_small
from caregrid.sources.scratch import store, store_with_metric

# Blocks with more members than this are subdivided before pairwise comparison.
LARGE_BLOCK_THRESHOLD = 128

# Expected sample size for a block at the threshold when detecting large blocks. Sampling affects only
# the comparison strategy, never which true matches are found.
SAMPLED_MEMBERS = 16

# A pair with similarity 0.8 collides in at least one LSH band with probability 0.996.
BANDS = 24
HASHES_PER_BAND = 7


def block_pairs(
    members: DataFrame, token_sets: DataFrame, crowded: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Generate candidate pairs of ``members`` (``block``, ``id``, ...), with columns suffixed ``_a`` and ``_b``.

    ``token_sets`` holds each ``id``'s distinct ``tokens`` and ``slack``, the number of them a true match may lack.
    Blocks larger than about ``crowded`` use prefix filtering: members are paired only if they share one of their
    ``slack + 1`` rarest tokens, which loses no true matches (Chaudhuri, Ganti and Kaushik, 2006).
    The result may contain duplicate pairs.
    """
    small_blocks, large_blocks = _split_by_block_size(members, crowded)
    if large_blocks is None:
        return _pairs_by_grouping(small_blocks)
    large_blocks = store(large_blocks)
    prefixes = _rarest_tokens(
        sparse_join(token_sets, large_blocks.select("id").distinct(), "id", "left_semi")
    )
    subblocks = store(skew_join(large_blocks, prefixes, "id")).withColumn(
        "token", explode("tokens")
    )
    subblocks = subblocks.withColumn("block", xxhash64("block", "token")).select(
        members.columns
    )
    small_subblocks, large_subblocks = _split_by_block_size(subblocks, crowded)
    pairs = _pairs_by_grouping(small_blocks.unionByName(small_subblocks))
    return (
        pairs
        if large_subblocks is None
        else pairs.unionByName(_pairs_by_join(store(large_subblocks)))
    )


def _split_by_block_size(
    members: DataFrame, crowded: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split members into blocks with an estimated size of at most ``crowded`` and larger blocks (None if absent)."""
    sample_interval = max(crowded // SAMPLED_MEMBERS, 1)
    sample_counts = (
        members.filter(f"pmod(xxhash64(block, id), {sample_interval}) = 0")
        .groupBy("block")
        .count()
    )
    hot_keys, hot_key_count = store_with_metric(
        sample_counts.filter(f"count * {sample_interval} > {crowded}").select("block")
    )
    if not hot_key_count:
        return members, None
    return sparse_join(members, hot_keys, "block", "left_anti"), sparse_join(
        members, hot_keys, "block", "left_semi"
    )


def _pairs_by_grouping(members: DataFrame) -> DataFrame:
    """Generate pairs within small blocks using a single shuffle and no materialisation."""
    right_struct = struct(
        *(
            col(name).alias(renamed)
            for name, renamed in _suffixed_names(members, "b").items()
        )
    )
    # Repartition explicitly: the window's own shuffle would include each column twice, alone and in the struct.
    partitioned = members.repartition("block")
    grouped = partitioned.withColumn(
        "_partners", collect_list(right_struct).over(Window.partitionBy("block"))
    )
    left = grouped.filter("size(_partners) > 1").withColumnsRenamed(
        _suffixed_names(members, "a")
    )
    return left.select("*", inline("_partners")).drop("_partners").filter("id_a < id_b")


def _pairs_by_join(members: DataFrame) -> DataFrame:
    """Generate pairs within blocks of any size using a self-join that splits skewed blocks across tasks."""
    left, right = (
        members.withColumnsRenamed(_suffixed_names(members, side)) for side in "ab"
    )
    return skew_join(repartition_if_small(left), right, "block").filter("id_a < id_b")


def _suffixed_names(members: DataFrame, suffix: str) -> dict[str, str]:
    return {name: f"{name}_{suffix}" for name in members.columns if name != "block"}


def _rarest_tokens(token_sets: DataFrame) -> DataFrame:
    tokens = store(token_sets).selectExpr(
        "id", "slack", "explode_outer(tokens) AS token"
    )
    tokens = tokens.withColumn("token", xxhash64("token"))
    with_counts = skew_join(tokens, store(tokens.groupBy("token").count()), "token")
    # Append a shared sentinel token to pair sets so small that a match may lack all their tokens.
    by_rarity = "array_append(sort_array(collect_list(struct(count, token))).token, 0L)"
    return (
        with_counts.groupBy("id", "slack")
        .agg(expr(f"slice({by_rarity}, 1, slack + 1) AS tokens"))
        .drop("slack")
    )


def similar_texts(texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs ``id_a < id_b`` of ``texts`` (integer ``id``, ``text``) whose trigram sets have a Jaccard
    ``similarity`` of at least ``threshold``.

    The similarity is exact. Candidates come from MinHash LSH, whose false negative rate is under 1% at
    the threshold and much lower above it.
    """
    sketches = trigram_sketches(
        repartition_if_small(texts, "id"), BANDS, _hashes_per_band(threshold)
    )
    sketches = store(sketches.withColumn("size", size("tokens")))
    members = sketches.select(
        "id", "size", *BITMAP_COLUMNS, explode("bands").alias("block")
    )
    token_sets = sketches.selectExpr(
        "id", "tokens", f"int(size * {1 - threshold}D + 1e-6) AS slack"
    )
    # The bitmaps' Hamming distance is a lower bound on the number of trigrams found in only one of the texts.
    hamming_distance = " + ".join(
        f"bit_count({column}_a ^ {column}_b)" for column in BITMAP_COLUMNS
    )
    pairs = store(
        block_pairs(members, token_sets)
        .filter(
            f"{hamming_distance} <= (size_a + size_b) * {(1 - threshold) / (1 + threshold)}D + 1e-6"
        )
        .select("id_a", "id_b")
        .distinct()
    )
    candidates = repartition_if_small(pairs)
    for side in "ab":
        lookup = sketches.selectExpr(f"id AS id_{side}", f"tokens AS {side}")
        candidates = skew_join(candidates, lookup, f"id_{side}", sample_from=pairs)
    scored = candidates.withColumn(
        "shared", evaluate_once(size(array_intersect("a", "b")))
    ).selectExpr("id_a", "id_b", "shared / (size(a) + size(b) - shared) AS similarity")
    return scored.filter(f"similarity >= {threshold}D")


def _hashes_per_band(threshold: float) -> int:
    """Choose the band size that keeps the collision probability at ``threshold`` close to the default's at 0.8."""
    if not 0.2 <= threshold < 1:
        raise ValueError("the threshold must be at least 0.2 and below 1")
    return min(
        max(
            1, math.floor(HASHES_PER_BAND * math.log(0.8) / math.log(threshold) + 1e-9)
        ),
        16,
    )
