"""Unions by column name and joins that handle data skew."""

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, ceil, col, desc, expr, xxhash64

from caregrid.operators.partitioning import (
    broadcast_limit,
    fits_broadcast,
    input_bytes,
    once_per_plan,
    probe_broadcast_limit,
    shuffle_partitions,
)
from caregrid.sources.scratch import store_with_metric

# Hot keys are detected by sampling, which affects only partitioning, never the join result.
# The sample targets this many input bytes, with the sampling fraction clamped to these bounds.
SAMPLE_BYTES = 2**30
SMALLEST_SAMPLE, LARGEST_SAMPLE = 1e-5, 0.01

# Salt buckets are sized so that this many fill an average task, and only keys larger than two buckets are
# salted. That caps the hot keys per task at half this number, so the hot key list can always be broadcast.
SALT_BUCKETS_PER_TASK = 8
# Sampling cannot detect keys below HOT_KEY_ROWS; exact counts allow buckets as small as SMALLEST_PIECE.
HOT_KEY_ROWS = 5_000
SMALLEST_PIECE = 64

# Maximum Bloom filter size in 64-bit words (a power of two), so the filter can always be broadcast.
FILTER_WORDS = 2**19


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    growth: int = 1,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames without sending all rows of a hot key to a single task.

    ``lookup`` is broadcast if it is known to be small. Otherwise each hot key in ``rows`` is salted in
    proportion to its frequency, and only the ``lookup`` rows for those keys are replicated across salts.
    Hot keys are sampled once per table and cached.

    ``how`` is inner, left, left_semi or left_anti. ``growth`` is an upper bound on the size of ``lookup``
    relative to its source tables. ``sample_from`` is a cheaper DataFrame with the same hot keys as ``rows``.
    """
    keys = _normalise_join_keys(on, how)
    if fits_broadcast(lookup, growth):
        return rows.join(broadcast(lookup), keys, how)
    spark = rows.sparkSession
    lookup = _prevent_unsafe_broadcast(lookup, growth)
    hashes = (rows if sample_from is None else sample_from).select(
        xxhash64(*keys).alias("key")
    )
    fraction = min(
        max(SAMPLE_BYTES / max(input_bytes(hashes), 1), SMALLEST_SAMPLE), LARGEST_SAMPLE
    )
    hot_keys = _estimate_hot_keys(
        hashes, fraction, SALT_BUCKETS_PER_TASK * shuffle_partitions(spark)
    )
    if not hot_keys:
        return rows.join(lookup, keys, how)
    bucket_counts = spark.createDataFrame(
        pa.table({"_hot": list(hot_keys), "_pieces": list(hot_keys.values())})
    )
    return _salted_join(rows, lookup, keys, how, bucket_counts)


def group_join(
    rows: DataFrame,
    agg_df: DataFrame,
    on: str | Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group aggregates like :func:`skew_join`, using known group sizes instead of sampling.

    ``agg_df`` has one row per join key, and its ``size_col`` column gives that key's weight in ``rows``.
    """
    keys = _normalise_join_keys(on, how)
    agg_df, (total_size, max_size) = store_with_metric(
        agg_df, f"array(zeroifnull(sum({size_col})), zeroifnull(max({size_col})))"
    )
    if fits_broadcast(agg_df):
        return rows.join(broadcast(agg_df), keys, how)
    bucket_size = max(
        total_size // (SALT_BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)),
        SMALLEST_PIECE,
    )
    if max_size <= 2 * bucket_size:
        return rows.join(_prevent_unsafe_broadcast(agg_df), keys, how)
    hot_keys_df = agg_df.filter(col(size_col) > 2 * bucket_size)
    bucket_counts = hot_keys_df.select(
        xxhash64(*keys).alias("_hot"),
        ceil(col(size_col) / bucket_size).alias("_pieces"),
    )
    return _salted_join(
        rows, _prevent_unsafe_broadcast(agg_df), keys, how, bucket_counts
    )


def probe_join(
    probes: DataFrame, lookup: DataFrame, on: str, growth: int = 1
) -> DataFrame:
    """Run an inner :func:`skew_join` for rows exploded only to probe ``lookup``, using the probe broadcast limit."""
    if fits_broadcast(lookup, growth, probe_broadcast_limit(lookup.sparkSession)):
        return probes.join(broadcast(lookup), on)
    return skew_join(probes, lookup, on, growth=growth)


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``lookup`` and definite non-matches.

    Uses a Bloom filter of bounded size. Its false positive rate grows with the number of keys, so an exact
    join must follow. The key columns must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    word_index = expr(f"shiftright({key_hash}, 18) & {FILTER_WORDS - 1}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`skew_join` against a selective ``lookup``, prefiltering to avoid shuffling unmatched rows.

    Both DataFrames are scanned more than once, so they should be cheap to compute.
    """
    keys = _normalise_join_keys(on, how)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    candidates_df, unmatched_df = split_by_keys(rows, lookup, keys)
    joined_df = skew_join(candidates_df, lookup, keys, how, sample_from=sample_from)
    return (
        union_by_name(joined_df, unmatched_df)
        if how in ("left", "left_anti")
        else joined_df
    )


def _normalise_join_keys(on: str | Sequence[str], how: str) -> list[str]:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched lookup rows"
        )
    return [on] if isinstance(on, str) else list(on)


def _prevent_unsafe_broadcast(lookup: DataFrame, growth: int = 1) -> DataFrame:
    """Hint a sort-merge join where Spark might auto-broadcast on an estimate that ignores row growth or compression."""
    may_be_underestimated = growth > 1 or input_bytes(lookup) <= broadcast_limit(
        lookup.sparkSession
    )
    return lookup.hint("merge") if may_be_underestimated else lookup


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    bucket_counts: DataFrame,
) -> DataFrame:
    """Run a salted join. ``bucket_counts`` maps each hot key's hash (``_hot``) to its bucket count (``_pieces``)."""

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.withColumn("_hot", xxhash64(*keys)).join(
            broadcast(bucket_counts), "_hot", "left"
        )
        return joined_df.withColumn("_salt", expr(salt_expr)).drop("_hot", "_pieces")

    # Salts must be deterministic across task retries, so avoid randomness and skip floating-point and array
    # columns, as sums and collected lists depend on row order. The partition id spreads out duplicate rows.
    stable_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if name in keys or not ("double" in dtype or "array" in dtype)
    ]
    row_salt = f"pmod(shiftright(xxhash64({', '.join(stable_cols)}), 1) + spark_partition_id(), coalesce(_pieces, 1L))"
    all_salts = "explode(sequence(0L, coalesce(_pieces, 1L) - 1))"
    return (
        add_salt(rows, row_salt)
        .join(add_salt(lookup, all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


@once_per_plan
def _estimate_hot_keys(
    hashes: DataFrame, fraction: float, all_pieces: int
) -> dict[int, int]:
    """Estimate the number of salt buckets for each hot ``key``, out of ``all_pieces`` buckets in total."""
    counts_df = hashes.sample(fraction, seed=0).rollup("key").count()
    frequent_df = counts_df.filter(
        col("count") >= HOT_KEY_ROWS * LARGEST_SAMPLE
    ).orderBy(desc("count"))
    key_counts = dict(frequent_df.take(all_pieces // 2 + 1))
    bucket_size = key_counts.pop(None, 0) / all_pieces
    return {
        key: math.ceil(count / bucket_size)
        for key, count in key_counts.items()
        if count > 2 * bucket_size
    }
