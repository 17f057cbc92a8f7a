"""Top-N selection and row numbering without sorting a whole group in one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, monotonically_increasing_id, row_number, struct

from caregrid.operators.joins import skew_join
from caregrid.operators.partitioning import range_partition
from caregrid.sources.scratch import store

Order = Sequence[Column | str]

# Up to this rank, Spark also applies the per-key limit before the shuffle (WindowGroupLimit).
EARLY_LIMIT = 1000

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank``.

    For limits up to :data:`EARLY_LIMIT`, even a hot key shuffles at most ``limit`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key. Null keys are treated as equal."""
    return top_per_key(df, keys, order_by, 1).drop("rank")


class NumberedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(df: DataFrame, order_by: Order) -> NumberedRows:
    """Add each row's 0-based ``position`` in the global sort order.

    Rows are range-partitioned and numbered within each partition; only partition sizes are collected to the driver.
    """
    sorted_df = range_partition(df, *order_by).sortWithinPartitions(*order_by)
    stored = store(sorted_df.withColumn("position", monotonically_increasing_id()))
    partition_id = f"int(shiftright(position, {_ROW_BITS}))"
    partition_sizes = dict(stored.groupBy(expr(partition_id)).count().collect())
    offsets = [0]
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    position = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}] + position % {2**_ROW_BITS}"
    return NumberedRows(stored.withColumn("position", expr(position)), offsets[-1])


def rank_in_groups(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based ``rank`` per group, sorting large groups across multiple tasks. Keys must be non-null."""
    numbered = number_rows(df, [*keys, *order_by]).rows
    group_offsets = numbered.groupBy(*keys).agg(expr("min(position) AS _start"))
    ranked = skew_join(numbered, group_offsets, keys).withColumn(
        "rank", expr("position - _start + 1")
    )
    return ranked.drop("position", "_start")


def with_previous(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add the preceding row as a ``previous`` struct, dropping the first row of each key.

    Unlike ``lag``, this distributes a hot key across multiple tasks.
    """
    numbered = number_rows(df, [*keys, *order_by]).rows
    shifted = numbered.select(
        *keys, expr("position + 1 AS position"), struct(df.columns).alias("previous")
    )
    return numbered.join(shifted, [*keys, "position"]).drop("position")
