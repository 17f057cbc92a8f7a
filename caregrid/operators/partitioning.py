"""DataFrame size estimation, broadcast thresholds and repartitioning."""

from collections.abc import Callable, Hashable
from dataclasses import dataclass, field
from functools import lru_cache, wraps

from pyspark.sql import Column, DataFrame, SparkSession

# Below this many input bytes per core, a scan may have too few splits to keep the cluster busy.
SPREAD_BYTES_PER_CORE = 32 * 2**20

# Tables up to this size are safe to broadcast to any executor.
TINY_TABLE_BYTES = 4 * 2**20

# Broadcast limits apply to on-disk size. Once decoded, a table may be at most this many times the limit.
MAX_EXPANSION_FACTOR = 10


@dataclass(frozen=True)
class _Plan:
    fingerprint: tuple[int, int]
    rows: DataFrame = field(compare=False)


def once_per_plan[Result](measure: Callable[..., Result]) -> Callable[..., Result]:
    """Cache the result of ``measure`` across DataFrames with the same logical plan and input size."""
    cached_measure = lru_cache(256)(lambda plan, *args: measure(plan.rows, *args))

    @wraps(measure)
    def wrapper(df: DataFrame, *args: Hashable) -> Result:
        return cached_measure(_Plan((df.semanticHash(), input_bytes(df)), df), *args)

    return wrapper


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, or a very large value if Spark has no statistics."""
    return sum(
        int(str(relation.computeStats().sizeInBytes()))
        for relation in _leaf_relations(df)
    )


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def probe_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit for a lookup table that is probed many times per row.

    Shuffling the probes is so expensive that a tiny table is always broadcast unless broadcasting is disabled.
    """
    limit = broadcast_limit(spark)
    return limit if limit < 0 else max(limit, TINY_TABLE_BYTES)


def fits_broadcast(df: DataFrame, growth: int = 1, limit: int | None = None) -> bool:
    """Check whether ``growth`` times the input size of ``df`` fits within ``limit``, by default the session's.

    A small compressed file can hold gigabytes of repeated values, so inputs that pass the on-disk size check
    are also checked by decoded size.
    """
    spark = df.sparkSession
    limit = broadcast_limit(spark) if limit is None else limit
    if input_bytes(df) * growth > limit:
        return False
    to_dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows
    decoded_size = sum(
        _decoded_bytes(DataFrame(to_dataset(spark._jsparkSession, relation), spark))
        for relation in _leaf_relations(df)
    )
    return decoded_size * growth <= limit * MAX_EXPANSION_FACTOR


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame, growth: int = 1) -> bool:
    """Check whether the cluster could process ``growth`` times the input of ``df`` in one wave of short tasks."""
    return input_bytes(df) * growth < _default_parallelism(df) * SPREAD_BYTES_PER_CORE


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Return large inputs unchanged."""
    return df.repartition(_default_parallelism(df), *keys) if is_small(df) else df


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` into evenly sized partitions, even when the leading sort columns are skewed."""
    return (
        df.repartitionByRange(_default_parallelism(df), *order_by)
        if is_small(df)
        else df.repartitionByRange(*order_by)
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _leaf_relations(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


@once_per_plan
def _decoded_bytes(table: DataFrame) -> int:
    size_exprs = [f"{8 * len(table.columns)}L"]
    for index, (_, dtype) in enumerate(table.dtypes):
        if dtype.startswith(("string", "binary", "array", "map", "struct", "variant")):
            size_exprs.append(f"coalesce(octet_length(string(column{index})), 0)")
    renamed_df = table.toDF(*(f"column{index}" for index in range(len(table.columns))))
    return (
        renamed_df.coalesce(1).selectExpr(f"sum({' + '.join(size_exprs)})").first()[0]
        or 0
    )
