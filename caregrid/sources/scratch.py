"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage, makes it resilient to executor loss, and
gives the planner accurate size statistics. All data is written to an application-specific directory,
which is deleted when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from caregrid.session import switched_on
from caregrid.sources.folder import Folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, Folder] = {}
_scoped_folder: ContextVar[Folder | None] = ContextVar("scoped_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch space."""
    folder = _scoped_folder.get()
    if folder is None:
        root = get_scratch_root(spark)
        if root not in _application_folders:
            _application_folders[root] = _create_temp_folder(
                spark, f"{root}/caregrid-{uuid4().hex}"
            )
        folder = _application_folders[root]
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch data on exit, so it does not accumulate in long-running jobs."""
    folder = _create_temp_folder(spark, scratch_path(spark, "scope"))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


def keeps_only_its_result[**Rest](
    operator: Callable[Rest, DataFrame],
) -> Callable[Rest, DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate tables.

    The operator must take a DataFrame as its first argument.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, "rows")
        with scratch_scope(spark):
            return _store_at(path, operator(rows, *args, **kwargs), spark)

    return wrapper


def store(
    rows: DataFrame, reader: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back with ``reader`` (by default, its own session).

    Setting ``partition_by`` enables partition pruning for filters on that column.
    """
    spark = reader or rows.sparkSession
    return _store_at(scratch_path(spark, "rows"), rows, spark, partition_by)


def store_with_metric(
    rows: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame with :func:`store` and compute a SQL aggregate in the same pass."""
    rows, observation = observe_metrics(rows, {"value": agg_expr})
    return store(rows), observation.get["value"]


def observe_metrics(
    rows: DataFrame, agg_exprs: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates as observed metrics, computed during the DataFrame's next action."""
    observation = Observation()
    metric_columns = [
        expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items()
    ]
    return rows.observe(observation, *metric_columns), observation


def _store_at(
    path: str, rows: DataFrame, reader: SparkSession, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to ``path`` as Parquet and read it back.

    The write's shuffle files are never reused, so they are deleted without waiting for garbage collection.
    """
    with switched_on(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING):
        rows.write.parquet(path, partitionBy=partition_by)
    return reader.read.schema(rows.schema).parquet(path)


def _create_temp_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    folder.create(temporary=True)
    return folder
