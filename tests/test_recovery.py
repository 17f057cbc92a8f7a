"""Results must not change when shuffle output is lost and recomputed, as happens after an executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Event

from pyspark.sql import SparkSession

from tests.support import get_data_dir
from tests.test_query_results import check_query

# One query for each way a plan could be sensitive to how its rows are partitioned.
SENSITIVE_QUERIES = [
    "distinct_states",
    "directory_order",
    "practice_networks",
    "nearest_page",
]


@contextmanager
def losing_shuffle_output(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Periodically unregister all completed map output, backing off so that jobs still finish on slow machines."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_map_outputs() -> None:
        interval = seconds
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval *= 1.05

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def test_shuffle_output_loss_does_not_affect_results(large_spark):
    with losing_shuffle_output(large_spark, seconds=1), ThreadPoolExecutor(
        len(SENSITIVE_QUERIES)
    ) as pool:
        list(
            pool.map(
                partial(check_query, large_spark, get_data_dir("sf0.01")),
                SENSITIVE_QUERIES,
            )
        )
