"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep the last value for duplicate JSON keys instead of treating the object as malformed.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse their plans; the default codegen cache size of 100 classes would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("caregrid").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a boolean session setting, restoring it on exit."""
    was_disabled = spark.conf.get(setting) == "false"
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(setting, "false")
