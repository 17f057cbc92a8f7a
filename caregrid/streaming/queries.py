"""Run streaming jobs on a folder of tables. Each processes all available input and writes to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from caregrid.sources.scratch import scratch_path
from caregrid.sources.tables import stream_table
from caregrid.streaming.base import StreamJob
from caregrid.streaming.geocodes import GeocodeUpsert
from caregrid.streaming.registry import FirstSeen, PageMessages, ProviderChanges
from caregrid.streaming.searches import (
    HourlyTraffic,
    NearestAnswers,
    SearchAlerts,
    SearchSessions,
)


def _run_until_caught_up(
    kind: type[StreamJob], spark: SparkSession, folder: str
) -> DataFrame:
    job = kind.from_tables(spark, scratch_path(spark, kind.__name__), folder)
    return job.catch_up(stream_table(spark, folder, kind.input_table))


def stream_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the provider stream and return the first record for each neurologist."""
    return _run_until_caught_up(FirstSeen, spark, folder)


def stream_provider_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an event for each streamed record that changes a provider's name, specialty or practice ZIP codes."""
    return _run_until_caught_up(ProviderChanges, spark, folder)


def stream_page_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest registry pages as messages, and return the running totals per run and state."""
    return _run_until_caught_up(PageMessages, spark, folder)


def stream_geocode_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest coordinates per address from a stream of geocoder responses."""
    return _run_until_caught_up(GeocodeUpsert, spark, folder)


def stream_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily digest of newly listed providers for each saved search."""
    return _run_until_caught_up(SearchAlerts, spark, folder)


def stream_nearest_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest neurologist within the default radius for each streamed search."""
    return _run_until_caught_up(NearestAnswers, spark, folder)


def stream_search_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the search log stream into hourly traffic."""
    return _run_until_caught_up(HourlyTraffic, spark, folder)


def stream_search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's search sessions, including the final search in each."""
    return _run_until_caught_up(SearchSessions, spark, folder)
