"""Streaming jobs for search. Input rows may arrive out of order and arbitrarily late."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window

from caregrid.defaults import SEARCH_RADIUS_MILES
from caregrid.functions.geo import has_position
from caregrid.operators.nearest import PointIndex
from caregrid.operators.partitioning import repartition_if_small
from caregrid.plans.feeds.harmonise import harmonise_entries
from caregrid.plans.geography.access import get_specialist_locations
from caregrid.plans.search.matching import matches
from caregrid.plans.search.requests import (
    CENTRE_COLUMNS,
    prepare_searches,
    build_search_text,
    validate_requests,
)
from caregrid.plans.staging.audit import get_specialists
from caregrid.sources.scratch import store
from caregrid.sources.tables import read_table, read_tables
from caregrid.sources.versioned import UpsertTable, VersionedTable
from caregrid.streaming.base import StreamJob

SESSION_GAP = "30 minutes"
LATENESS_THRESHOLD = "1 hour"


def deduplicate_search_stream(search_log: DataFrame) -> DataFrame:
    """Deduplicate by ``search_id``, emitting each search in the first micro-batch that contains it.

    Duplicates can arrive at any time, so there is no watermark: state holds every ``search_id`` but no other column.
    Streaming ``dropDuplicates`` shuffles every duplicate, so each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["search_id"].unique(), batch["search_id"])
            )

    return search_log.mapInArrow(deduplicate_batches, search_log.schema).dropDuplicates(
        ["search_id"]
    )


class HourlyTraffic(StreamJob):
    """Counts searches per hour, with late-arriving searches counted separately."""

    input_table = "search_log"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = UpsertTable(spark, f"{root}/hours", ["hour_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        flags = validate_requests(stream).selectExpr(
            "search_id",
            "requested_at",
            f"received_at > requested_at + INTERVAL {LATENESS_THRESHOLD} AS late",
            "lat IS NOT NULL AND lon IS NOT NULL AS located",
            "term != '' AS worded",
            "status != 'ok' AS invalid",
        )
        return deduplicate_search_stream(flags)

    def apply(self, batch: DataFrame, label: str) -> None:
        metrics = {
            "searches": "NOT late",
            "with_position": "located AND NOT late",
            "with_text": "worded AND NOT late",
            "rejected": "invalid AND NOT late",
            "late_searches": "late",
        }
        by_hour = batch.groupBy(
            window("requested_at", "1 hour")["start"].alias("hour_start")
        )
        batch_counts = by_hour.agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metrics.items()
            )
        )
        totals = self.hours.with_current(batch_counts).groupBy("hour_start")
        self.hours.upsert(
            totals.agg(*(F.sum(name).alias(name) for name in metrics)), label
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class SearchSessions(StreamJob):
    """Sessionises searches by visitor, including open sessions, and records each session's latest query.

    Spark's session windows emit a session only after a watermark has closed it. Here a late search may
    still extend or merge sessions, so each micro-batch is merged with the stored sessions of its visitors.
    """

    input_table = "search_log"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sessions = UpsertTable(spark, f"{root}/sessions", ["visitor_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        searches = stream.filter("visitor_id IS NOT NULL").select(
            "search_id", "visitor_id", "requested_at", "q"
        )
        return deduplicate_search_stream(searches)

    def apply(self, batch: DataFrame, label: str) -> None:
        intervals = batch.selectExpr(
            "visitor_id",
            "requested_at AS started_at",
            "struct(requested_at, search_id, q) AS last",
            "1L AS searches",
        )
        # A visitor's searches in one SESSION_GAP tumbling window always share a session. Pre-aggregating them
        # leaves at most 48 rows per visitor per day for the window functions below, even for a crawler.
        partial_sessions = self._combine(
            intervals.withColumn("part", window("started_at", SESSION_GAP))
        )
        window_sql = "PARTITION BY visitor_id ORDER BY started_at, last ROWS BETWEEN UNBOUNDED PRECEDING AND"
        is_new_session = f"started_at > max(last.requested_at) OVER ({window_sql} 1 PRECEDING) + INTERVAL {SESSION_GAP}"
        sessionised = (
            self.sessions.with_current(partial_sessions)
            .withColumn("opens", expr(is_new_session))
            .withColumn(
                "part", expr(f"count_if(opens) OVER ({window_sql} CURRENT ROW)")
            )
        )
        self.sessions.upsert(self._combine(sessionised), label)

    def result(self) -> DataFrame:
        return self.sessions.read().selectExpr(
            "visitor_id",
            "started_at",
            "last.requested_at AS ended_at",
            "searches",
            "last.q AS final_q",
        )

    @staticmethod
    def _combine(intervals: DataFrame) -> DataFrame:
        aggregations = (
            "min(started_at) AS started_at",
            "max(last) AS last",
            "sum(searches) AS searches",
        )
        return (
            intervals.groupBy("visitor_id", "part")
            .agg(*map(expr, aggregations))
            .drop("part")
        )


class NearestAnswers(StreamJob):
    """Matches each distinct search with coordinates to the nearest of the static ``locations``, indexed at startup."""

    input_table = "search_log"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        locations: DataFrame,
        radius_miles: float = SEARCH_RADIUS_MILES,
    ):
        super().__init__(spark, root)
        self.answers = VersionedTable(spark, f"{root}/answers")
        self.index = PointIndex.build(locations, ["npi", "address_key"])
        self.miles = radius_miles

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, folder: str) -> StreamJob:
        providers, taxonomy = read_tables(
            spark, folder, "silver_provider", "stg_taxonomy"
        )
        return cls(
            spark, root, get_specialist_locations(providers, get_specialists(taxonomy))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        geolocated_searches = stream.filter(has_position()).select(
            "search_id", "lat", "lon"
        )
        return deduplicate_search_stream(geolocated_searches).withColumnsRenamed(
            CENTRE_COLUMNS
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        columns = (*self.index.columns, "distance_miles")
        within_radius_exprs = (
            f"if(distance_miles <= {self.miles}, {name}, NULL) AS {name}"
            for name in columns
        )
        self.answers.append(
            self.index.nearest(batch).selectExpr("search_id", *within_radius_exprs),
            label,
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class SearchAlerts(StreamJob):
    """Maintains a daily digest of the newly listed feed entries that match each saved search."""

    input_table = "provider_feed"

    def __init__(self, spark: SparkSession, root: str, requests: DataFrame):
        super().__init__(spark, root)
        self.digests = UpsertTable(
            spark, f"{root}/digests", ["request_id", "listed_on"]
        )
        self.searches = prepare_searches(requests.filter(has_position()))

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, folder: str) -> StreamJob:
        return cls(spark, root, read_table(spark, folder, "search_requests"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        entries = harmonise_entries(stream, "entry_id", "listed_at").withColumn(
            "search_text", build_search_text()
        )
        return entries.selectExpr(
            "entry_id", "to_date(listed_at) AS listed_on", "search_text", "lat", "lon"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        alerts = matches(
            repartition_if_small(batch.filter(has_position())), self.searches
        ).selectExpr(
            "request_id",
            "listed_on",
            "1L AS entries",
            "struct(distance_miles, entry_id) AS nearest",
        )
        batch_digests = store(self._combine(alerts))
        self.digests.upsert(
            self._combine(self.digests.with_current(batch_digests)), label
        )

    def result(self) -> DataFrame:
        return self.digests.read().selectExpr(
            "request_id",
            "listed_on",
            "entries",
            "nearest.entry_id AS nearest_entry_id",
            "nearest.distance_miles AS nearest_miles",
        )

    def _combine(self, digests: DataFrame) -> DataFrame:
        by_request_and_day = digests.groupBy(self.digests.key)
        return by_request_and_day.agg(
            expr("sum(entries) AS entries"), expr("min(nearest) AS nearest")
        )
