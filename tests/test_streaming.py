"""Each stream must produce the same final table regardless of micro-batch boundaries or when it crashes."""

import random

import pytest
from caregrid.plans.silver.sql import SILVER_AFTER_DELIVERIES
from caregrid.sources.tables import read_table, stream_table
from caregrid.streaming import sql
from caregrid.streaming.searches import HourlyTraffic
from tests.support import collect_tuples

FINAL_TABLE_SQL = {
    "silver": SILVER_AFTER_DELIVERIES,
    "first-seen": sql.FIRST_SEEN,
    "provider-changes": sql.PROVIDER_CHANGES,
    "page-messages": sql.PAGE_MESSAGE_TOTALS,
    "geocodes": sql.CURRENT_COORDINATES,
    "alerts": sql.DAILY_DIGESTS,
    "nearest": sql.NEAREST_ANSWERS,
    "traffic": sql.HOURLY_TRAFFIC,
    "sessions": sql.SEARCH_SESSIONS,
}


def split_into_micro_batches(table_name: str, rows: list[dict]) -> list[list[dict]]:
    """Split rows into three micro-batches: complete deliveries in order for registry records, randomly otherwise."""
    if table_name == "registry_records":
        return [
            [row for row in rows if row["delivered_at"].month in months]
            for months in ((1,), (2, 3), (4,))
        ]
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    job = HourlyTraffic(spark, str(tmp_path / "job"))
    assert job.catch_up(stream_table(spark, str(tmp_path), "search_log")).isEmpty()
