"""Tests for scan counts and edge-case record handling when loading deliveries. All records are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from caregrid.operators.quality import check, conform_to_schema
from caregrid.plans.silver.deliveries import delivery_bronze, iter_pending_deliveries
from caregrid.plans.silver.refresh import RefreshedDirectory, plan_refresh
from caregrid.schemas import REFRESHED_DIRECTORY, SILVER
from caregrid.sources.scratch import store
from caregrid.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    count_file_scans,
    get_physical_plan,
    table,
    collect_tuples,
)

JANUARY = datetime(2025, 1, 6)
FEBRUARY = datetime(2025, 2, 3)
SILVER_ROW = {field.name: "x" for field in SILVER.fields if field.type == "string"} | {
    "ingested_at": JANUARY
}


def record(
    npi: str | None,
    delivered_at: datetime | None = JANUARY,
    name: str | None = "Ames",
    **address_overrides
) -> dict:
    default_address = {
        "address_1": "1 Elm",
        "city": "A",
        "state": "MA",
        "postal_code": "1",
        "address_purpose": "LOCATION",
    }
    return {
        "record_id": 1,
        "delivered_at": delivered_at,
        "number": npi,
        "basic": {"last_name": name},
        "taxonomies": [{"code": "A", "primary": True}],
        "addresses": [default_address | address_overrides],
    }


EDGE_CASE_DELIVERY = [
    *[record("1")] * 2,
    *[record(None)] * 2,
    record("2", name=None, address_1="2 Oak"),
    record("3", state="MASS"),
    record("4", city=None),
    record("5") | {"taxonomies": None, "addresses": []},
]


def test_pending_delivery_returns_valid_and_rejected_rows_in_one_scan(spark, tmp_path):
    records_df = table(spark, "registry_records", EDGE_CASE_DELIVERY)
    [(_, bronze_df)] = iter_pending_deliveries(
        VersionedTable(spark, str(tmp_path)), records_df, delivery_bronze, None
    )

    assert count_file_scans(bronze_df) == 1
    expected = [(npi, JANUARY, None, None) for npi in "124"] + [
        (None, JANUARY, "bronze", ["too_long:state"])
    ]
    expected += [
        (None, JANUARY, layer, ["missing:number"]) for layer in ("taxonomy", "address")
    ] * 2
    assert_rows_equal(
        bronze_df.select("npi", "ingested_at", "rejected_at", "reasons"), expected
    )
    [(rejected_json,)] = collect_tuples(
        bronze_df.filter("rejected_at = 'bronze'").select("rejected_row")
    )
    assert (
        json.loads(rejected_json).items()
        >= {"npi": "3", "last_name": "Ames", "state": "MASS"}.items()
    )


def test_plan_refresh_finds_incoming_providers_in_one_scan(large_spark):
    existing_df = table(
        large_spark,
        "silver_provider",
        [SILVER_ROW | {"npi": npi} for npi in ("1", "1", "2", None)],
    )
    incoming_rows = [
        SILVER_ROW | {"npi": npi, "address_key": key}
        for npi in ("1", None)
        for key in "yyz"
    ]
    validated = check(
        store(table(large_spark, "silver_provider", incoming_rows)), SILVER
    )
    changes_df = plan_refresh(
        store(conform_to_schema(existing_df, REFRESHED_DIRECTORY)).withColumn(
            "part", lit("")
        ),
        validated,
    )

    # One scan each for the existing directory, the incoming providers and the incoming rows.
    assert count_file_scans(changes_df) == 3
    expected = [
        ("1", "x", "update"),
        ("1", "x", "update"),
        ("1", "y", "insert"),
        ("1", "z", "insert"),
    ]
    assert (
        sorted((row.npi, row.address_key, row.action) for row in changes_df.collect())
        == expected
    )


def test_refresh_samples_hot_keys_once_across_deliveries(large_spark, tmp_path):
    february_records = [
        record("1", FEBRUARY, "Bell"),
        record("2", FEBRUARY, None, address_1="3 Ash"),
    ]
    records_df = store(
        table(large_spark, "registry_records", EDGE_CASE_DELIVERY + february_records)
    )
    geocodes_df = table(
        large_spark, "geocodes", [(1, "1 Elm", "1", "42", "-71", JANUARY)]
    )
    directory = RefreshedDirectory(large_spark, str(tmp_path))
    dataframe_cls = type(records_df)
    with patch.object(
        dataframe_cls, "sample", autospec=True, side_effect=dataframe_cls.sample
    ) as sample_spy:
        directory.refresh(records_df, geocodes_df)
        directory.refresh(records_df, geocodes_df)

    # One sample each for the joins with names, with coordinates and with the directory.
    assert sample_spy.call_count == 3
    assert_rows_equal(
        directory.read().select(
            "npi", "last_name", "addr1", "lat", "updated_at", "missed_loads"
        ),
        [
            ("1", "Bell", "1 ELM", Decimal(42), FEBRUARY, 0),
            ("2", None, "2 OAK", None, None, 1),
            ("2", None, "3 ASH", None, None, 0),
        ],
    )
    rejects_df = directory.table.rejects(directory.table.history())
    assert_rows_equal(rejects_df.select("npi", "reasons"), [("4", ["missing:city"])])


@pytest.mark.parametrize(
    "dated, undated, scans", [(1, 0, 4), (1, 2, 5), (0, 1, 5), (0, 0, 4)]
)
def test_records_with_null_delivered_at_are_scanned_only_when_present(
    spark, dated, undated, scans
):
    rows = [record("1")] * dated + [record(None, delivered_at=None)] * undated
    with patch("caregrid.plans.silver.deliveries.store", wraps=store) as store_spy:
        bronze_df = delivery_bronze(store(table(spark, "registry_records", rows)))

    assert (
        sum(
            get_physical_plan(call.args[0]).count("ReadSchema")
            for call in store_spy.call_args_list
        )
        == scans
    )
    expected = [("1", None, None)] * dated + [
        (None, "raw", ["missing:delivered_at"])
    ] * undated
    assert_rows_equal(bronze_df.select("npi", "rejected_at", "reasons"), expected)
