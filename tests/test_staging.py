"""Tests for staging scan counts and edge-case record handling. All records are synthetic."""

import json

import pytest

from caregrid.operators.joins import union_by_name
from caregrid.plans.staging.flatten import staged_addresses, staged_taxonomies
from caregrid.sources.scratch import store
from tests.support import (
    assert_rows_equal,
    count_file_scans,
    get_physical_plan,
    table,
    collect_tuples,
)

ARRAY_FIELDS = {
    "taxonomies": [
        {"code": "A", "desc": "a" * 256},
        {"code": "A", "desc": "z"},
        {"code": "A", "desc": "b"},
        None,
    ],
    "addresses": [
        {"address_1": "1 Elm", "city": city} for city in ("a" * 121, "z", "b")
    ]
    + [None],
}
RECORDS = [{"number": number, **ARRAY_FIELDS} for number in ("1", "1", None, None)] + [
    {"number": "", "addresses": []}
]


@pytest.mark.parametrize(
    "flatten, arrival", [(staged_taxonomies, []), (staged_addresses, ["record_id"])]
)
def test_single_scan_returns_staged_rows_and_keeps_duplicate_rejects(
    spark, flatten, arrival
):
    staged = flatten(store(table(spark, "registry_records", RECORDS)), arrival)
    checked = staged.checked()

    assert count_file_scans(checked) == 1
    assert "row_number(), 1, Partial" in get_physical_plan(checked)
    assert (
        sorted(row.reasons is None for row in checked.collect())
        == [False] * 10 + [True] * 2
    )
    assert_rows_equal(
        checked, collect_tuples(union_by_name(staged.rows, staged.rejects))
    )
