"""Tests for column functions against hand-computed expected values. The malformed strings are synthetic."""

import hashlib
import math
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from caregrid.functions.address import (
    clean_text,
    house_number,
    standardize_address,
    state_folder,
    zip5,
)
from caregrid.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from caregrid.functions.identifiers import number_status
from caregrid.functions.parsing import parse_degrees, parse_double, timestamp_literal
from caregrid.functions.text import character_ngrams, search_term
from caregrid.operators.json_text import with_json_object
from tests.support import assert_rows_equal, create_dataframe, table, collect_tuples


def apply_column_function(spark, function, texts) -> list:
    return [
        value
        for (value,) in collect_tuples(
            create_dataframe(spark, "text string", zip(texts)).select(
                function(col("text"))
            )
        )
    ]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            clean_text,
            {
                " 1 Elm St., #4 ": "1 ELM ST  4",
                "#\tx.": "\tX",
                "straße": "STRASSE",
                ".,#": "",
                None: None,
            },
        ),
        (
            zip5,
            {
                " 010035259": "01003",
                "1003": "1003",
                "\t01003": "\t0100",
                "": "",
                None: None,
            },
        ),
        (house_number, {"12B Oak": "12", "PO Box 5": "", "٤ Elm": ""}),
        (
            search_term,
            {"\xa0 ÉVA\t\u3000": "éva", "a  b": "a  b", "\u200bx": "\u200bx", None: ""},
        ),
        (
            parse_double,
            {
                " -1.5e1 ": -15.0,
                "5.": 5.0,
                "1d": None,
                "NaN": None,
                "1e400": None,
                "\t1": None,
                "": None,
            },
        ),
        (
            lambda text: character_ngrams(text, 2),
            {"abab": ["ab", "ba"], "😀\nx": ["😀\n", "\nx"], "a": []},
        ),
        (
            lambda text: parse_degrees(text, 90).cast("string"),
            {
                "-0.0000005": "-0.000001",
                "90.0000004": "90.000000",
                "90.0000005": None,
                "1e-999999999999": "0.000000",
            },
        ),
        (
            lambda _: number_status("text"),
            {
                "1234567893": "ok",
                "1234567839": "wrong_check_digit",
                "123456789X": "not_ten_digits",
            },
        ),
    ],
    ids=[
        "clean_text",
        "zip5",
        "house_number",
        "search_term",
        "parse_double",
        "grams",
        "degrees",
        "number_status",
    ],
)
def test_text_function(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_null_field_is_empty_in_address_key_and_skipped_in_source_hash(spark):
    address_df = table(
        spark,
        "stg_address",
        [{"address_1": "1 Elm St.", "state": "ma", "postal_code": "010031234"}],
    )
    [row] = address_df.withColumns(standardize_address()).collect()
    assert row.address_key == "1 ELM ST||MA|01003"
    assert row.source_hash == hashlib.sha256(b"1 Elm St.|ma|010031234").hexdigest()


def test_state_folder_names_are_unique_and_path_safe(spark):
    folders = apply_column_function(
        spark, state_folder, ["MA", "ma", "", "MA\n", "../x", "S" * 500]
    )
    assert folders[0] == "MA"
    assert len({folder.lower() for folder in folders}) == 6
    assert all(re.fullmatch(r"[\w-]{2,14}", folder) for folder in folders)


def test_haversine_miles_matches_known_distances(spark):
    half_circumference = math.pi * EARTH_RADIUS_MILES
    cases = {
        (0, 0, 0, 180): half_circumference,
        (0, 179.5, 0, -179.5): half_circumference / 180,
        (-90, 10, -90, 70): 0.0,
    }
    df = create_dataframe(
        spark,
        "centre_lat double, centre_lon double, lat double, lon double",
        [*cases, (0, 0, None, 0)],
    )
    assert [miles for (miles,) in collect_tuples(df.select(haversine_miles()))] == [
        *(pytest.approx(miles, abs=1e-6) for miles in cases.values()),
        None,
    ]


def test_timestamp_literal_preserves_time_in_dst_gap(spark):
    timestamp = datetime(2025, 3, 9, 2, 30)
    assert collect_tuples(spark.range(1).select(timestamp_literal(timestamp))) == [
        (timestamp,)
    ]


def test_is_json_requires_entire_string_to_be_valid(spark):
    valid = ['{"a": "x"}', ' {"a": 1}\n', "null", "7", "[]", '{"a": "x", "a": "y"}']
    invalid = [
        None,
        "",
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"}]',
        '{"a": "x"}]}',
        "{}, {}",
        "{'a': 1}",
        '{"b": NaN}',
    ]
    parsed_df = with_json_object(
        create_dataframe(spark, "text string", zip(valid + invalid)),
        "document",
        col("text"),
        "a string",
    )
    assert_rows_equal(
        parsed_df.select("text", "is_json"),
        [(text, text in valid) for text in valid + invalid],
    )


def test_json_type_mismatch_does_not_affect_other_values(spark):
    text = '{"items": [{"id": 1}, 7, {"id": "c", "tags": {"x": [1]}}], "last": "z"}'
    schema = "items array<struct<id string, tags array<string>>>, last string"
    parsed_df = with_json_object(
        create_dataframe(spark, "text string", [(text,)]),
        "document",
        col("text"),
        schema,
    )
    assert collect_tuples(parsed_df.select("document.items.id", "document.last")) == [
        (["1", None, "c"], "z")
    ]
