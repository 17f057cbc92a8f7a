"""Edge-case and malformed JSON inputs with hand-written expected results. All data is synthetic."""

import json

import pytest

from caregrid.plans.feeds.harmonise import parse_feed_documents
from caregrid.plans.registry.fields import profile_fields
from caregrid.plans.registry.pages import parse_pages
from caregrid.schemas import build_record_schema
from caregrid.sources.json_files import read_json_records
from tests.support import assert_rows_equal, table, collect_tuples

SCHEMA_MISMATCH_RECORD = {
    "number": 9000000001,
    "delivered_at": "2025-01-06T00:00:00",
    "taxonomies": [
        "X",
        {"code": "A", "primary": True},
        {"code": "B", "primary": "true"},
    ],
    "addresses": [
        7,
        {
            "address_1": "1 Elm",
            "city": "A",
            "state": "MA",
            "postal_code": "1",
            "address_purpose": "LOCATION",
        },
    ],
}


def pages(spark, bodies: list[str]):
    return table(
        spark,
        "registry_pages",
        [
            {"page_id": n, "status_code": 200, "body": body}
            for n, body in enumerate(bodies)
        ],
    )


@pytest.mark.parametrize(
    "content, expected",
    [
        ('\ufeff [{"number": "1"},\n {"number": "2"}]\n', ["1", "2"]),
        ('{"number": "1"}\r\n\n{"number": "}\\n{"}\n', ["1", "}\n{"]),
        ('{\n"number": "1"\n}', ["1"]),
        (
            '[{"number": "1"}, null, 5, {"number": "2"}]',
            ["1", "not_an_object", "not_an_object", "2"],
        ),
        ('{"number": "1"}\n{"numb', ["bad_json"]),
        ('[{"number": "1"}]\n[{"number": "2"}]', ["bad_json"]),
        ("[]", []),
        ("\n", []),
    ],
)
def test_json_file_is_fully_parsed_or_rejected(spark, tmp_path, content, expected):
    (tmp_path / "records.json").write_text(content)
    records = read_json_records(spark, str(tmp_path), build_record_schema())
    assert_rows_equal(
        records.selectExpr("coalesce(number, unreadable.fault)"), zip(expected)
    )


def test_rejects_json_that_is_only_valid_when_wrapped(spark):
    valid = '{"results":[{"number":"1"}]}'
    malformed = [
        f'{valid}],"x":[1',
        f"{valid},{valid}",
        f"{valid}]}}",
        f'{valid},{{"_seal":""}}]}}',
        valid[:-1],
        "",
    ]
    parsed = parse_pages(pages(spark, [valid, *malformed])).select(
        "page_id", "size", "fault"
    )
    assert_rows_equal(
        parsed, [(0, 1, None), *((page_id, 0, "bad_json") for page_id in range(1, 7))]
    )

    documents = table(
        spark, "feed_documents", enumerate(['[{"id":"a"}]', '[{"id":"a"}],"total":3'])
    )
    assert_rows_equal(
        parse_feed_documents(documents).select("id", "reasons"),
        [("a", None), (None, ["bad_json"])],
    )


def test_profile_fields_handles_edge_case_names_and_values(spark):
    bodies = [
        r'{"results":[{"a":[1,-2.5e3,null,[]],"a.b":"\":1"},{"a":{"b":"x","b":false}},7]}',
        r'{"results":[{"\ud83d":1}]}',
        '{"results":[{"deep":[[[[[[[[true]]]]]]]]}]}',
        '{"results":[{"cut":1}',
        '{"results":[{"trailing":1}]} x',
    ]
    seen_once = [
        ("a", "array"),
        ("a", "object"),
        ("a[]", "null"),
        ("a[]", "array"),
        ("a.b", "string"),
        ("a.b", "boolean"),
    ]
    seen_once += [
        ("?", "number"),
        ("deep" + "[]" * 8, "boolean"),
        *(("deep" + "[]" * depth, "array") for depth in range(8)),
    ]
    assert_rows_equal(
        profile_fields(pages(spark, bodies)),
        [("a[]", "number", 2, 1), *((*field, 1, 1) for field in seen_once)],
    )


def test_profile_fields_raises_on_excessive_nesting(spark):
    with pytest.raises(Exception, match="levels deep"):
        collect_tuples(
            profile_fields(
                pages(spark, ['{"results":[{"a":' + "[" * 1500 + "]" * 1500 + "}]}"])
            )
        )
