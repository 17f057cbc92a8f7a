"""Tests for licence detection across spelling and formatting variants. All copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from caregrid.llm import queries
from caregrid.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    DIGESTS,
    TEXTS,
    known_licences,
    licences_in_folder,
)
from caregrid.llm.licences import build_catalogue, scan_licences
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sentence
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_dataframe,
    run_sql,
    collect_tuples,
)


def format_licence(licence: str, width: int, prefix: str = "") -> str:
    paragraphs = (
        textwrap.fill(" ".join(paragraph.split()), width)
        for paragraph in TEXTS[licence]
    )
    return textwrap.indent("\n\n".join(paragraphs), prefix, lambda line: True)


SYSTEM_LICENCES = Path("/usr/share/common-licenses")
MIT = format_licence("MIT", 70)
CASES = [
    (MIT, ["MIT"], True),
    (
        f"MIT Licence\r\n\r\nCopyright (c) 2021 Vela Marwick\r\n© Alder Ltd\r\n\r\n{MIT.upper()}",
        ["MIT"],
        True,
    ),
    (
        format_licence("MIT", 11, " * ")
        .replace("sublicense", "sub-licence")
        .replace('"', "“"),
        ["MIT"],
        True,
    ),
    (
        format_licence("BSD-3-Clause", 60)
        .replace("holder", "owner")
        .replace("\n1.", "\n*"),
        ["BSD-3-Clause"],
        True,
    ),
    (
        f"Copyright 2020 Alder\nAll rights reserved.\n\n{format_licence('BSD-2-Clause', 80)}",
        ["BSD-2-Clause", ALL_RIGHTS_RESERVED],
        True,
    ),
    (
        f"{format_licence('Apache-2.0', 75, '# ').replace('http:', 'https:')}\n\nprint(1)",
        ["Apache-2.0"],
        False,
    ),
    (
        f"{sentence(1)}\nRELEASED UNDER THE MIT LICENCE!\n// SPDX-License-Identifier: GPL-2.0-only",
        ["GPL-2.0", "MIT"],
        False,
    ),
    (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        ["CC-BY-SA-4.0"],
        True,
    ),
    ("Distributed under the terms of the GNU GPL v3.0", ["GPL-3.0"], True),
    (f"{'ab ' * 100_000}\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], False),
    (MIT.replace("free of charge", "for a fee"), [], False),
    ("This is not released under the MIT License.", [], False),
    ("Licensed under the Apache License, Version 1.1.", [], False),
    ("Copyright 2020 Alder", [], False),
    *((text, [], False) for text in EDGE_CASE_TEXTS),
]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_matches_licence_variants_but_not_modified_terms(request, session):
    spark = request.getfixturevalue(session)
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[0]), (0, CASES[-1])]
    result = scan_licences(
        documents(spark, [(doc_id, case[0]) for doc_id, case in cases]),
        known_licences(spark),
    )
    assert_rows_equal(result, [(doc_id, *case[1:]) for doc_id, case in cases])


def test_each_digest_maps_to_one_licence(spark):
    assert (
        known_licences(spark)
        .distinct()
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(),
    reason="this system has no folder of standard licence texts",
)
def test_detects_reformatted_long_licences_by_digest(spark):
    names = {
        licence: licence.removesuffix(".0") if "GPL" in licence else licence
        for licence in DIGESTS
    }
    texts = [
        (SYSTEM_LICENCES / name).read_text().upper().replace("LICENSE ", "LICENCE ")
        for name in names.values()
    ]
    result = scan_licences(documents(spark, enumerate(texts)), known_licences(spark))
    assert all(
        full_match and list(names)[doc_id] in licences
        for doc_id, licences, full_match in collect_tuples(result)
    )


def test_handles_custom_and_empty_catalogues(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use this programme\nas you like.")
    docs = documents(spark, [(1, "use this program, as you like"), (2, "...")])
    assert_rows_equal(
        scan_licences(docs, licences_in_folder(spark, str(tmp_path))),
        [(1, ["Own-1.0"], True), (2, [], False)],
    )
    for catalogue in (
        [],
        [("Blank", "!"), ("Null", None), (None, "Use this program as you like")],
    ):
        assert_rows_equal(
            scan_licences(
                docs,
                build_catalogue(
                    create_dataframe(spark, "licence string, text string", catalogue)
                ),
            ),
            [(1, [], False), (2, [], False)],
        )
    assert scan_licences(documents(spark, []), known_licences(spark)).isEmpty()


def test_query_finds_all_documents_with_licence_notices(spark):
    data_dir = get_data_dir("sf0.01")
    expected = run_sql(
        data_dir,
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)licen[sc]e|all rights')",
    )
    assert_rows_equal(
        queries.licence_scan(spark, data_dir)
        .filter("size(licences) > 0")
        .select("doc_id"),
        collect_tuples(expected),
    )
