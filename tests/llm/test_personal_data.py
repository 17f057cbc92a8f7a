"""Tests for PII pattern matching, and for the CRF against brute-force enumeration of all label sequences.

All names, addresses, numbers and credentials in this file are synthetic test data.
"""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from caregrid.llm import queries
from caregrid.llm.arrays import time_major_order, offsets
from caregrid.llm.crf import likelihood_gradients, viterbi
from caregrid.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from caregrid.llm.personal_examples import EXAMPLES_SCHEMA, generate_examples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_dataframe,
    collect_tuples,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_examples(spark))


def plain_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = re.sub("[^0-9]", "", candidate)
        if kind == "card":
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2))
                for i, digit in enumerate(reversed(digits))
            )
            return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return (
            max(map(int, candidate.split("."))) <= 255
            if kind == "ip"
            else kind == "email" or 9 <= len(digits) <= 15
        )

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def detect_pii_spans(spark, tagger, texts: list) -> list[list[tuple]]:
    rows = sorted(
        collect_tuples(find_personal_data(documents(spark, enumerate(texts)), tagger))
    )
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 4])
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    labels = rng.integers(0, 3, 12)
    best_labels = []
    emission_grads = np.zeros((12, 3))
    transition_grads = np.zeros((3, 3))
    for tokens in (
        np.arange(*bounds) for bounds in pairwise(offsets(lengths[lengths > 0]))
    ):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        potentials = np.exp(
            [
                emissions[tokens, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        best_labels += list(paths[potentials.argmax()])
        for path, weight in [
            *zip(paths, potentials / potentials.sum(), strict=True),
            (labels[tokens], -1),
        ]:
            emission_grads[tokens, path] += weight
            np.add.at(transition_grads, (path[:-1], path[1:]), weight)

    order, bounds = time_major_order(lengths)
    steps = [slice(*step) for step in pairwise(bounds)]
    gradients = likelihood_gradients(
        emissions[order], transitions, steps, labels[order]
    )
    assert np.allclose(gradients[0], emission_grads[order]) and np.allclose(
        gradients[1], transition_grads
    )
    assert np.array_equal(
        viterbi(emissions[order], transitions, steps), np.array(best_labels)[order]
    )


def test_pattern_spans_match_reference_patterns(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"@@...  -+_(é😀\n٣",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        "+1 555",
        "4242 4242 4242 4242",
        "x@y.z",
        "000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    pattern_spans = [
        [span[:3] for span in spans if span[3]]
        for spans in detect_pii_spans(spark, tagger, texts)
    ]
    assert pattern_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == set(
        REFERENCE_PATTERNS
    )


def test_tagger_detects_pii_not_covered_by_patterns(spark, tagger):
    cases = {
        "😀 We saw Dr. Vela Marwick, who lives at 12 Alder Street.": [
            "name:Vela Marwick",
            "address:12 Alder Street",
        ],
        "Ring (617) 555-0100 or +1 (617) 555-0199 today": [
            "telephone:(617) 555-0100",
            "phone:+1 (617) 555-0199",
        ],
        "first line\nthe number 000-12-3456 was stolen": ["ssn:000-12-3456"],
        'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" there': [
            "secret:0a1b2c3d4e5f60718293a4b5c6d7e8f9"
        ],
        "write to vela [at] example [dot] org soon": [
            "mailbox:vela [at] example [dot] org"
        ],
        "The Northern Railway opened on 2021-03-04 with version 2.1 of the password policy.": [],
        "Order 4242424242424241 came from 999.1.2.3 in 1999.": [],
    }
    for text, spans in zip(
        cases, detect_pii_spans(spark, tagger, list(cases)), strict=True
    ):
        assert [f"{kind}:{text[start:end]}" for kind, start, end, _ in spans] == cases[
            text
        ]


def test_redaction_masks_each_span_once_and_preserves_other_columns(spark, tagger):
    cases = {
        "😀 Ask Dr. Vela Marwick, at x@y.example or 10.0.0.1.": "😀 Ask Dr. [name], at [email] or [ip].",
        "overlapping +4242 4242 4242 here": "overlapping [phone] here",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_personal_data(
        documents(spark, [(None, text) for text in cases] * 2), tagger
    )
    expected = [
        (text, None if text is None else len(text), "extra", "extra")
        for text in cases.values()
    ]
    assert_rows_equal(
        redacted_df.select("text", "n_chars", "document", "`with.dot`"), expected * 2
    )
    assert redact_personal_data(documents(spark, []), tagger).isEmpty()


def test_accuracy_on_held_out_examples(spark, tagger):
    held_out = collect_tuples(generate_examples(spark, 9000))[8000:]
    detected_spans = detect_pii_spans(spark, tagger, [text for text, _ in held_out])
    tagger_spans = [
        [span[:3] for span in spans if not span[3]] for spans in detected_spans
    ]
    expected_spans = [[tuple(span.values()) for span in spans] for _, spans in held_out]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(tagger_spans, expected_spans, strict=True)
            ]
        )
        >= 0.97
    )


def test_handles_edge_case_rows(spark, tagger):
    long_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000 + " .1.1",
        "word " * 50_000 + "x@y.example",
    ]
    assert detect_pii_spans(spark, tagger, [*EDGE_CASE_TEXTS, *long_texts]) == [
        []
    ] * 12 + [[("email", 250_000, 250_011, True)]]
    assert_rows_equal(
        find_personal_data(documents(spark, [(None, None)] * 2), tagger),
        [(None, [])] * 2,
    )
    assert find_personal_data(documents(spark, []), tagger).isEmpty()
    for examples in ([], [(None, None), ("", [None]), ("text", [(None, 0, 4)])]):
        assert detect_pii_spans(
            spark,
            train_tagger(create_dataframe(spark, EXAMPLES_SCHEMA, examples)),
            ["Dr. Vela Marwick"],
        ) == [[]]


def test_personal_data_query_reports_only_pattern_matches_and_secrets(spark):
    data_dir = get_data_dir("sf0.01")
    texts = dict(
        collect_tuples(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    result = collect_tuples(queries.personal_data(spark, data_dir))
    assert len(result) == len(texts)
    for doc_id, *counts, digest, spans in result:
        expected_spans = [
            ":".join(map(str, span)) for span in plain_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("secret")
        ] == expected_spans
        assert spans.count("secret") == len(
            re.findall("AKIA|password=|token =", texts[doc_id])
        )
