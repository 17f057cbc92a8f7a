"""Tests for per-site boilerplate line removal."""

import random
from collections import Counter, defaultdict

import pytest

from caregrid.llm.line_dedup import drop_boilerplate_lines, extract_host
from caregrid.sources.scratch import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sentence,
    add_conflicting_columns,
    remove_spans,
)
from tests.llm.test_jaccard_join import classes
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    shuffled_bytes,
    collect_tuples,
)

SCHEMA = "doc_id long, source string, text string"


def reference_strip_boilerplate(
    rows: list[tuple], ratio: float = 0.005, min_pages: int = 3
) -> list[tuple]:
    pages = list({(host, text) for _, host, text in rows})
    page_counts = Counter(host for host, _ in pages)
    line_pages = defaultdict(set)
    for page_id, (host, text) in enumerate(pages):
        for line in {
            raw_line.strip(" \t\r") for raw_line in (text or "").split("\n")
        } - {""}:
            line_pages[host, line].add(page_id)

    def find_frequent(cutoff: float, index: dict[tuple, set]) -> set[tuple]:
        return {
            key
            for key, ids in index.items()
            if len(ids) >= min_pages and len(ids) / page_counts[key[0]] > cutoff
        }

    candidates = find_frequent(ratio, line_pages) - find_frequent(0.1, line_pages)
    texts = {
        page_id: pages[page_id][1] for key in candidates for page_id in line_pages[key]
    }
    cluster_ids = {
        page_id: cluster_id for page_id, _, cluster_id in classes(list(texts.items()))
    }
    boilerplate = find_frequent(0.1, line_pages) | find_frequent(
        ratio,
        {
            key: {cluster_ids[page_id] for page_id in line_pages[key]}
            for key in candidates
        },
    )
    return [
        (
            doc_id,
            host,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if (host, line.strip(" \t\r")) not in boilerplate
            ),
        )
        for doc_id, host, text in rows
    ]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_matches_brute_force_with_skewed_host_and_edge_cases(request, session):
    rng = random.Random(0)

    def make_line() -> str:
        content = rng.choice(("", "Menü", f"line {int(rng.paretovariate(0.4))}"))
        return rng.choice(("", " ")) + content + rng.choice(("", "\r"))

    hosts = ["hot"] * 6 + [None, "", *"abcdefg"]
    rows = [
        (i, rng.choice(hosts), "\n".join(make_line() for _ in range(rng.randint(1, 7))))
        for i in range(700)
    ]
    rows += [
        *rows[:5],
        (None, "hot", "Menü\nown"),
        (1, "tiny", rows[1][2]),
        *((900, "hot", text) for text in EDGE_CASE_TEXTS),
    ]
    result = drop_boilerplate_lines(
        add_conflicting_columns(
            create_dataframe(request.getfixturevalue(session), SCHEMA, rows)
        )
    )
    assert_rows_equal(
        result.select("doc_id", "source", "text", "line"),
        [(*row, "extra") for row in reference_strip_boilerplate(rows)],
    )


def test_line_counts_once_per_page_and_must_exceed_ratio(spark):
    texts = ["é\nover\nat\nat\nover", "over\nat", "at\nover", "over", *"abcdef"]
    docs = create_dataframe(
        spark, SCHEMA, [(doc_id, "site", text) for doc_id, text in enumerate(texts)]
    )
    result = sorted(
        collect_tuples(
            drop_boilerplate_lines(docs, ratio=0.3).select(
                "doc_id", "text", "n_chars", "removed"
            )
        )
    )
    assert [text for _, text, _, _ in result] == [
        "é\nat\nat",
        "at",
        "at",
        "",
        *"abcdef",
    ]
    assert all(
        remove_spans(texts[doc_id], spans) == text and n_chars == len(text)
        for doc_id, text, n_chars, spans in result
    )


def test_removes_infrequent_footer_but_keeps_duplicated_articles(spark):
    article, revised = (
        f"{sentence(seed, 60)}\n{sentence(seed + 1, 60)}" for seed in (1000, 2000)
    )
    expected = [
        *map(sentence, range(400)),
        *[article] * 600,
        *(f"{revised}\nedition {i}" for i in range(20)),
    ]
    texts = [f"{text}\n{sentence(3000)}" for text in expected[:4]] + expected[4:]
    docs = create_dataframe(
        spark, SCHEMA, [(doc_id, "site", text) for doc_id, text in enumerate(texts)]
    )
    assert_rows_equal(
        drop_boilerplate_lines(docs).select("doc_id", "text"), enumerate(expected)
    )


def test_removes_template_even_when_it_makes_all_pages_near_duplicates(spark):
    docs = create_dataframe(
        spark, SCHEMA, [(i, "site", f"{sentence(0, 200)}\npage {i}") for i in range(20)]
    )
    assert_rows_equal(
        drop_boilerplate_lines(docs).select("text"), [(f"page {i}",) for i in range(20)]
    )


def test_extracts_hosts_from_urls_and_handles_empty_table(spark):
    urls = [
        "https://WWW.Site.example/a",
        "http://site.example:80/b?c",
        "https://site.example",
        "no address",
    ]
    pages = [(doc_id, url, f"Home\n{doc_id}") for doc_id, url in enumerate(urls)]
    docs = create_dataframe(spark, "doc_id long, url string, text string", pages)
    assert_rows_equal(
        drop_boilerplate_lines(docs, extract_host("url")).select("text"),
        zip(["0", "1", "2", "Home\n3"]),
    )
    assert drop_boilerplate_lines(create_dataframe(spark, SCHEMA, [])).isEmpty()


def test_pages_without_frequent_lines_are_not_shuffled(large_spark, monkeypatch):
    stored_dfs = []
    monkeypatch.setattr(
        "caregrid.llm.line_dedup.store", lambda df: stored_dfs.append(df) or store(df)
    )
    expected = [f"page {i} {'x' * 5000}" for i in range(200)]
    texts = [f"{text}\nFooter" for text in expected[:4]] + expected[4:]
    docs = create_dataframe(
        large_spark,
        SCHEMA,
        [(doc_id, "site", text) for doc_id, text in enumerate(texts)],
    )
    result = drop_boilerplate_lines(docs).select("doc_id", "text")
    assert (
        0 < sum(map(shuffled_bytes, [*stored_dfs, result])) < sum(map(len, texts)) / 4
    )
    assert_rows_equal(result, enumerate(expected))


def test_blank_pages_count_towards_site_page_total(spark):
    texts = [None, "", " \n", "\nMenu\na", "Menu\nb", "Menu\nc"]
    docs = create_dataframe(
        spark, SCHEMA, [(doc_id, "site", text) for doc_id, text in enumerate(texts)]
    )
    assert_rows_equal(
        drop_boilerplate_lines(docs, ratio=0.5).select("text"), zip(texts)
    )
    assert_rows_equal(
        drop_boilerplate_lines(docs, ratio=0.49).select("text"),
        zip([*texts[:3], "\na", "b", "c"]),
    )
