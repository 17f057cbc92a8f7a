"""Tests for single and bulk searches on a provider directory small enough to verify manually."""

import math
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from caregrid.operators.joins import union_by_name
from caregrid.plans.feeds.harmonise import harmonise_entries
from caregrid.plans.feeds.reviews import add_review_stats
from caregrid.plans.search.answers import BulkSearch, search_by_radius
from caregrid.plans.search.screen import build_first_screen
from caregrid.plans.search.sql import CLIENT_RANKING
from caregrid.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    table,
    collect_tuples,
)

PROVIDERS = [
    ("1", "Zoe", "alder", "MA", 42.0),
    ("2", "Émile", "Birch", "MA", 42.1),
    ("3", "adam", "Birch", "RI", 42.1),
    ("4", "Fay", "Birch", "MA", None),
    ("5", "Gus", "Cedar", "MA", 44.0),
    ("6", "Hal", "Alder", "NY", 42.2),
]


@pytest.fixture
def silver(spark):
    rows = [
        {
            "npi": npi,
            "first_name": name,
            "city": city,
            "state": state,
            "lat": lat and Decimal(str(lat)),
        }
        | {
            "addr1": "1 ELM ST",
            "zip5": "01001",
            "address_key": city,
            "lon": Decimal(-71),
        }
        for npi, name, city, state, lat in PROVIDERS
    ]
    return table(spark, "silver_provider", rows)


def test_bulk_search_sorts_by_distance_or_alphabetically_and_rejects_invalid_requests(
    spark, silver, tmp_path
):
    requests = [
        (1, None, 42.1, -71.0, 50.0, None, None),
        (2, " ", 42.1, None, 1.0, None, None),
        (3, "BIRCH", 42.0, -71.0, None, 1, 1),
        (4, "nobody", None, None, None, None, None),
        (5, None, None, None, None, 0, None),
        (6, None, None, None, None, 1, -1),
    ]
    job = BulkSearch(spark, str(tmp_path))
    pages = defaultdict(str)
    for row in sorted(
        job.answer(table(spark, "search_requests", requests), silver).collect()
    ):
        pages[row.request_id, row.total] += row.npi
    assert pages == {(1, 3): "231", (2, 5): "13245", (3, 2): "3"}
    assert_rows_equal(
        job.requests.rejects().select("request_id", "reasons"),
        [(5, ["bad_limit"]), (6, ["bad_offset"])],
    )


@pytest.mark.parametrize("shallow", [1000, 0], ids=["shallow_pages", "deep_pages"])
def test_consecutive_pages_cover_full_ranking(silver, monkeypatch, shallow):
    monkeypatch.setattr("caregrid.plans.search.answers.EARLY_LIMIT", shallow)
    pages = [
        search_by_radius(silver, 42.1, -71.0, None, 2, offset).select(
            "rank", "npi", "total"
        )
        for offset in (0, 2, 4)
    ]
    ranked = sorted(collect_tuples(union_by_name(*pages)))
    assert [(rank, total) for rank, _, total in ranked] == [
        (rank, 5) for rank in range(1, 6)
    ]
    assert [npi for _, npi, _ in ranked] in (list("23165"), list("23615"))


@pytest.mark.parametrize(
    "lat, radius, found", [(42.1, 0, "23"), (42.1, math.nan, ""), (math.nan, None, "")]
)
def test_radius_search_handles_zero_radius_and_nan_inputs(silver, lat, radius, found):
    assert_rows_equal(
        search_by_radius(silver, lat, -71.0, radius).select("npi"), zip(found)
    )


@pytest.mark.parametrize("paging", [{"limit": 0}, {"limit": 1001}, {"offset": -1}])
def test_invalid_pagination_raises(silver, paging):
    with pytest.raises(ValueError):
        search_by_radius(silver, 42.0, -71.0, **paging)


def test_reviews_are_aggregated_by_site_and_named_provider(spark, silver):
    # Synthetic reviews. The first was edited, and the last has an invalid rating.
    ratings = [
        (1, 1, 1, "Zoe"),
        (1, 2, 5, "Zoe"),
        (2, 1, 4, "zoe."),
        (3, 1, 3, "Elm Clinic"),
        (4, 1, 9, "Zoe"),
    ]
    reviews = create_dataframe(
        spark,
        "review_id int, reviewed_at timestamp_ntz, rating int, place_name string, address string, postal_code string",
        [
            (review_id, datetime(2025, 1, day), *rest, "1 Elm St.", "01001-1234")
            for review_id, day, *rest in ratings
        ],
    )
    assert_rows_equal(
        add_review_stats(silver, reviews).filter("npi <= '2'").drop("address_key"),
        [("1", 2, 4.5, datetime(2025, 1, 2), 3, 4.0), ("2", 0, None, None, 3, 4.0)],
    )


@pytest.mark.parametrize(
    "names, npi",
    [
        (
            [
                "Dr. ANN  Marsh, M.D.",
                "Marsh, Ann",
                "Elm Clinic, Inc. - Ann\xa0Mársh",
                "Ann Marsch",
                "Anne Marsh",
            ],
            "1",
        ),
        (["B. Oster", "Dr. Øster"], "3"),
        (["A. Marsh", "Dr. Marsh", "Bo Marsh", "Marsh Clinic", "", None], None),
    ],
)
def test_review_matching_accepts_spelling_variants_but_not_ambiguous_names(
    spark, names, npi
):
    # The reviews are synthetic.
    providers = [("1", "Ann", "Marsh"), ("2", "Abel", "Marsh"), ("3", "Bo", "Oster")]
    address = {"addr1": "1 ELM ST", "zip5": "01001"}
    silver = [
        dict(zip(("npi", "first_name", "last_name"), provider, strict=True)) | address
        for provider in providers
    ]
    reviews = [
        (review_id, None, 5, name, " 1 Elm Street, #4", "1001")
        for review_id, name in enumerate(names)
    ]
    result = add_review_stats(
        table(spark, "silver_provider", silver), table(spark, "reviews", reviews * 2)
    )
    expected = [
        (provider_npi, len(names) * (provider_npi == npi), len(names))
        for provider_npi in "123"
    ]
    assert_rows_equal(result.select("npi", "reviews", "site_reviews"), expected)


def test_search_pruning_on_large_feed_does_not_affect_first_screen(
    large_spark, odd_folder, monkeypatch
):
    monkeypatch.setattr("caregrid.plans.search.screen.PILOT_SHARE", 0.5)
    requests, feed = read_tables(
        large_spark, odd_folder, "search_requests", "provider_feed"
    )
    screens = build_first_screen(
        requests, harmonise_entries(feed, "entry_id"), shown=10
    )
    assert_matches_sql(screens, odd_folder, f"FROM ({CLIENT_RANKING}) WHERE rank <= 10")
