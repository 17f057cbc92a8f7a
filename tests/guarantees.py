"""Assertions that check the guarantees of approximate and ML queries against exact results or held-out data."""

import json
import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pyarrow as pa
import pytest

from caregrid.plans.feeds.sql import ALL_SIMILAR_ENTRIES
from caregrid.plans.registry.sql import EXACT_PROVIDERS_BY_PLACE
from caregrid.plans.search.sql import PROVIDER_SEARCH, RADIUS_JOIN
from caregrid.plans.shared_sql import located
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    great_circle_miles,
    to_unit_vector,
    run_sql,
    collect_tuples,
)

# Minimum number of held-out examples required to evaluate accuracy.
MIN_EXAMPLES = 100


def provider_estimates_are_close(result: pa.Table, folder: str) -> None:
    exact_counts = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(folder, EXACT_PROVIDERS_BY_PLACE))
    }
    assert_rows_equal(result.drop_columns("providers_estimate"), exact_counts)
    for row in collect_tuples(result):
        assert row[3] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def quantiles_are_within_a_percent_of_the_ranks(result: pa.Table, folder: str) -> None:
    query = f"SELECT request_id, list(distance_miles ORDER BY distance_miles) FROM ({RADIUS_JOIN}) GROUP BY ALL"
    distances = dict(collect_tuples(run_sql(folder, query)))
    assert_rows_equal(
        result.select(["request_id", "matches"]),
        [(key, len(miles)) for key, miles in distances.items()],
    )
    for request_id, count, *estimates in collect_tuples(result):
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            low = max(math.floor((quantile - 0.01) * count), 1)
            high = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                distances[request_id][low - 1] - 1e-6
                <= estimate
                <= distances[request_id][high - 1] + 1e-6
            )


def similar_entries_are_true_and_nearly_complete(result: pa.Table, folder: str) -> None:
    expected = set(collect_tuples(run_sql(folder, ALL_SIMILAR_ENTRIES)))
    actual = collect_tuples(result)
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(0.02 * len(expected))


def practices_score_above_mail_addresses(result: pa.Table, folder: str) -> None:
    scores = defaultdict(list)
    for is_practice, held_out, score in collect_tuples(
        result.select(["is_practice", "held_out", "score"])
    ):
        assert 0 <= score <= 1
        scores[is_practice, held_out].append(score)
    positive_scores = scores[True, True]
    negative_scores = scores[False, True]
    if min(len(positive_scores), len(negative_scores)) >= MIN_EXAMPLES:
        roc_auc = (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2
        assert roc_auc >= 0.8


def linkage_predicts_held_out_verdicts(result: pa.Table, folder: str) -> None:
    pairs_sql = (
        "SELECT pair_id, entry_id, npi, entry_id % 5 = 0 AS held_out FROM match_labels"
    )
    assert_matches_sql(result.drop_columns(["score", "predicted"]), folder, pairs_sql)
    labels = dict(
        collect_tuples(run_sql(folder, "SELECT pair_id, is_match FROM match_labels"))
    )
    confusion = Counter()
    for pair_id, _, _, held_out, score, predicted in collect_tuples(result):
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        if held_out and labels[pair_id] is not None:
            confusion[labels[pair_id], predicted] += 1
    if confusion.total() >= MIN_EXAMPLES:
        true_positives = confusion[True, True]
        errors = confusion[True, False] + confusion[False, True]
        assert 2 * true_positives / (2 * true_positives + errors) >= 0.85


def estimated_positions_beat_the_area_centre(result: pa.Table, folder: str) -> None:
    addresses_sql = f"""
        SELECT address_key, known, if({located("a")}, [a.lat, a.lon], NULL), sha256(address_key) < '3'
        FROM (SELECT address_key, min(zip5) AS zip5, arg_min([lat, lon]::DOUBLE[], npi) FILTER ({located("s")}) AS known
              FROM silver_provider s GROUP BY address_key)
        LEFT JOIN postal_areas a USING (zip5)"""
    ground_truth = {
        key: rest for key, *rest in collect_tuples(run_sql(folder, addresses_sql))
    }
    assert sorted(result["address_key"].to_pylist()) == sorted(ground_truth)
    errors = []
    for key, is_known, held_out, *estimate in collect_tuples(result):
        true_position, centroid, expected_held_out = ground_truth[key]
        assert (is_known, held_out) == (true_position is not None, expected_held_out)
        assert centroid is None or None not in estimate
        if held_out and true_position and centroid:
            errors.append(
                (
                    great_circle_miles(true_position, estimate),
                    great_circle_miles(true_position, centroid),
                )
            )
    if len(errors) >= MIN_EXAMPLES:
        model_error, baseline_error = map(median, zip(*errors, strict=True))
        assert model_error <= 0.8 * baseline_error


def regions_are_compact_and_settled(result: pa.Table, folder: str) -> None:
    positions_sql = f"SELECT npi, address_key, lat::DOUBLE, lon::DOUBLE FROM silver_provider s WHERE {located('s')}"
    positions = {
        row[:2]: row[2:] for row in collect_tuples(run_sql(folder, positions_sql))
    }
    assert_rows_equal(result.select(["npi", "address_key"]), positions)
    if not positions:
        return
    assignments = collect_tuples(result)
    centres = sorted({row[2:5] for row in assignments})
    assert [region for region, *_ in centres] == list(
        range(min(20, len(set(positions.values()))))
    )
    clusters = defaultdict(list)
    for row in assignments:
        position = positions[row[:2]]
        assert row[5] == pytest.approx(
            min(great_circle_miles(position, centre[1:]) for centre in centres),
            abs=1e-6,
        )
        clusters[row[3:5]].append(to_unit_vector(*position))

    def min_cluster_cost(points: list) -> float:
        return 2 * (len(points) - np.linalg.norm(np.sum(points, axis=0)))

    cost = sum(
        np.square(np.subtract(points, to_unit_vector(*centre))).sum()
        for centre, points in clusters.items()
    )
    assert (
        cost
        <= 0.1
        * min_cluster_cost(
            [to_unit_vector(*position) for position in positions.values()]
        )
        + 1e-9
    )
    assert sum(map(min_cluster_cost, clusters.values())) >= 0.99 * cost - 1e-9


def response_bodies_hold_their_pages(result: pa.Table, folder: str) -> None:
    pages = defaultdict(list)
    for row in run_sql(folder, f"{PROVIDER_SEARCH} ORDER BY rank").to_pylist():
        item = {name: row[name] for name in ("name", "addr1", "city", "state", "zip")}
        if row["distance_miles"] is not None:
            item["distanceMiles"] = pytest.approx(row["distance_miles"], abs=1e-6)
        pages[row["request_id"]].append(item)
    for row in result.to_pylist():
        expected = (
            {"items": pages[row["request_id"]], "total": row["total"]}
            if row["status"] == 200
            else None
        )
        assert (row["body"] and json.loads(row["body"])) == expected


def reviews_reach_the_providers_that_they_name(result: pa.Table, folder: str) -> None:
    assert_matches_sql(
        result.select(["npi", "address_key"]),
        folder,
        "SELECT npi, address_key FROM silver_provider",
    )
    exact_matches_sql = """
        SELECT npi, address_key, count(DISTINCT review_id) FROM silver_provider s JOIN reviews
        ON place_name = first_name || ' ' || last_name AND upper(address) = addr1 AND postal_code = zip5
        WHERE rating BETWEEN 1 AND 5 AND zip5 != '' AND regexp_matches(addr1, '^[0-9]')
        AND regexp_full_match(place_name, '[A-Za-z]+ [A-Za-z]+') AND NOT EXISTS (
            FROM silver_provider o WHERE o.npi != s.npi AND o.zip5 = s.zip5 AND o.last_name ILIKE s.last_name)
        GROUP BY ALL"""
    exact_match_counts = {
        row[:2]: row[2] for row in collect_tuples(run_sql(folder, exact_matches_sql))
    }
    for (
        npi,
        address_key,
        review_count,
        rating,
        _,
        site_review_count,
        _,
    ) in collect_tuples(result):
        assert (
            exact_match_counts.get((npi, address_key), 0)
            <= review_count
            <= site_review_count
        )
        assert 1 <= rating <= 5 if review_count else rating is None


GUARANTEES = {
    "approx_distance_quantiles": quantiles_are_within_a_percent_of_the_ranks,
    "approx_providers_by_place": provider_estimates_are_close,
    "approx_similar_entries": similar_entries_are_true_and_nearly_complete,
    "learned_address_purpose": practices_score_above_mail_addresses,
    "learned_coordinates": estimated_positions_beat_the_area_centre,
    "learned_feed_linkage": linkage_predicts_held_out_verdicts,
    "review_enrichment": reviews_reach_the_providers_that_they_name,
    "search_response_export": response_bodies_hold_their_pages,
    "service_regions": regions_are_compact_and_settled,
}
