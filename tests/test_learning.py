"""Label leakage tests: held-out labels must not influence model predictions."""

import pytest
from pyspark.sql.functions import col, expr, when

from caregrid.operators.classifier import fit_logistic
from caregrid.plans.feeds.harmonise import harmonise_entries
from caregrid.plans.feeds.linkage import score_pairs
from caregrid.plans.geography.estimation import estimate_coordinates
from caregrid.plans.staging.purpose import score_addresses
from caregrid.sources.tables import read_table, read_tables
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_dataframe,
    collect_tuples,
)


def test_held_out_purposes_do_not_affect_address_scores(spark):
    addresses = read_table(spark, get_data_dir("sf0.001"), "stg_address")
    held_out = col("number").endswith("0")
    masked = addresses.withColumn(
        "address_purpose", when(~held_out, col("address_purpose"))
    )
    baseline_scores, masked_scores = (
        score_addresses(df, held_out).drop("is_practice") for df in (addresses, masked)
    )
    assert_rows_equal(baseline_scores, collect_tuples(masked_scores))


def test_held_out_match_labels_do_not_affect_pair_scores(spark):
    pairs, feed, silver = read_tables(
        spark,
        get_data_dir("sf0.001"),
        "match_labels",
        "provider_feed",
        "silver_provider",
    )
    held_out = expr("entry_id % 5 = 0")
    flipped = pairs.withColumn("is_match", col("is_match") != held_out)
    baseline_scores, flipped_scores = (
        score_pairs(df, harmonise_entries(feed, "entry_id"), silver, held_out)
        for df in (pairs, flipped)
    )
    assert_rows_equal(baseline_scores, collect_tuples(flipped_scores))


def test_held_out_coordinates_do_not_affect_estimates(spark):
    silver, areas = read_tables(
        spark, get_data_dir("sf0.01"), "silver_provider", "postal_areas"
    )
    held_out = expr("crc32(address_key) % 4 = 0")
    perturbed = silver.withColumn(
        "lat", when(held_out, col("lat") * 0.999).otherwise(col("lat"))
    )
    assert_rows_equal(
        estimate_coordinates(perturbed, areas, held_out),
        collect_tuples(estimate_coordinates(silver, areas, held_out)),
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([True, None], 1.0), ([False], 0.0)]
)
def test_fit_logistic_falls_back_to_base_rate_without_both_classes(
    spark, labels, score
):
    training_df = create_dataframe(
        spark, "feature int, label boolean", enumerate(labels)
    )
    assert collect_tuples(
        spark.range(1).select(fit_logistic(training_df, ["feature"], "label"))
    ) == [(score,)]
