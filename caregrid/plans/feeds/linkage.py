"""Supervised record linkage between external feed entries and registered providers.

Both sides are reduced to hashed match keys, such as last name or street, and a pair's features indicate which
keys agree (Fellegi and Sunter, 1969). Keys are compared with an equi-join, so a provider with
thousands of addresses is never compared row by row with each of its candidate entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    regexp_substr,
    split,
    translate,
    trim,
    when,
)

from caregrid.functions.address import clean_text, house_number, zip5
from caregrid.functions.geo import has_position
from caregrid.functions.text import full_name
from caregrid.operators.classifier import fit_logistic
from caregrid.operators.joins import skew_join
from caregrid.operators.partitioning import repartition_if_small
from caregrid.sources.scratch import store

# Leading titles and trailing credentials, stripped from names because they do not help identify a person.
TITLE_PATTERN = r"^(dr|prof|mr|mrs|ms) | (md|do|phd|np|jr|sr)$"

# SQL for each feature's match key, over the columns from _extract_name_and_address(). Prefixes and suffixes
# are both included because a single typo leaves one of them intact.
MATCH_FEATURES = {
    "full_name": "array_join(sort_array(array(first, last)), ' ')",
    "first_name": "first",
    "first_start": "left(first, 5)",
    "first_end": "right(first, 5)",
    "initial": "left(first, 1)",
    "last_name": "last",
    "last_start": "left(last, 5)",
    "last_end": "right(last, 5)",
    "initial_and_last": "concat(left(first, 1), ' ', last)",
    "name_sounds": "concat(soundex(first), soundex(last))",
    "postal_area": "area",
    "house": "concat(house, ' ', area)",
    "street": "concat(street, ' ', area)",
    "building": "concat(round(lat, 3), ' ', round(lon, 3))",
    "district": "concat(round(lat, 1), ' ', round(lon, 1))",
}


def score_pairs(
    pairs: DataFrame, entries: DataFrame, silver: DataFrame, held_out: Column
) -> DataFrame:
    """Score candidate ``pairs`` (``pair_id``, ``entry_id``, ``npi``) of harmonised entries and providers.

    A logistic regression model is trained on the ``is_match`` labels of the pairs that are not ``held_out``.
    """
    pair_columns = ["pair_id", "entry_id", "npi", "held_out", "is_match"]
    details = entries.select("entry_id", "name", "addr1", "zip", "lat", "lon")
    candidates = skew_join(
        repartition_if_small(pairs.withColumn("held_out", held_out)),
        details,
        "entry_id",
        "left",
        sample_from=pairs,
    )
    is_abbreviated = F.expr("length(first) = 1 AS abbreviated")
    candidates = store(
        _extract_name_and_address(candidates, *pair_columns).select(
            *pair_columns, is_abbreviated, _hash_match_features().alias("clues")
        )
    )
    providers = skew_join(silver, pairs.select("npi").distinct(), "npi", "left_semi")
    provider_fields = _extract_name_and_address(
        repartition_if_small(providers).withColumns(
            {"name": full_name(), "zip": col("zip5")}
        ),
        "npi",
    )
    provider_keys = provider_fields.select(
        "npi", explode(_hash_match_features()).alias("clue"), lit(True).alias("shared")
    ).distinct()

    entry_keys = candidates.select(
        *pair_columns, "abbreviated", posexplode("clues").alias("kind", "clue")
    )
    match_flags = (
        F.expr(f"count_if(shared AND kind = {index}) > 0 AS {name}")
        for index, name in enumerate(MATCH_FEATURES)
    )
    features = store(
        skew_join(entry_keys, provider_keys, ["npi", "clue"], "left", growth=4)
        .groupBy(pair_columns)
        .agg(F.expr("count_if(abbreviated) > 0 AS abbreviated"), *match_flags)
    )
    score = fit_logistic(
        features.filter("NOT held_out"), ["abbreviated", *MATCH_FEATURES], "is_match"
    )
    scored = features.select(
        "pair_id", "entry_id", "npi", "held_out", score.alias("score")
    )
    return scored.withColumn("predicted", F.expr("score >= 0.5"))


def _extract_name_and_address(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    normalised_name = trim(
        regexp_replace(translate(lower("name"), ".'", ""), r"[^\p{L}-]+", " ")
    )
    tokenised = df.withColumn(
        "words", split(regexp_replace(normalised_name, TITLE_PATTERN, ""), " ")
    )
    return tokenised.select(
        *passthrough_columns,
        F.expr("if(size(words) > 1, words[0], NULL) AS first"),
        F.expr("nullif(element_at(words, -1), '') AS last"),
        nullif(zip5("zip"), lit("")).alias("area"),
        nullif(house_number(trim("addr1")), lit("")).alias("house"),
        regexp_substr(clean_text("addr1"), lit(r"\p{L}{3,}")).alias("street"),
        *(
            when(has_position(), F.expr(f"double({name})")).alias(name)
            for name in ("lat", "lon")
        ),
    )


def _hash_match_features() -> Column:
    """Return an array with one hash per match feature. Missing values stay null."""
    hashes = (
        f"if({expr} IS NULL, NULL, xxhash64({index}, {expr}))"
        for index, expr in enumerate(MATCH_FEATURES.values())
    )
    return F.expr(f"array({', '.join(hashes)})")
