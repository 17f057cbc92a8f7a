"""Train a classifier to distinguish practice locations from mailing-only addresses when the purpose is missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, xxhash64

from caregrid.functions.address import clean_text, zip5
from caregrid.operators.classifier import fit_logistic
from caregrid.operators.joins import skew_join
from caregrid.sources.scratch import store

ADDRESS_COLUMNS = ["number", "address_1", "address_2", "city", "state", "postal_code"]

# Address-line keywords that indicate the address type. The model learns a weight for each group.
PURPOSE_KEYWORDS = {
    "mailbox": ("BOX", "PMB", "POB"),
    "home": ("APT", "APARTMENT", "UNIT"),
    "suite": ("SUITE", "STE"),
    "ward": ("ROOM", "RM", "DEPT", "DEPARTMENT", "BLDG", "BUILDING"),
    "floor": ("FLOOR", "FL"),
}


def score_addresses(address: DataFrame, held_out: Column) -> DataFrame:
    """Return each provider's distinct addresses with a ``score`` for the likelihood of being a practice location.

    A logistic regression is trained to predict ``is_practice`` on labelled addresses that are not ``held_out``.
    Features cover address text, duplicates, and address counts per location and provider; none uses the purpose.
    """
    label = "max(CASE address_purpose WHEN 'LOCATION' THEN true WHEN 'MAILING' THEN false END) AS is_practice"
    addresses = address.groupBy(ADDRESS_COLUMNS).agg(
        F.expr(label), F.expr("count(*) > 1 AS repeated")
    )
    lines = concat(
        lit(" "), clean_text(concat_ws(" ", "address_1", "address_2")), lit(" ")
    )
    text_features = {
        name: " OR ".join(f"contains(lines, ' {word} ')" for word in words)
        for name, words in PURPOSE_KEYWORDS.items()
    }
    text_features["numbered"] = "substr(lines, 2, 1) BETWEEN '0' AND '9'"
    text_features["second_line"] = "coalesce(trim(address_2), '') != ''"
    location_hash = xxhash64(clean_text("address_1"), zip5("postal_code"))
    addresses = addresses.withColumns(
        {"lines": lines, "place": location_hash, "held_out": held_out}
    )
    addresses = store(
        addresses.withColumns(
            {name: F.expr(expr) for name, expr in text_features.items()}
        ).drop("lines")
    )

    features = addresses
    for key in ("place", "number"):
        shared_key_counts = addresses.groupBy(key).count().filter("count > 1")
        size_buckets = store(
            shared_key_counts.selectExpr(
                key, f"least(floor(log2(count)), 3) AS {key}_size"
            )
        )
        features = skew_join(
            features, size_buckets, key, "left", sample_from=addresses
        ).fillna({f"{key}_size": 0})
    feature_cols = [*text_features, "repeated", "place_size", "number_size"]
    score = fit_logistic(features.filter("NOT held_out"), feature_cols, "is_practice")
    return features.select(
        *ADDRESS_COLUMNS, "is_practice", "held_out", score.alias("score")
    )
