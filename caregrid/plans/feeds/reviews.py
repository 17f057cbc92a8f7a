"""Enrich the directory with public reviews ingested from a places service.

Reviews have no NPI. Each identifies a place (a person or a practice) by name, as spelled by the service.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    desc,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

from caregrid.operators.joins import skew_join
from caregrid.operators.ranking import first_per_key
from caregrid.sources.scratch import store

# Accented characters and their ASCII equivalents, for accent-insensitive matching.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"

# Name prefixes and suffixes (titles and degrees) found in listings, with full stops removed.
TITLES = ("dr", "prof", "md", "do", "phd", "np", "pa", "jr", "sr")


def add_review_stats(silver: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the provider-level and site-level review count and mean rating for each directory row.

    Reviews are deduplicated to their latest version, then filtered to a ``rating`` from 1 to 5. Each is matched to a
    site on postal area, house number and first street word, and to the provider at that site whose name best matches
    ``place_name``, ignoring titles, name order and any practice name prefix. Either the first or the last name may
    differ by one edit, or the first name may be an initial or missing. If providers tie, none gets the review.
    """
    latest_reviews = first_per_key(
        reviews, ["review_id"], [desc("reviewed_at"), "rating"]
    ).filter("rating BETWEEN 1 AND 5")
    agg_exprs = (
        "sum(reviews) AS reviews",
        "sum(stars) AS stars",
        "max(last_reviewed_at) AS last_reviewed_at",
    )
    review_metrics = latest_reviews.selectExpr(
        "*", "1 AS reviews", "rating AS stars", "reviewed_at AS last_reviewed_at"
    )
    listings = review_metrics.groupBy(
        _build_site_key("address", "postal_code"),
        _parse_listing_name("place_name").alias("listed"),
    )
    listings = store(listings.agg(*map(expr, agg_exprs)).filter("site IS NOT NULL"))

    provider_name = _split_name(
        _normalise_text(concat_ws(" ", "first_name", "last_name"))
    ).alias("name")
    providers = store(
        silver.select(
            "npi", "address_key", _build_site_key("addr1", "zip5"), provider_name
        )
    )
    provider_stats = (
        _match_listings_to_providers(listings, providers)
        .groupBy("site", "npi")
        .agg(*map(expr, agg_exprs))
    )
    site_stats = listings.groupBy("site").agg(
        expr("sum(reviews) AS site_reviews"), expr("sum(stars) AS site_stars")
    )
    with_provider_stats = skew_join(
        providers, store(provider_stats), ["site", "npi"], "left"
    )
    return skew_join(
        with_provider_stats, site_stats, "site", "left", sample_from=providers
    ).selectExpr(
        "npi",
        "address_key",
        "coalesce(reviews, 0) AS reviews",
        "stars / reviews AS rating",
        "last_reviewed_at",
        "coalesce(site_reviews, 0) AS site_reviews",
        "site_stars / site_reviews AS site_rating",
    )


def _match_listings_to_providers(
    listings: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return listings with a unique best match and its ``npi``. Blocks on site and name token, not on site alone."""
    npi_ranges = providers.groupBy("site", "name").agg(
        expr("min(npi) AS lowest"), expr("max(npi) AS highest")
    )
    provider_tokens = npi_ranges.withColumn(
        "word", expr("explode(array(name.first, name.last))")
    ).filter("word != ''")
    listing_tokens = listings.withColumn(
        "word", expr("explode(array(listed.first, listed.last))")
    ).filter("word != ''")
    match_penalty = """CASE WHEN listed = name THEN 0
        WHEN listed.first = name.first AND levenshtein(listed.last, name.last, 1) = 1 THEN 1
        WHEN listed.last != name.last THEN NULL
        WHEN length(listed.first) > 1 AND levenshtein(listed.first, name.first, 1) = 1 THEN 1
        WHEN listed.first = left(name.first, 1) THEN 2 WHEN listed.first = '' THEN 3 END"""
    candidates = skew_join(listing_tokens, provider_tokens, ["site", "word"], growth=2)
    matches = candidates.withColumn("misfit", expr(match_penalty)).filter(
        "misfit IS NOT NULL"
    )
    # Each listing has at most one row for each of the four penalty levels.
    matches_by_penalty = matches.groupBy(*listings.columns, "misfit").agg(
        expr("min(lowest) AS npi"), expr("max(highest) AS last")
    )
    min_penalty = F.min("misfit").over(Window.partitionBy("site", "listed"))
    return matches_by_penalty.withColumn("best", min_penalty).filter(
        "misfit = best AND npi = last"
    )


def _normalise_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents and full stops, and collapse whitespace."""
    return trim(
        regexp_replace(
            translate(lower(text), f"{ACCENTED}.", UNACCENTED), r"(?U)\s+", " "
        )
    )


def _build_site_key(street: str, postal_code: str) -> Column:
    digits = regexp_extract(postal_code, "[0-9]+", 0)
    zip5 = substring(
        when(length(digits).isin(4, 8), concat(lit("0"), digits)).otherwise(digits),
        1,
        5,
    )
    # Fall back to the whole address line when there is no house number, e.g. for a PO box.
    street_key = regexp_substr(
        _normalise_text(translate(street, ",#", "  ")),
        lit(r"^\d\S* (?:[nsew] )?\S+|.+"),
    )
    return concat(nullif(zip5, lit("")), lit("|"), street_key).alias("site")


def _parse_listing_name(place_name: str) -> Column:
    title_pattern = "|".join(TITLES)
    cleaned_name = regexp_replace(
        _normalise_text(place_name),
        rf"^(?:.* - )?(?:(?:{title_pattern}) )*|(?:, ?(?:{title_pattern})| md)+$",
        "",
    )
    return _split_name(regexp_replace(cleaned_name, "^([^,]+), ?(.+)", "$2 $1"))


def _split_name(name: Column) -> Column:
    return struct(
        regexp_extract(name, r"^(\S+) ", 1).alias("first"),
        substring_index(name, " ", -1).alias("last"),
    )
