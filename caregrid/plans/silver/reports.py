"""Data quality reports for the silver merge: rejects, duplicate keys, missed updates, stale rows and field diffs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if, expr

from caregrid.functions.text import or_empty, upper_trimmed
from caregrid.operators.joins import skew_join
from caregrid.operators.quality import filter_accepted, check, violation_predicates
from caregrid.plans.silver.layers import named_practices
from caregrid.schemas import BRONZE, SILVER, TableSchema

KEY_COLUMNS = list(SILVER.key)

# Schema for practice locations valid in both layers: applies silver's narrower NPI and required address fields.
VALID_LOCATION_SCHEMA = TableSchema(
    "practice_location",
    tuple(
        replace(
            field,
            width=SILVER.widths.get(field.name, field.width),
            required=field.name in ("npi", "address_1", "city", "state", "postal_code"),
        )
        for field in BRONZE.fields
        if field.type == "string"
    ),
)


def validate_locations(taxonomy: DataFrame, address: DataFrame) -> DataFrame:
    """Annotate each practice location with all bronze and silver rule violations, leaving its values unchanged."""
    return check(named_practices(taxonomy, address).distinct(), VALID_LOCATION_SCHEMA)


def find_duplicate_keys(cleaned: DataFrame, silver: DataFrame) -> DataFrame:
    """Return duplicate keys among accepted rows, with row, hash and name counts and whether the key is in silver."""
    by_key = filter_accepted(cleaned).groupBy(KEY_COLUMNS)
    key_counts = by_key.agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT source_hash) AS hash_count"),
        expr("count(DISTINCT struct(first_name, last_name)) AS name_count"),
    )
    target_keys = silver.selectExpr(*KEY_COLUMNS, "true AS in_target")
    return (
        key_counts.filter("row_count > 1")
        .join(target_keys, KEY_COLUMNS, "left")
        .fillna({"in_target": False})
    )


def find_missed_name_changes(source: DataFrame, silver: DataFrame) -> DataFrame:
    """Return name changes that the merge misses because its hash covers only the address.

    A change is ``cosmetic`` if the names differ only in case or padding.
    """
    old, new = (
        df.selectExpr(
            *KEY_COLUMNS,
            "source_hash",
            f"first_name AS {prefix}_first_name",
            f"last_name AS {prefix}_last_name",
        )
        for prefix, df in (("old", silver), ("new", source))
    )
    normalised_old, normalised_new = (
        array(
            *(
                upper_trimmed(or_empty(f"{prefix}_{name}"))
                for name in ("first_name", "last_name")
            )
        )
        for prefix in ("old", "new")
    )
    return (
        old.join(new, [*KEY_COLUMNS, "source_hash"])
        .filter(
            "NOT (old_first_name <=> new_first_name AND old_last_name <=> new_last_name)"
        )
        .withColumn("cosmetic", normalised_old == normalised_new)
        .drop("source_hash")
    )


def find_stale_rows(
    cleaned: DataFrame, silver: DataFrame, as_of_date: date
) -> DataFrame:
    """Return silver rows absent from a load, with their age and whether the provider or only the address is missing."""
    current_keys = filter_accepted(cleaned).select(KEY_COLUMNS).distinct()
    stale = silver.selectExpr(
        *KEY_COLUMNS, "coalesce(updated_at, ingested_at) AS last_change"
    ).join(current_keys, KEY_COLUMNS, "left_anti")
    return skew_join(
        stale, current_keys.groupBy("npi").count(), "npi", "left", sample_from=silver
    ).selectExpr(
        *KEY_COLUMNS,
        "if(count IS NULL, 'provider_gone', 'address_gone') AS cause",
        "coalesce(count, 0) AS current_addresses",
        "last_change",
        f"datediff(DATE '{as_of_date.isoformat()}', to_date(last_change)) AS age_days",
    )


def diff_fields(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per key in ``after`` and field that differs from ``before``, with both values as strings."""
    compared_columns = [
        name
        for name in SILVER.columns
        if name not in (*KEY_COLUMNS, "ingested_at", "updated_at")
    ]
    old = before.selectExpr(
        *KEY_COLUMNS,
        "'update' AS change",
        *(f"{name} AS old_{name}" for name in compared_columns),
    )
    stack_args = ", ".join(
        f"'{name}', string(old_{name}), string({name})" for name in compared_columns
    )
    return (
        after.join(old, KEY_COLUMNS, "left")
        .selectExpr(
            *KEY_COLUMNS,
            "change",
            f"stack({len(compared_columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            *KEY_COLUMNS,
            "column_name",
            "coalesce(change, 'insert') AS change",
            "old_value",
            "new_value",
        )
    )


def count_constraint_violations(silver: DataFrame) -> DataFrame:
    """Count the rows that violate each constraint, to audit an existing directory before importing it.

    In addition to the declared constraints, ``address_key`` must match the row's address and keys must be unique.
    """
    rules = violation_predicates(SILVER)
    rules["inconsistent:address_key"] = (
        "address_key != concat_ws('|', addr1, city, state, zip5)"
    )
    violation_counts = silver.agg(
        *(count_if(expr(condition)).alias(rule) for rule, condition in rules.items())
    )
    duplicate_counts = (
        silver.groupBy(KEY_COLUMNS)
        .count()
        .selectExpr("'repeated:key'", "coalesce(sum(count - 1), 0)")
    )
    return violation_counts.unpivot([], None, "rule", "row_count").union(
        duplicate_counts
    )
