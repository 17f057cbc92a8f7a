"""Flatten nested provider records into the two staging tables and report any data loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    isnotnull,
    monotonically_increasing_id,
    trim,
    when,
)

from caregrid.functions.text import upper_trimmed
from caregrid.operators.quality import (
    REASONS,
    ValidationResult,
    filter_accepted,
    check,
    rejected,
)
from caregrid.operators.ranking import first_per_key
from caregrid.plans.registry.records import PRACTICE_ADDRESSES
from caregrid.schemas import STAGED_ADDRESS, STAGED_TAXONOMY, TableSchema


def taxonomy_rows(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``taxonomies`` into one row per element with its ``list_position``, leaving values unchanged."""
    provider_cols = ["number", "first_name", "last_name"]
    # Extract the name fields first: in Spark 4.1, nested column pruning through a generator can fail during planning.
    df = records.select(
        *extra_cols, "number", "basic.first_name", "basic.last_name", "taxonomies"
    )
    return df.selectExpr(
        *extra_cols,
        *provider_cols,
        "posexplode(taxonomies) AS (list_position, taxonomy)",
    ).selectExpr(
        *extra_cols,
        *provider_cols,
        "list_position",
        "taxonomy.code AS taxonomy_code",
        "taxonomy.`desc` AS specialty",
        "taxonomy.`primary` AS is_primary",
    )


def address_rows(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``addresses`` with ``list_position``, trimming all fields and upper-casing city, state and purpose."""
    exploded = records.selectExpr(
        *extra_cols, "number", "posexplode(addresses) AS (list_position, address)"
    )
    normalisers = {
        "address_1": trim,
        "address_2": trim,
        "city": upper_trimmed,
        "state": upper_trimmed,
        "postal_code": trim,
        "address_purpose": upper_trimmed,
    }
    fields = (
        normalise(f"address.{name}").alias(name)
        for name, normalise in normalisers.items()
    )
    return exploded.select(*extra_cols, "list_position", "number", *fields)


def staged_taxonomies(
    records: DataFrame, arrival: Sequence[str] = (), per: Sequence[str] = ()
) -> ValidationResult:
    """Build the taxonomy staging table; see :func:`staged_addresses` for ``arrival`` and ``per``."""
    return _stage_rows(
        taxonomy_rows(records, *arrival, *per), STAGED_TAXONOMY, arrival, per
    )


def staged_addresses(
    records: DataFrame, arrival: Sequence[str] = (), per: Sequence[str] = ()
) -> ValidationResult:
    """Build the address staging table, deduplicated on number, street line, postal code and purpose.

    The first row per key is kept, ordered by the ``arrival`` columns or, if there are none, by the non-key columns.
    Records that differ in the ``per`` columns belong to separate loads and are deduplicated independently.
    """
    return _stage_rows(
        address_rows(records, *arrival, *per), STAGED_ADDRESS, arrival, per
    )


def _stage_rows(
    df: DataFrame, schema: TableSchema, arrival: Sequence[str], per: Sequence[str]
) -> ValidationResult:
    checked = check(df, schema)
    value_order = [
        asc_nulls_last(name) for name in schema.columns if name not in schema.key
    ]
    order_by = [*arrival, "list_position"] if arrival else value_order
    key = [*schema.key, *per]
    columns = [*schema.columns, *per]
    deduplicated = first_per_key(filter_accepted(checked), key, order_by)
    # A unique ID exempts each rejected row from deduplication. Retried tasks read in the same order, so IDs are stable.
    reject_id = when(isnotnull(REASONS), monotonically_increasing_id())
    combined = first_per_key(
        checked.withColumn("alone", reject_id), [*key, "alone"], order_by
    ).select(*columns, REASONS)
    return ValidationResult(
        deduplicated.select(columns),
        rejected(checked).select(*columns, REASONS),
        combined,
    )


def find_dropped_records(records: DataFrame) -> DataFrame:
    """Find records that would not reach bronze if loaded on their own, with the first applicable ``reason``."""
    reason = f"""CASE
        WHEN number IS NULL THEN 'no_number'
        WHEN coalesce(array_size(taxonomies), 0) = 0 THEN 'no_taxonomies'
        WHEN coalesce(array_size(addresses), 0) = 0 THEN 'no_addresses'
        WHEN array_contains(taxonomies.`primary`, true) IS NOT TRUE THEN 'no_primary'
        WHEN array_size({PRACTICE_ADDRESSES}) = 0 THEN 'no_location' END"""
    return records.selectExpr(
        "record_id", "source_file", "number", f"{reason} AS reason"
    ).filter("reason IS NOT NULL")


def find_address_conflicts(records: DataFrame) -> DataFrame:
    """Find staging keys with conflicting non-key values, where deduplication would lose data."""
    non_key_cols = [
        name for name in STAGED_ADDRESS.columns if name not in STAGED_ADDRESS.key
    ]
    variants = (
        address_rows(records.filter("number IS NOT NULL"))
        .groupBy(STAGED_ADDRESS.columns)
        .count()
    )
    # Wrap each value in a struct so that min and max do not ignore nulls.
    groups = variants.groupBy(*STAGED_ADDRESS.key).agg(
        expr("sum(count) AS row_count"),
        expr("count(*) AS variants"),
        *(
            expr(f"min(struct({name})) != max(struct({name})) AS differs_in_{name}")
            for name in non_key_cols
        ),
    )
    return groups.filter("variants > 1")
