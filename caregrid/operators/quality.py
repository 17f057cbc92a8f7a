"""Row-level validation against a table's schema constraints.

A *checked* DataFrame has a ``reasons`` column: null for an accepted row, otherwise a sorted list of the rules
it violates. Publishing a checked DataFrame quarantines the rejected rows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from caregrid.functions.parsing import evaluate_once
from caregrid.operators.joins import union_by_name
from caregrid.schemas import TableSchema

REASONS = "reasons"
QUARANTINE_COLUMNS = (REASONS, "rejected_at", "rejected_row")


class ValidationResult(NamedTuple):
    """Accepted ``rows`` and ``rejects`` as separate plans, so evaluating one does not compute the other.

    ``both`` is an optional plan that produces both in a single pass.
    """

    rows: DataFrame
    rejects: DataFrame
    both: DataFrame | None = None

    def checked(self) -> DataFrame:
        """Return accepted and rejected rows in one DataFrame, ready to publish."""
        return (
            union_by_name(self.rows, self.rejects) if self.both is None else self.both
        )


def violation_predicates(schema: TableSchema) -> dict[str, str]:
    """Return SQL violation predicates by rule name: ``missing:``, ``out_of_range:`` or ``too_long:`` plus the column."""
    rules = {}
    for field in schema.fields:
        if field.required:
            rules[f"missing:{field.name}"] = f"{field.name} IS NULL"
        if field.bound:
            rules[f"out_of_range:{field.name}"] = f"abs({field.name}) > {field.bound}"
        if field.width:
            rules[f"too_long:{field.name}"] = f"length({field.name}) > {field.width}"
    return rules


def rejection_reasons(schema: TableSchema) -> Column:
    """Build the ``reasons`` expression: the sorted names of violated rules, or null for a valid row."""
    rules = violation_predicates(schema)
    reasons_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in sorted(rules.items())
    )
    return expr(
        f"CASE WHEN {' OR '.join(rules.values())} THEN split(concat_ws(',', {reasons_sql}), ',') END"
    )


def check(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Add a ``reasons`` column listing each row's schema violations."""
    return df.withColumn(REASONS, evaluate_once(rejection_reasons(schema)))


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select and cast the schema's columns in declared order, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f.name if f.name in existing_columns else 'NULL'} AS {f.type}) AS {f.name}"
            for f in schema.fields
        )
    )


def filter_accepted(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the quarantine columns."""
    return checked_df.filter(f"{REASONS} IS NULL").drop(*QUARANTINE_COLUMNS)


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reasons``."""
    return checked_df.filter(f"{REASONS} IS NOT NULL")


def with_rejection_reason(df: DataFrame, reason: Column) -> DataFrame:
    """Add ``reasons`` from a single ``reason`` expression, which is null for accepted rows."""
    return df.withColumn(REASONS, when(isnotnull(reason), array(reason)))


def pack_rejects(
    checked_df: DataFrame, step: str, *passthrough_columns: str
) -> DataFrame:
    """Serialise rejected rows to JSON, tagged with the rejecting step, for quarantine alongside another table."""
    row_json = to_json(
        struct(*(name for name in checked_df.columns if name != REASONS))
    )
    return rejected(checked_df).select(
        *passthrough_columns,
        REASONS,
        lit(step).alias("rejected_at"),
        row_json.alias("rejected_row"),
    )


def with_rejects_packed(
    checked_df: DataFrame, step: str, *passthrough_columns: str
) -> DataFrame:
    """Return accepted rows unchanged and rejected rows serialised as in :func:`pack_rejects`, in a single pass."""
    columns = [name for name in checked_df.columns if name != REASONS]
    is_valid = isnull(REASONS)
    return checked_df.select(
        *(
            (
                name
                if name in passthrough_columns
                else when(is_valid, col(name)).alias(name)
            )
            for name in columns
        ),
        REASONS,
        when(~is_valid, step).alias("rejected_at"),
        when(~is_valid, to_json(struct(*columns))).alias("rejected_row"),
    )
