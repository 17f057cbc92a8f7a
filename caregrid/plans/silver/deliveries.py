"""Load the registry's monthly deliveries, each as a separate batch identified by ``delivered_at``."""

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from caregrid.functions.parsing import timestamp_literal
from caregrid.operators.joins import union_by_name
from caregrid.operators.merge import fold_loads
from caregrid.operators.quality import (
    QUARANTINE_COLUMNS,
    ValidationResult,
    filter_accepted,
    pack_rejects,
    with_rejection_reason,
    rejected,
    with_rejects_packed,
)
from caregrid.plans.geography.geocodes import join_latest_geocodes
from caregrid.plans.silver.lake import Lake, LoadRefused, load_label
from caregrid.plans.silver.layers import (
    as_bronze,
    cleaned_rows,
    named_practices,
    one_per_key,
)
from caregrid.plans.staging.flatten import (
    address_rows,
    staged_addresses,
    staged_taxonomies,
)
from caregrid.schemas import SILVER
from caregrid.sources.report import create_report_df
from caregrid.sources.scratch import observe_metrics, store
from caregrid.sources.versioned import VersionedTable

_LABEL_PREFIX = "delivery-"
_LOAD_LOG_SCHEMA = """delivered_at timestamp_ntz, source_rows bigint, inserted bigint, updated bigint,
               unchanged bigint, silver_rows bigint"""


def delivery_bronze(records: DataFrame, geocodes: DataFrame | None = None) -> DataFrame:
    """Build validated bronze rows for all deliveries in one pass, with packed rejects from raw through bronze.

    ``ingested_at`` identifies the delivery; rows from different deliveries are never joined.
    """
    load_column = "ingested_at"
    validated = with_rejection_reason(
        records, expr("if(delivered_at IS NULL, 'missing:delivered_at', NULL)")
    )
    validated = validated.withColumnRenamed("delivered_at", load_column)
    taxonomy = staged_taxonomies(
        filter_accepted(validated), ["record_id"], [load_column]
    )
    address = staged_addresses(filter_accepted(validated), ["record_id"], [load_column])
    # Staging deduplicates addresses, so the practice rows are already distinct.
    practices = named_practices(
        taxonomy.rows, address.rows, load_column, sample_from=validated
    )
    if geocodes is not None:
        locations = address_rows(records).filter("address_purpose = 'LOCATION'")
        practices = join_latest_geocodes(practices, geocodes, sample_from=locations)
    bronze = with_rejects_packed(
        as_bronze(practices, col(load_column)), "bronze", load_column
    )
    # Count missing timestamps while computing address rejects, so raw rejects are read only if there are any.
    observed, observation = observe_metrics(
        validated, {"undated": f"count_if({load_column} IS NULL)"}
    )
    rejects = {
        "taxonomy": taxonomy.rejects,
        "address": staged_addresses(
            filter_accepted(observed), ["record_id"], [load_column]
        ).rejects,
    }
    materialised = store(
        union_by_name(
            bronze,
            *(pack_rejects(df, layer, load_column) for layer, df in rejects.items()),
        )
    )
    return (
        union_by_name(materialised, store(pack_rejects(validated, "raw", load_column)))
        if observation.get["undated"]
        else materialised
    )


def prepare_delivery_sources(records: DataFrame) -> ValidationResult:
    """Return each delivery's cleaned, deduplicated rows for the silver merge, with the rejects from all layers."""
    bronze = delivery_bronze(records)
    load_column = "ingested_at"
    cleaned = cleaned_rows(filter_accepted(bronze))
    return ValidationResult(
        one_per_key(cleaned, load_column),
        union_by_name(
            _get_quarantine_rows(bronze), pack_rejects(cleaned, "silver", load_column)
        ),
    )


def merge_deliveries(lake: Lake, records: DataFrame, label: str) -> None:
    """Merge complete deliveries in a single write, with the same result as merging them sequentially."""
    sources = prepare_delivery_sources(records)
    lake.merge_source(fold_loads(sources.rows, SILVER.key), [sources.rejects], label)


def backfill(
    lake: Lake, records: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Publish a silver version for each pending delivery up to ``until``, oldest first, and return the load log."""
    pending = iter_pending_deliveries(
        lake.silver, records, lambda df: prepare_delivery_sources(df).checked(), until
    )
    for label, delivery in pending:
        lake.merge_source(
            filter_accepted(delivery), [_get_quarantine_rows(delivery)], label
        )
    return read_load_log(lake.silver)


def iter_pending_deliveries(
    table: VersionedTable,
    records: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    until: datetime | None,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the label and validated rows of each pending delivery, oldest first. All are prepared in one batch."""
    if pending := _get_pending_delivery_times(table, records, until):
        records = records.filter(
            col("delivered_at").between(
                *map(timestamp_literal, (pending[0], pending[-1]))
            )
        )
        # Partition by delivery so that partition pruning limits each merge to its own rows.
        prepared = store(
            prepare(records).withColumn("folder", xxhash64("ingested_at")),
            None,
            "folder",
        )
        for delivered_at in pending:
            delivered_at_lit = timestamp_literal(delivered_at)
            delivery = prepared.filter(
                (col("folder") == xxhash64(delivered_at_lit))
                & (col("ingested_at") == delivered_at_lit)
            )
            yield _LABEL_PREFIX + load_label(delivered_at), delivery.drop("folder")


def read_load_log(table: VersionedTable) -> DataFrame:
    """Return the merge metrics for each delivery loaded into the table."""
    return create_report_df(table.spark, _get_completed_loads(table), _LOAD_LOG_SCHEMA)


def _get_quarantine_rows(validated: DataFrame) -> DataFrame:
    return rejected(validated).select("ingested_at", *QUARANTINE_COLUMNS)


def _get_pending_delivery_times(
    table: VersionedTable, records: DataFrame, until: datetime | None
) -> list[datetime]:
    """Return the sorted timestamps of pending deliveries. Raise ``LoadRefused`` if any is null or out of order."""
    loaded = {row[0] for row in _get_completed_loads(table)}
    # Safe to collect: there is only one value per completed or pending commit.
    pending = {
        delivered_at
        for (delivered_at,) in records.select("delivered_at").distinct().collect()
    } - loaded
    if None in pending:
        raise LoadRefused("some records do not say when they were delivered")
    if pending and loaded and min(pending) < max(loaded):
        raise LoadRefused(
            f"the delivery of {min(pending)} is older than one already loaded; rebuild in a new lake"
        )
    return sorted(
        delivered_at
        for delivered_at in pending
        if until is None or delivered_at <= until
    )


def _get_completed_loads(table: VersionedTable) -> list[tuple]:
    """Build the load log from commit history, which keeps it consistent with the table even after a crash."""
    load_log = []
    for version in table.history():
        if version.label.startswith(_LABEL_PREFIX):
            delivered_at = datetime.fromisoformat(
                version.label.removeprefix(_LABEL_PREFIX)
            )
            action_counts = [
                version.metrics[action] for action in ("insert", "update", "same")
            ]
            load_log.append(
                (
                    delivered_at,
                    sum(action_counts),
                    *action_counts,
                    version.metrics["rows"],
                )
            )
    return load_log
