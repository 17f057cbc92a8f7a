"""Incremental directory refresh that tracks the registry more closely than the standard merge.

The standard merge detects only address changes, clears coordinates on update, and never deletes rows.
A refresh also applies name changes, preserves existing coordinates, fills in missing ones and retires
(soft-deletes) rows that no longer appear in deliveries.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caregrid.defaults import MISSED_LOADS_TO_RETIRE
from caregrid.operators.joins import sparse_join, union_by_name
from caregrid.operators.quality import filter_accepted, rejected
from caregrid.operators.ranking import first_per_key
from caregrid.plans.silver.deliveries import (
    delivery_bronze,
    read_load_log,
    iter_pending_deliveries,
)
from caregrid.plans.silver.lake import Lake
from caregrid.plans.silver.layers import cleaned_rows, one_per_key
from caregrid.schemas import REFRESHED_DIRECTORY
from caregrid.sources.versioned import VersionedTable

_SOURCE_COLUMNS = (
    "first_name",
    "last_name",
    "addr1",
    "addr2",
    "city",
    "state",
    "zip5",
    "source_hash",
)


class RefreshedDirectory:
    """Manage the ``directory`` table in the lake at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.lake = Lake(spark, root)
        self.table = VersionedTable(spark, f"{root}/directory", REFRESHED_DIRECTORY)

    def refresh(
        self, records: DataFrame, geocodes: DataFrame, until: datetime | None = None
    ) -> DataFrame:
        """Load each pending delivery through bronze into the directory, oldest first, and return the load log."""
        pending = list(
            iter_pending_deliveries(
                self.table, records, partial(delivery_bronze, geocodes=geocodes), until
            )
        )
        # Target rows either exist already or come from an earlier delivery, so one skew sample covers every merge.
        target_npis = union_by_name(
            self.table.read(), *(filter_accepted(bronze) for _, bronze in pending[:-1])
        ).select("npi")
        for label, bronze in pending:
            self.lake.bronze.publish(bronze, label)
            cleaned = cleaned_rows(self.lake.bronze.read())
            merge_plan = plan_refresh(
                self.table.read_with_parts(), cleaned, sample_from=target_npis
            )
            self.lake.apply(self.table, merge_plan, [rejected(cleaned)], label)
        return read_load_log(self.table)

    def read(self) -> DataFrame:
        """Return all rows, including retired ones."""
        return self.table.read().fillna({"missed_loads": 0})


def plan_refresh(
    directory: DataFrame, cleaned: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return the post-merge rows for the providers in one load, each with its ``action`` and previous ``part``.

    Providers absent from the load do not accrue missed loads, and their rows are excluded from the shuffles.
    A missed load does not change ``updated_at``. For ``sample_from``, see
    :func:`~caregrid.operators.joins.skew_join`.
    """
    delivered_npis = (
        filter_accepted(cleaned)
        .filter("npi IS NOT NULL")
        .selectExpr("npi", "ingested_at AS load_time")
    )
    # The join and its key filter reuse this shuffle, so they share a single scan of the load.
    providers = first_per_key(delivered_npis, ["npi"], ["load_time"])
    matched_rows = sparse_join(directory, providers, "npi", sample_from=sample_from)
    old = matched_rows.selectExpr(*REFRESHED_DIRECTORY.key, "struct(*) AS old")
    new = one_per_key(cleaned).selectExpr(*REFRESHED_DIRECTORY.key, "struct(*) AS new")
    source_changed = " OR ".join(
        f"NOT old.{name} <=> new.{name}" for name in _SOURCE_COLUMNS
    )
    newly_geocoded = "old.lat + old.lon IS NULL AND new.lat + new.lon IS NOT NULL"
    joined = old.join(new, list(REFRESHED_DIRECTORY.key), "full").selectExpr(
        "*",
        f"{newly_geocoded} AS located",
        f"old IS NOT NULL AND new IS NOT NULL AND ({source_changed} OR {newly_geocoded}) AS changed",
        "if(new IS NULL, zeroifnull(old.missed_loads) + 1, 0) AS missed_loads",
    )
    return joined.selectExpr(
        *REFRESHED_DIRECTORY.key,
        *(
            f"if(new IS NULL, old.{name}, new.{name}) AS {name}"
            for name in _SOURCE_COLUMNS
        ),
        *(f"if(located, new.{name}, old.{name}) AS {name}" for name in ("lat", "lon")),
        "coalesce(old.ingested_at, new.ingested_at) AS ingested_at",
        "if(changed, old.load_time, old.updated_at) AS updated_at",
        "missed_loads",
        f"decode(missed_loads, 0, NULL, {MISSED_LOADS_TO_RETIRE}, old.load_time, old.retired_at) AS retired_at",
        """CASE WHEN old IS NULL THEN 'insert'
                WHEN changed OR missed_loads != zeroifnull(old.missed_loads) THEN 'update' ELSE 'same' END AS action""",
        "old.part",
    )
