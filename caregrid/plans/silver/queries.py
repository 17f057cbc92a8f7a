"""Entry points for the bronze and silver jobs. The input folder is read-only; writes go to scratch space."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caregrid.defaults import LOAD_TIME
from caregrid.functions.parsing import timestamp_literal
from caregrid.operators.quality import filter_accepted
from caregrid.plans.silver import deliveries, organisations, reports
from caregrid.plans.silver.refresh import RefreshedDirectory
from caregrid.plans.staging.queries import STAGED
from caregrid.sources.report import create_report_df
from caregrid.sources.scratch import scratch_path
from caregrid.sources.tables import read_table, read_tables, table_path
from caregrid.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def silver_refresh_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the directory with each delivery: update names, fill in coordinates and soft-delete stale rows."""
    directory = RefreshedDirectory(spark, scratch_path(spark, "lake"))
    directory.table.start_from(table_path(folder, "silver_provider"))
    directory.refresh(*read_tables(spark, folder, "registry_records", "geocodes"))
    return directory.read()


def provider_organisations(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each directory row's hospital or practice in the registry's organisations."""
    return organisations.add_organisations(
        *read_tables(spark, folder, "silver_provider", "registry_records")
    )


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and rejected practice locations separately, and return the rejects with their reasons."""
    table = VersionedTable(
        spark, scratch_path(spark, "locations"), reports.VALID_LOCATION_SCHEMA
    )
    table.publish(reports.validate_locations(*read_tables(spark, folder, *STAGED)))
    return table.rejects()


def silver_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the existing directory that violate each constraint."""
    return reports.count_constraint_violations(
        read_table(spark, folder, "silver_provider")
    )
