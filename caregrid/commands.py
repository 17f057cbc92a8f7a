"""Production job entry points that read input tables and persist the results.

Each public function is a CLI subcommand. An input path is a Parquet file or directory, or the root
of a table published by another command, such as ``LAKE/silver``.
"""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caregrid.catalog import QUERIES
from caregrid.defaults import (
    HASH_ENCODING,
    MAX_PAGE_SIZE,
    NEUROLOGY_CODE,
    SEARCH_RADIUS_MILES,
    SERVED_STATES,
)
from caregrid.operators.quality import conform_to_schema
from caregrid.plans.geography.geocodes import backfill_coordinates
from caregrid.plans.registry.extract import Extraction
from caregrid.plans.search.answers import (
    BulkSearch,
    run_single_search,
    search_by_radius,
)
from caregrid.plans.silver import deliveries
from caregrid.plans.silver.database import DatabaseDirectory
from caregrid.plans.silver.lake import Lake, LoadRefused, strict_candidates
from caregrid.plans.silver.publish import (
    Warehouse,
    copy_to_database,
    read_from_database,
)
from caregrid.plans.silver.refresh import RefreshedDirectory
from caregrid.plans.silver.reports import count_constraint_violations
from caregrid.plans.staging import jobs
from caregrid.schemas import INPUT_TABLES, SILVER, STAGED_ADDRESS, STAGED_TAXONOMY
from caregrid.sources.jdbc import Database
from caregrid.sources.json_files import stream_json_records
from caregrid.sources.messages import stream_topic
from caregrid.sources.report import create_report_df
from caregrid.sources.tables import open_table, register_views, stream_table
from caregrid.sources.versioned import Version, VersionedTable
from caregrid.streaming.jobs import STREAM_JOBS


def extract(
    spark: SparkSession, pages: str, output: str, code: str = NEUROLOGY_CODE
) -> DataFrame:
    """Extract records for one primary specialty from landed registry pages, writing JSON per state and run."""
    job = Extraction(spark, output)
    job.run(open_table(spark, pages, "registry_pages"), code)
    return job.counts.read()


def stage(
    spark: SparkSession, files: Sequence[str], output: str, by_line: bool = False
) -> DataFrame:
    """Flatten JSON files of registry records, or an extraction's output, into OUTPUT/taxonomy and OUTPUT/address."""
    return jobs.stage_files(spark, files, output, by_line)


def load_database(
    spark: SparkSession,
    taxonomy: str,
    address: str,
    database: Database,
    quarantine: str,
    taxonomy_table: str = STAGED_TAXONOMY.name,
    address_table: str = STAGED_ADDRESS.name,
) -> DataFrame:
    """Reload the staging tables of a relational database and profile the loaded data."""
    layouts = jobs.staging_layouts(taxonomy_table, address_table)
    quarantine_table = VersionedTable(spark, quarantine)
    jobs.load_database(
        database,
        *_open_staged_tables(spark, taxonomy, address),
        quarantine_table,
        layouts,
    )
    return jobs.verify_database(database, layouts)


def merge_database(
    spark: SparkSession,
    database: Database,
    lake: str,
    load_time: datetime,
    taxonomy_table: str = STAGED_TAXONOMY.name,
    address_table: str = STAGED_ADDRESS.name,
    silver_table: str = SILVER.name,
    hash_encoding: str = HASH_ENCODING,
) -> DataFrame:
    """Clean a database's staging tables and merge them into its silver table, storing bronze and rejects in LAKE."""
    job = DatabaseDirectory(
        database, lake, taxonomy_table, address_table, silver_table, hash_encoding
    )
    return _metrics_report(spark, job.load(load_time))


def merge(
    spark: SparkSession,
    taxonomy: str,
    address: str,
    lake: str,
    load_time: datetime,
    start_from: str | None = None,
    strict: bool = False,
    geocodes: str | None = None,
    hash_encoding: str = HASH_ENCODING,
) -> DataFrame:
    """Clean the staged tables and merge them into LAKE/silver."""
    data_lake = _open_lake(spark, lake, start_from, hash_encoding)
    staged_dfs = _open_staged_tables(spark, taxonomy, address)
    geocodes_df = open_table(spark, geocodes, "geocodes") if geocodes else None
    if strict:
        result = data_lake.merge_strictly(
            strict_candidates(*staged_dfs, load_time, geocodes_df, hash_encoding)
        )
        if not result.committed:
            raise LoadRefused(result)
    else:
        data_lake.load_staged(*staged_dfs, load_time, geocodes_df)
    return _metrics_report(spark, data_lake.silver.latest())


def load_pages(
    spark: SparkSession,
    pages: str,
    lake: str,
    load_time: datetime,
    start_from: str | None = None,
) -> DataFrame:
    """Load landed registry pages through every layer into LAKE/silver, resuming after the last completed layer."""
    return _open_lake(spark, lake, start_from).load_pages(
        open_table(spark, pages, "registry_pages"), load_time
    )


def backfill(
    spark: SparkSession, records: str, lake: str, until: datetime | None = None
) -> DataFrame:
    """Merge pending bulk deliveries into LAKE/silver, oldest first."""
    return deliveries.backfill(
        Lake(spark, lake), open_table(spark, records, "registry_records"), until
    )


def refresh(
    spark: SparkSession,
    records: str,
    geocodes: str,
    lake: str,
    start_from: str | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Apply pending bulk deliveries to LAKE/directory, updating names and coordinates and retiring stale rows."""
    directory = RefreshedDirectory(spark, lake)
    _bootstrap_table(directory.table, start_from)
    input_dfs = open_table(spark, records, "registry_records"), open_table(
        spark, geocodes, "geocodes"
    )
    return directory.refresh(*input_dfs, until)


def locate(spark: SparkSession, lake: str, geocodes: str, areas: str) -> DataFrame:
    """Backfill missing coordinates in LAKE/silver from geocoding results, falling back to postal area centroids."""
    silver_table = Lake(spark, lake).silver
    geocodes_df = open_table(spark, geocodes, "geocodes")
    centroids_df = open_table(spark, areas, "postal_areas")
    metrics = {
        origin: f"count_if(origin = '{origin}')"
        for origin in ("kept", "geocode", "postal_area", "none")
    }
    return _metrics_report(
        spark,
        silver_table.publish(
            backfill_coordinates(silver_table.read(), geocodes_df, centroids_df),
            "coordinates",
            metrics,
        ),
    )


def publish(spark: SparkSession, directory: str, output: str) -> DataFrame:
    """Publish the directory as a warehouse table partitioned by state."""
    warehouse = Warehouse(spark, output)
    warehouse.publish(open_table(spark, directory, "silver_provider"))
    return warehouse.manifest()


def export_database(
    spark: SparkSession,
    directory: str,
    database: Database,
    silver_table: str = SILVER.name,
    unchecked: bool = False,
) -> None:
    """Overwrite the directory table in a relational database, enforcing the silver constraints by default."""
    silver_df = open_table(spark, directory, "silver_provider")
    if not unchecked:
        _enforce_constraints(silver_df, "repeated|missing|too_long|out_of_range")
    copy_to_database(database, silver_df, silver_table, not unchecked)


def import_database(
    spark: SparkSession,
    database: Database,
    output: str,
    states: Sequence[str] = SERVED_STATES,
    silver_table: str = SILVER.name,
) -> DataFrame:
    """Import directory rows for the given states from a relational database into a versioned table."""
    silver_df = read_from_database(database, states, silver_table)
    return _metrics_report(
        spark, VersionedTable(spark, output, SILVER).publish(silver_df)
    )


def search(
    spark: SparkSession,
    requests: str,
    directory: str,
    output: str,
    states: Sequence[str] = SERVED_STATES,
    as_json: bool = False,
) -> DataFrame:
    """Run a batch of search requests, writing rows to OUTPUT/pages or JSON documents to OUTPUT/responses."""
    job = BulkSearch(spark, output, states)
    input_dfs = open_table(spark, requests, "search_requests"), open_table(
        spark, directory, "silver_provider"
    )
    if as_json:
        return job.export(*input_dfs).groupBy("status").count()
    return _metrics_report(
        spark, VersionedTable(spark, f"{output}/pages").publish(job.answer(*input_dfs))
    )


def find(
    spark: SparkSession,
    directory: str,
    text: str = "",
    lat: float | None = None,
    lon: float | None = None,
    radius: float = SEARCH_RADIUS_MILES,
    limit: int = MAX_PAGE_SIZE,
    offset: int = 0,
    states: Sequence[str] = SERVED_STATES,
) -> DataFrame:
    """Show one page of text matches in the served states, by distance if given coordinates, else by city and name."""
    silver_df = open_table(spark, directory, "silver_provider")
    return run_single_search(
        silver_df, text, lat, lon, radius, limit, offset, states
    ).orderBy("rank")


def near(
    spark: SparkSession,
    directory: str,
    lat: float,
    lon: float,
    radius: float = SEARCH_RADIUS_MILES,
    limit: int = MAX_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Show one page of providers within a radius of a point, nearest first."""
    silver_df = open_table(spark, directory, "silver_provider")
    return search_by_radius(silver_df, lat, lon, radius, limit, offset).orderBy("rank")


def stream(
    spark: SparkSession,
    job: str,
    tables: str,
    output: str,
    interval: str | None = None,
    json_files: str | None = None,
    kafka: Sequence[str] | None = None,
    by_line: bool = False,
) -> None:
    """Run a streaming job, resuming from the checkpoint under OUTPUT."""
    stream_job = STREAM_JOBS[job].from_tables(spark, output, tables)
    if kafka:
        source_df = stream_topic(spark, *kafka, stream_job.input_table)
    elif json_files:
        source_df = stream_json_records(
            spark, json_files, INPUT_TABLES[stream_job.input_table], by_line
        )
    else:
        source_df = stream_table(spark, tables, stream_job.input_table)
    stream_job.start(source_df, interval).awaitTermination()


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a folder of tables, and show its result or write it to a new Parquet folder."""
    return _write_or_return(QUERIES[name](spark, tables), output)


def sql(
    spark: SparkSession, statement: str, tables: str, output: str | None = None
) -> DataFrame | None:
    """Run Spark SQL over a folder of tables, and show its result or write it to a new Parquet folder."""
    register_views(spark, tables)
    return _write_or_return(spark.sql(statement), output)


def history(spark: SparkSession, table: str) -> DataFrame:
    """Show the version history and metrics of a published table."""
    versions = [
        (v.number, v.label, json.dumps(v.metrics))
        for v in VersionedTable(spark, table).history()
    ]
    return create_report_df(
        spark, reversed(versions), "version int, label string, counts string"
    )


def rejects(
    spark: SparkSession, table: str, output: str | None = None
) -> DataFrame | None:
    """Show the rows quarantined by the latest write to a published table, or write them as Parquet."""
    return _write_or_return(VersionedTable(spark, table).rejects(), output)


def _open_staged_tables(
    spark: SparkSession, taxonomy: str, address: str
) -> tuple[DataFrame, DataFrame]:
    return open_table(spark, taxonomy, "stg_taxonomy"), open_table(
        spark, address, "stg_address"
    )


def _open_lake(
    spark: SparkSession,
    root: str,
    start_from: str | None,
    hash_encoding: str = HASH_ENCODING,
) -> Lake:
    lake = Lake(spark, root, hash_encoding)
    _bootstrap_table(lake.silver, start_from)
    return lake


def _bootstrap_table(table: VersionedTable, start_from: str | None) -> None:
    if start_from and not table.latest():
        seed_df = open_table(table.spark, start_from, "silver_provider")
        # Merges depend only on unique keys and required columns, so skip the other constraints.
        _enforce_constraints(seed_df, "repeated|missing")
        table.publish(conform_to_schema(seed_df, table.layout), "start")


def _enforce_constraints(directory: DataFrame, rule_pattern: str) -> None:
    if violations := dict(
        count_constraint_violations(directory)
        .filter(f"row_count > 0 AND rule RLIKE '^({rule_pattern}):'")
        .collect()
    ):
        raise LoadRefused(f"the directory breaks its rules: {violations}")


def _metrics_report(spark: SparkSession, version: Version) -> DataFrame:
    return create_report_df(
        spark, version.metrics.items(), "metric string, value bigint"
    )


def _write_or_return(df: DataFrame, output: str | None) -> DataFrame | None:
    if output is None:
        return df
    df.write.parquet(output)
    return None
