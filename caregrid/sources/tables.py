"""Read input tables from a folder, where each is a Parquet file or directory named ``<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caregrid.schemas import INPUT_TABLES
from caregrid.sources.folder import Folder
from caregrid.sources.versioned import VersionedTable


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table within ``folder``."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, folder, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # The file source requires a directory or a glob; the braces turn even a single file's path into a glob.
    return spark.readStream.schema(INPUT_TABLES[table_name]).parquet(
        table_path(folder, f"{{{table_name}}}")
    )


def register_views(spark: SparkSession, folder: str) -> None:
    """Register each input table in the folder as a temporary view for ad-hoc SQL."""
    for entry in Folder(spark, folder).names("*.parquet"):
        if (table_name := entry.removesuffix(".parquet")) in INPUT_TABLES:
            read_table(spark, folder, table_name).createOrReplaceTempView(table_name)


def open_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read an input table from the latest version of a versioned table, falling back to plain Parquet.

    Soft-deleted rows (``retired_at`` is set) in a refreshed provider directory are excluded.
    """
    table = VersionedTable(spark, location)
    if version := table.latest():
        df = table.read(version)
        active_df = (
            df.filter("retired_at IS NULL") if "retired_at" in df.columns else df
        )
        return active_df.select(StructType.fromDDL(INPUT_TABLES[table_name]).names)
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(location)
