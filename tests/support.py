"""Helpers for comparing results and for building small inputs."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caregrid.schemas import INPUT_TABLES
from caregrid.session import build_session


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session in a time zone far from UTC and with DST, since results must not depend on it."""
    spark = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.driver.memory": "6g",
            # The tests run many tiny jobs, for which the JVM's optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def as_if_large(spark: SparkSession, partitions: int = 3) -> Iterator[SparkSession]:
    """Yield a session that forces the large-data code paths: broadcast joins are disabled and hot keys are salted."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("caregrid.operators.joins.LARGEST_SAMPLE", 1.0)
        patch.setattr("caregrid.operators.joins.HOT_KEY_ROWS", 3)
        patch.setattr("caregrid.operators.partitioning.SPREAD_BYTES_PER_CORE", 0)
        patch.setattr("caregrid.operators.joins.SMALLEST_PIECE", 3)
        patch.setattr("caregrid.plans.search.matching.BAND_ROWS", 0)
        yield session


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def create_arrow_table(ddl: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return create_dataframe(spark, INPUT_TABLES[table_name], rows)


def write_tables(data_dir: Path, rows: Mapping[str, Iterable[Sequence | dict]]) -> str:
    """Write each input table as a directory with one Parquet file. Tables missing from ``rows`` are written empty."""
    for table_name in INPUT_TABLES:
        append_parquet_file(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | dict]
) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(INPUT_TABLES[table_name], rows),
        table_dir / f"{len(os.listdir(table_dir))}.parquet",
    )


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    def values_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual = sorted(collect_tuples(result), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_equal, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, sql: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB reference query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)

    def get_schema(arrow_table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in arrow_table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_rows_equal(actual, collect_tuples(expected))


def great_circle_miles(a: Sequence[float], b: Sequence[float]) -> float:
    """Return great-circle miles between (lat, lon) points via chord length, independently of the library's formula."""
    return (
        2
        * 3958.7613
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def get_physical_plan(rows: DataFrame) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def shuffled_bytes(rows: DataFrame) -> float:
    """Execute the DataFrame and return the total uncompressed size of its shuffle stages in bytes."""
    rows.collect()
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)",
        get_physical_plan(rows),
    )
    return sum(
        float(size) * 1024 ** ("B", "KiB", "MiB", "GiB").index(unit)
        for size, unit in sizes
    )


def count_file_scans(rows: DataFrame) -> int:
    """Execute the DataFrame and count the file scans in its final physical plan."""
    rows.collect()
    final_plan = get_physical_plan(rows).partition("== Initial Plan ==")[0]
    return len(re.findall(r"Scan (?:parquet|json|text) +\(\d+\)", final_plan))


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
