"""I/O for JSON record files: one array per file (the registry's delivery format) or JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    ltrim,
    regexp_replace,
    struct,
    to_json,
    when,
)

from caregrid.functions.parsing import evaluate_once
from caregrid.functions.specialty import parse_primary_flags
from caregrid.operators.joins import skew_join
from caregrid.operators.json_text import is_array_text, with_json_array
from caregrid.operators.partitioning import repartition_if_small
from caregrid.sources.scratch import store

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# A JSON array file is not splittable, so limiting its size bounds the work per task.
RECORDS_PER_FILE = 10_000


def read_json_records(
    spark: SparkSession, paths: str | Sequence[str], schema: str, by_line: bool = False
) -> DataFrame:
    """Read records from JSON array or JSON Lines files. Missing or mistyped fields become null.

    Malformed input yields a row of nulls whose ``unreadable`` column holds the file's ``path`` and a ``fault``:
    bad_json for an invalid file, or not_an_object for a single element. With ``by_line``, each
    line is parsed independently, so files of any size can be split across tasks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return _parse_records(
        spark.read.text(paths, wholetext=not by_line, recursiveFileLookup=True), schema
    )


def stream_json_records(
    spark: SparkSession, path: str, schema: str, by_line: bool = False
) -> DataFrame:
    """Stream records from a directory or glob pattern, parsed as in :func:`read_json_records`."""
    return _parse_records(
        spark.readStream.text(path, wholetext=not by_line, recursiveFileLookup=True),
        schema,
    )


def write_json_arrays(
    df: DataFrame,
    path: str,
    file_column: str,
    order_column: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one JSON array file per non-null ``file_column`` value to a new directory.

    Records are sorted by ``order_column``, which must be unique. Groups larger than ``records_per_file``
    are split into files of roughly that size.
    """
    counts_df = df.groupBy(col(file_column).alias("file")).count()
    oversized_df = store(
        counts_df.selectExpr(
            "file", f"ceil(count / {records_per_file}) AS parts"
        ).filter("parts > 1")
    )
    serialized_df = repartition_if_small(df).select(
        col(file_column).alias("file"),
        col(order_column).alias("place"),
        to_json(struct("*"), JSON_OPTIONS).alias("json"),
    )
    files_df = (
        skew_join(serialized_df, oversized_df, "file", "left")
        .withColumn("part", expr("pmod(xxhash64(place), parts)"))
        .repartition("file", "part")
        .groupBy("file", "part")
        .agg(expr("sort_array(collect_list(struct(place, json))).json AS lines"))
    )
    text_df = files_df.selectExpr(r"concat('[\n', array_join(lines, ',\n'), '\n]')")
    text_df.write.option("maxRecordsPerFile", 1).text(path)


def _parse_records(text_df: DataFrame, schema: str) -> DataFrame:
    files_df = text_df.select(
        "_metadata.file_path",
        evaluate_once(ltrim("value", lit("\ufeff"))).alias("text"),
    )
    # Convert JSON Lines to an array. This is safe because "}", newline, "{" never occurs within valid JSON.
    lines_as_array = concat(
        lit("["), regexp_replace("text", r"\}[ \t\r]*+\n\s*+\{", "},\n{"), lit("]")
    )
    array_text = when(is_array_text(col("text")), col("text")).otherwise(lines_as_array)
    parsed_df = with_json_array(
        files_df,
        "records",
        array_text,
        schema.replace("`primary` boolean", "`primary` variant"),
    )
    exploded_df = parsed_df.selectExpr(
        "file_path", "is_json", "explode(if(is_json, records, array(NULL))) AS record"
    )
    fault_expr = "if(is_json, 'not_an_object', 'bad_json') AS fault"
    df = exploded_df.selectExpr(
        "record.*",
        f"if(record IS NULL, struct(file_path AS path, {fault_expr}), NULL) AS unreadable",
    )
    flag_columns = (
        {"taxonomies": parse_primary_flags("taxonomies")}
        if "taxonomies" in df.columns
        else {}
    )
    return df.drop("_seal").withColumns(flag_columns)
