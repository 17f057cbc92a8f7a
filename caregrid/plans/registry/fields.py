"""Profile the fields in raw registry responses to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    explode,
    expr,
    lit,
    raise_error,
    regexp_replace,
    split,
    to_json,
    try_variant_get,
    when,
)

from caregrid.operators.joins import union_by_name
from caregrid.operators.json_text import parse_variant
from caregrid.operators.partitioning import repartition_if_small
from caregrid.session import ALLOW_DUPLICATE_KEYS_SETTING, switched_on
from caregrid.sources.scratch import store_with_metric

# Maximum nesting depth supported by Spark's JSON parser.
MAX_NESTING_DEPTH = 999

_JSON_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_TYPE = """CASE left(json, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
                     WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
_JSON_CHILDREN = """if(left(json, 1) = '[',
    transform(CAST(parse_json(json) AS array<variant>), item -> struct(path || '[]' AS path, to_json(item) AS json)),
    transform(map_entries(CAST(parse_json(json) AS map<string, variant>)),
              field -> struct(concat_ws('.', path, field.key) AS path, to_json(field.value) AS json)))"""


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count the values and records for each field ``path`` and ``json_type``.

    Most records share a few JSON shapes, so they are grouped by shape first. Each shape is then flattened one
    level at a time. A page nested too deeply for Spark to parse fails the job instead of being skipped.
    """
    bodies = repartition_if_small(
        pages.filter("status_code = 200 AND body IS NOT NULL").select("body")
    )
    document = coalesce(parse_variant("body"), _check_nesting_depth("body"))
    records = bodies.select(
        explode(try_variant_get(document, "$.results", "array<variant>")).alias(
            "record"
        )
    )
    # Normalise each record to its shape: keep field names, empty string values and truncate numbers to one digit.
    token_pattern = (
        rf'("{_JSON_STRING_PATTERN}":)|("){_JSON_STRING_PATTERN}(")|-?(\d)[\d.eE+-]*+'
    )
    shapes = records.select(
        regexp_replace(to_json("record"), token_pattern, "$1$2$3$4").alias("json")
    )
    shape_counts = (
        shapes.filter("left(json, 1) = '{'")
        .groupBy("json")
        .agg(count("*").alias("copies"))
    )

    levels = []
    parents = shape_counts.selectExpr("*", "md5(json) AS shape", "string(NULL) AS path")
    has_nested = True
    with switched_on(pages.sparkSession, ALLOW_DUPLICATE_KEYS_SETTING):
        while has_nested:
            children = parents.selectExpr(
                "shape", "copies", f"inline({_JSON_CHILDREN})"
            ).fillna({"json": "null"})
            level, has_nested = store_with_metric(
                children, "count_if(left(json, 1) IN ('{', '['))"
            )
            levels.append(level)
            parents = level.filter("left(json, 1) IN ('{', '[')")
    per_shape = (
        union_by_name(*levels)
        .groupBy("path", expr(f"{_JSON_TYPE} AS json_type"), "shape", "copies")
        .count()
    )
    return per_shape.groupBy("path", "json_type").agg(
        expr("sum(copies * count) AS value_count"), expr("sum(copies) AS record_count")
    )


def _check_nesting_depth(body_column: str) -> Column:
    def update_depth(depth: Column, bracket: Column) -> Column:
        return (
            when(depth > MAX_NESTING_DEPTH, depth)
            .when(bracket.isin("[", "{"), depth + 1)
            .otherwise(depth - 1)
        )

    brackets = split(
        regexp_replace(body_column, rf'"{_JSON_STRING_PATTERN}"?|[^"\[\]{{}}]++', ""),
        "",
    )
    exceeds_max_depth = aggregate(brackets, lit(0), update_depth) > MAX_NESTING_DEPTH
    return when(
        exceeds_max_depth,
        raise_error(f"a page is nested over {MAX_NESTING_DEPTH} levels deep"),
    )
