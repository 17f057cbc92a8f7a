"""Parse untrusted JSON strings against a declared schema without failing the job.

A value of an unexpected type becomes null without affecting other fields. Spark's ``from_json`` does not
guarantee this, so the few records it marks as corrupt are reparsed as variants, which is several times slower.
All functions also support streaming DataFrames.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    nvl2,
    try_parse_json,
    try_variant_get,
)

from caregrid.functions.parsing import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def with_json_object(
    df: DataFrame, output_col: str, json_col: Column, fields_ddl: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``. Add ``is_json``, true for exactly one valid JSON value."""
    return _with_json_value(
        df, output_col, json_col, f"struct<{fields_ddl}, _seal string>", "{}"
    )


def with_json_array(
    df: DataFrame, output_col: str, json_col: Column, fields_ddl: str
) -> DataFrame:
    """Parse a JSON array of objects in the same way as :func:`with_json_object`."""
    return _with_json_value(
        df, output_col, json_col, f"array<struct<{fields_ddl}, _seal string>>", "[{}]"
    )


def parse_variant(json_col: Column | str) -> Column:
    """Parse ``json_col`` as a variant, returning null unless it contains exactly one valid JSON value."""
    sentinel = uuid4().hex
    parsed = try_parse_json(concat(lit("["), json_col, lit(f',"{sentinel}"]')))
    # Filtering a single-element array parses the JSON only once, even though the result is used twice.
    validated = F.filter(
        array(parsed), lambda pair: try_variant_get(pair, "$[1]", "string") == sentinel
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def is_array_text(json_col: Column) -> Column:
    """Check whether the string starts like a JSON array."""
    return json_col.rlike(r"\A[ \t\r\n]*+\[")


def _with_json_value(
    df: DataFrame, output_col: str, json_col: Column, schema: str, sentinel_format: str
) -> DataFrame:
    # The parsers stop after the first value, so a wrapper is needed to detect trailing content. Crafted input
    # could close and reopen a predictable wrapper, so this one has a random key and ends with a random sentinel.
    nonce = f"_{uuid4().hex}"
    sentinel = sentinel_format.format(f'{{"_seal":"{nonce}"}}')
    wrapped = concat(lit(f'{{"{nonce}":['), json_col, lit(f",{sentinel}]}}"))
    parsed = from_json(
        wrapped, f"{nonce} array<{schema}>, misfit string", _STRICT_JSON_OPTIONS
    )
    fallback = try_variant_get(
        try_parse_json(wrapped), f"$.{nonce}", f"array<{schema}>"
    )
    is_valid_expr = (
        f"array_size(_read) = 2 AND concat_ws('', get(_read, 1)._seal) = '{nonce}'"
    )
    return (
        df.withColumn("_typed", evaluate_once(parsed))
        .withColumn(
            "_read", evaluate_once(nvl2("_typed.misfit", fallback, f"_typed.{nonce}"))
        )
        .withColumn("is_json", expr(f"({is_valid_expr}) IS TRUE"))
        .withColumn(output_col, expr("if(is_json, get(_read, 0), NULL)"))
        .drop("_typed", "_read")
    )
