"""Helpers for building small synthetic corpora."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

# Names of the operators' intermediate and output columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = """a block content content_key count cut cuts digest document end first high id_key item items label line
    lines matches rank removed score set_id shard site size spans start token tokens vector with.dot""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\n",
    "x",
    "😀 İß é\x00",
    "!!!",
    "a" * 20_000,
    "ab " * 30_000,
]


def prose(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words. Different seeds are unlikely to produce any of the same words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase + "éü", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def sentence(seed: int, count: int = 12) -> str:
    return " ".join(prose(seed, count))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return add_conflicting_columns(
        create_dataframe(spark, "doc_id long, text string", rows)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def remove_spans(text: str | None, spans: list[dict]) -> str | None:
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text
