"""Kafka source for input tables. Each message holds one row as a JSON object."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from caregrid.functions.parsing import evaluate_once
from caregrid.schemas import INPUT_TABLES
from caregrid.sources.json_files import JSON_OPTIONS


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    table_name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream an input table from a topic, starting at the earliest offset. Requires Spark's Kafka connector."""
    config = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **(options or {}),
    }
    return decode_messages(
        spark.readStream.format("kafka").options(**config).load(), table_name
    )


def decode_messages(messages_df: DataFrame, table_name: str) -> DataFrame:
    """Parse each message's binary ``value`` as a JSON row. A malformed message becomes a row of nulls."""
    parsed_row = from_json(
        col("value").cast("string"), INPUT_TABLES[table_name], JSON_OPTIONS
    )
    return messages_df.select(evaluate_once(parsed_row).alias("row")).select("row.*")
