"""Streaming upsert of geocoder responses, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caregrid.plans.geography.geocodes import GEOCODE_JOIN_KEYS, parse_geocodes
from caregrid.sources.versioned import UpsertTable, VersionedTable
from caregrid.streaming.base import StreamJob


class GeocodeUpsert(StreamJob):
    """Maintain the latest valid coordinates per address. Late-arriving older responses only increment the count."""

    input_table = "geocodes"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.coordinates = UpsertTable(spark, f"{root}/coordinates", GEOCODE_JOIN_KEYS)
        self.unusable = VersionedTable(spark, f"{root}/unusable")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_geocodes(stream_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.unusable.append(
            batch_df.filter("status != 'ok'").drop("lat", "lon"), label
        )
        response_columns = ["lat", "lon", "geocode_id", "geocoded_at"]
        valid_df = batch_df.filter("status = 'ok'").selectExpr(
            *GEOCODE_JOIN_KEYS, *response_columns, "1L AS answers"
        )
        latest_df = (
            self.coordinates.with_current(valid_df)
            .groupBy(GEOCODE_JOIN_KEYS)
            .agg(
                expr("max(struct(geocoded_at, geocode_id, lat, lon)) AS newest"),
                expr("sum(answers) AS answers"),
            )
            .select(
                *GEOCODE_JOIN_KEYS,
                *(f"newest.{name}" for name in response_columns),
                "answers",
            )
        )
        self.coordinates.upsert(latest_df, label)

    def result(self) -> DataFrame:
        return self.coordinates.read()
