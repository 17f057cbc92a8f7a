"""Streaming jobs for registry data. Record deliveries must arrive complete and in chronological order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    desc,
    expr,
    lit,
    sort_array,
    transform,
    upper,
)

from caregrid.functions.address import zip5
from caregrid.functions.specialty import has_primary_specialty
from caregrid.functions.text import or_empty, upper_trimmed
from caregrid.operators.ranking import first_per_key, with_previous
from caregrid.plans.registry.pages import explode_page_records, parse_pages
from caregrid.plans.registry.records import PRACTICE_ADDRESSES
from caregrid.plans.silver.deliveries import merge_deliveries
from caregrid.sources.versioned import UpsertTable, VersionedTable
from caregrid.streaming.base import StreamJob

ARRIVAL_ORDER_COLUMNS = ["delivered_at", "record_id"]


class FirstSeen(StreamJob):
    """Emit each neurologist once. The output table serves as the deduplication state, so keys never expire."""

    input_table = "registry_records"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.providers = VersionedTable(spark, f"{root}/providers")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        neurologists_df = stream_df.filter("number IS NOT NULL").filter(
            has_primary_specialty()
        )
        return neurologists_df.select(
            "number",
            "record_id",
            "delivered_at",
            "source_file",
            "basic.first_name",
            "basic.last_name",
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_providers_df = first_per_key(batch_df, ["number"], ARRIVAL_ORDER_COLUMNS)
        if self.providers.latest():
            new_providers_df = new_providers_df.join(
                self.providers.read(), "number", "left_anti"
            )
        self.providers.append(new_providers_df, label)

    def result(self) -> DataFrame:
        return self.providers.read()


class ProviderChanges(StreamJob):
    """Emit a change event when a provider's name, specialty or practice ZIP codes differ from the previous record."""

    input_table = "registry_records"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.events = VersionedTable(spark, f"{root}/events")
        self.last_seen = UpsertTable(spark, f"{root}/last_seen", ["number"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        def to_sorted_set(
            array_expr: str, normalize: Callable[[Column], Column]
        ) -> Column:
            non_null_values = expr(f"array_compact(coalesce({array_expr}, array()))")
            return sort_array(array_distinct(transform(non_null_values, normalize)))

        return stream_df.filter("number IS NOT NULL").select(
            "number",
            *ARRIVAL_ORDER_COLUMNS,
            array(
                *(
                    upper_trimmed(or_empty(f"basic.{name}"))
                    for name in ("first_name", "last_name")
                )
            ).alias("name"),
            to_sorted_set(
                "filter(taxonomies, taxonomy -> taxonomy.`primary`).code", upper_trimmed
            ).alias("specialty"),
            to_sorted_set(
                f"{PRACTICE_ADDRESSES}.postal_code", lambda code: zip5(upper(code))
            ).alias("places"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        tracked_columns = ("name", "specialty", "places")
        if not self.events.latest(label):
            lagged_df = with_previous(
                self.last_seen.with_current(batch_df), ["number"], ARRIVAL_ORDER_COLUMNS
            )
            events_df = lagged_df.selectExpr(
                "record_id",
                "number",
                "delivered_at",
                "previous.record_id AS previous_record_id",
                *(
                    f"{column} != previous.{column} AS {column}_changed"
                    for column in tracked_columns
                ),
            )
            self.events.append(
                events_df.filter(
                    " OR ".join(f"{column}_changed" for column in tracked_columns)
                ),
                label,
            )
        # Update state only after the events are committed, so a replayed batch compares against the same state.
        self.last_seen.upsert(
            first_per_key(
                batch_df, ["number"], [desc(name) for name in ARRIVAL_ORDER_COLUMNS]
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.events.read()


class PageMessages(StreamJob):
    """Parse registry page messages, route failures to a dead-letter table and maintain running totals."""

    input_table = "registry_pages"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.records = VersionedTable(spark, f"{root}/records")
        self.dead_letters = VersionedTable(spark, f"{root}/dead_letters")
        self.totals = UpsertTable(spark, f"{root}/totals", ["run_id", "state"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Keep the raw body only for dead-letter messages, for debugging.
        parsed_df = parse_pages(stream_df.withColumn("message", col("body")))
        return parsed_df.withColumn("message", expr("if(fault IS NULL, NULL, message)"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.records.append(explode_page_records(batch_df), label)
        failed_df = (
            batch_df.filter("fault IS NOT NULL")
            .drop("records", "size")
            .withColumnRenamed("fault", "reason")
        )
        self.dead_letters.append(failed_df, label)

        neurologists = F.filter(
            "records.taxonomies", lambda taxonomies: has_primary_specialty(taxonomies)
        )
        counts = {
            "messages": lit(1),
            "dead_messages": expr("int(fault IS NOT NULL)"),
            "records": col("size"),
            "neurologist_records": array_size(neurologists),
        }
        counts_df = batch_df.withColumns(counts).selectExpr(
            "run_id", "state", *counts, "fetched_at AS last_fetched_at"
        )
        grouped_counts = self.totals.with_current(counts_df).groupBy("run_id", "state")
        sum_exprs = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts)
        self.totals.upsert(
            grouped_counts.agg(
                *sum_exprs, expr("max(last_fetched_at) AS last_fetched_at")
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.totals.read()
