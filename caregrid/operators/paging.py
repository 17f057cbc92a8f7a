"""Offset pagination over large sorted groups, at any offset.

Each group's sort order is bucketed into *bands*, such as distance ranges. The first pass only counts rows
per band, which gives the group totals and the few bands that overlap a page. The second pass ranks only the
rows in those bands, so most of a group is never shuffled or sorted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from caregrid.operators.joins import skew_join
from caregrid.operators.partitioning import fits_broadcast
from caregrid.operators.ranking import EARLY_LIMIT, Order, rank_in_groups, top_per_key
from caregrid.sources.scratch import store, store_with_metric

# Maximum number of rows to sort in a single task.
BAND_ROWS = 500_000

# Ranked rows are joined to pages on rank buckets of this size.
_RANK_BUCKET_SIZE = 1000


@dataclass(frozen=True)
class Pager:
    """Maps ``pages`` (the ``group`` column, ``page_offset``, ``page_limit`` and any others) to their groups' bands."""

    pages: DataFrame
    group: str
    bands: list[str]
    counted: DataFrame
    largest_band: int
    deepest_rank: int

    @classmethod
    def locate(
        cls,
        df: DataFrame,
        pages_df: DataFrame,
        group_col: str,
        bands: Mapping[str, Column | str],
    ) -> "Pager":
        """Count rows per band (first pass). ``bands`` maps non-null columns that bucket the sort order to sort keys."""
        cumulative_window = Window.partitionBy(group_col).orderBy(*bands.values())
        # Distinct bands with equal sort keys share a cumulative count and are ranked together.
        band_counts = (
            df.groupBy(group_col, *bands)
            .count()
            .withColumn("through", F.sum("count").over(cumulative_window))
            .withColumn(
                "before",
                expr(f"through - sum(count) OVER (PARTITION BY {group_col}, through)"),
            )
            .withColumn("total", expr(f"sum(count) OVER (PARTITION BY {group_col})"))
        )
        page_ranges = pages_df.selectExpr(
            group_col, "page_offset", "bigint(page_offset) + page_limit AS page_end"
        ).distinct()
        band_limits = (
            band_counts.join(page_ranges, group_col)
            .groupBy(band_counts.columns)
            .agg(
                expr(
                    "max(if(through > page_offset, least(through, page_end) - before, 0)) AS wanted"
                )
            )
        )
        # Keep each group's first band so that the total is available even for an empty page.
        band_counts, maxima = store_with_metric(
            band_limits.filter("wanted > 0 OR before = 0"),
            "array(max(if(wanted > 0, through - before, 0)), max(wanted))",
        )
        return cls(
            pages_df,
            group_col,
            list(bands),
            band_counts,
            *(value or 0 for value in maxima),
        )

    def touched_bands(self) -> DataFrame:
        """Return the bands that overlap a page, each with the row count ``before`` it and its group's ``total``."""
        return self.counted.filter("wanted > 0").select(
            self.group, *self.bands, "before", "total"
        )

    def totals(self) -> DataFrame:
        """Return each page with its group's ``total`` row count."""
        totals_df = self.counted.select(self.group, "total").distinct()
        return skew_join(self.pages, totals_df, self.group, "left").fillna({"total": 0})

    def cut(
        self, df: DataFrame, order_by: Order, max_band_rows: int = BAND_ROWS
    ) -> DataFrame:
        """Join each page to its rows, with their 1-based ``rank`` and the group's ``total`` (second pass).

        ``order_by`` sorts the rows within a band. ``df`` may omit rows outside :meth:`touched_bands`.
        """
        candidates_df = skew_join(df, self.touched_bands(), [self.group, *self.bands])
        band_keys = [self.group, "before"]
        if self.largest_band <= max_band_rows or self.deepest_rank <= min(
            EARLY_LIMIT, max_band_rows
        ):
            ranked_df = top_per_key(
                candidates_df, band_keys, order_by, self.deepest_rank
            )
        else:
            ranked_df = rank_in_groups(store(candidates_df), band_keys, order_by)
        return paginate(
            ranked_df.withColumn("rank", expr("before + rank")).drop("before"),
            self.pages,
            self.group,
        )


def paginate(ranked_df: DataFrame, pages_df: DataFrame, group_col: str) -> DataFrame:
    """Join each page to the rows of its group whose ``rank`` is in its range. Heavily requested pages are salted."""
    buckets_expr = f"sequence(page_offset DIV {_RANK_BUCKET_SIZE}, (bigint(page_offset) + page_limit) DIV {_RANK_BUCKET_SIZE})"
    page_buckets = pages_df.withColumn("_at", expr(f"explode({buckets_expr})"))
    ranked_df = ranked_df.withColumn("_at", expr(f"rank DIV {_RANK_BUCKET_SIZE}"))
    join_keys = [group_col, "_at"]
    if fits_broadcast(page_buckets, growth=2):
        joined_df = ranked_df.join(broadcast(page_buckets), join_keys)
    else:
        joined_df = skew_join(page_buckets, store(ranked_df), join_keys)
    return joined_df.filter("rank - page_offset BETWEEN 1 AND page_limit").drop("_at")
