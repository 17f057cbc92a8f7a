"""Exact k-nearest-neighbour (kNN) join for any point density and any distance.

Distinct coordinates are sorted along a Z-order curve and grouped into a tree of bounding boxes covering 16,
256, 4096, ... points. Queries descend the tree with one join per level, pruning boxes that cannot contain
a neighbour (branch and bound; Roussopoulos, Kelley and Vincent, 1995). The cost per query is logarithmic
in the number of points, regardless of how many fall within a given radius.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    inline,
    shiftright,
    struct,
    xxhash64,
)

from caregrid.functions.geo import has_position, haversine_miles, unit_vector, z_order
from caregrid.operators.joins import skew_join
from caregrid.operators.partitioning import (
    fits_broadcast,
    probe_broadcast_limit,
    repartition_if_small,
)
from caregrid.operators.radius import CHORD_MARGIN
from caregrid.operators.ranking import number_rows, top_per_key
from caregrid.sources.scratch import store

_FAN_OUT_BITS = 4
_BYTES_PER_BOX = 128
_CENTRE_COLUMNS = ["centre_lat", "centre_lon"]


@dataclass(frozen=True)
class PointIndex:
    """Materialised spatial index for finding the ``count`` nearest rows to any number of query points."""

    points: DataFrame
    boxes: DataFrame
    positions: int
    height: int
    columns: Sequence[str]
    count: int

    @classmethod
    def build(cls, df: DataFrame, columns: Sequence[str], k: int = 1) -> "PointIndex":
        """Index rows by ``lat`` and ``lon``. ``columns`` are returned with each neighbour and break ties."""
        valid_df = df.filter(has_position()).selectExpr(
            "double(lat) AS lat", "double(lon) AS lon", *columns
        )
        # Of the rows sharing the same coordinates, only the first k can ever be returned as neighbours.
        locations_df = (
            top_per_key(valid_df, ["lat", "lon"], columns, k)
            .groupBy("lat", "lon")
            .agg(collect_list(struct(*columns)).alias("members"))
        )
        points_df, num_points = number_rows(
            locations_df.withColumn("curve", z_order()), ["curve", "lat", "lon"]
        )
        points_df = points_df.withColumns(unit_vector())
        height = max(1, ((num_points - 1).bit_length() - 1) // _FAN_OUT_BITS)
        return cls(
            points_df,
            store(_bounding_boxes(points_df, height, k)),
            num_points,
            height,
            columns,
            k,
        )

    def nearest(self, queries_df: DataFrame) -> DataFrame:
        """Left-join each query (``centre_lat``, ``centre_lon``) to its neighbours' columns, ``distance_miles``
        and ``rank``. A query without neighbours keeps one row, with nulls."""
        return skew_join(
            queries_df,
            self.neighbours(queries_df),
            _CENTRE_COLUMNS,
            "left",
            growth=self.count,
        )

    def neighbours(self, queries_df: DataFrame) -> DataFrame:
        """Return the nearest neighbours of each distinct, valid query point."""
        centres_df = (
            queries_df.filter(has_position(*_CENTRE_COLUMNS))
            .select(_CENTRE_COLUMNS)
            .distinct()
        )
        # Levels small enough to broadcast preserve this partitioning and sort order, avoiding a shuffle.
        frontier = repartition_if_small(
            centres_df, *_CENTRE_COLUMNS
        ).sortWithinPartitions(_CENTRE_COLUMNS)
        frontier = frontier.withColumns(unit_vector(*_CENTRE_COLUMNS, "c"))
        frontier = frontier.selectExpr(
            "*", "double('inf') AS bound", "explode(array(0L)) AS parent"
        )
        for level in range(self.height, 0, -1):
            frontier = self._descend(frontier, level)

        leaves_df = self.points.withColumn(
            "parent", shiftright("position", _FAN_OUT_BITS)
        )
        candidates_df = (
            _join_children(frontier, leaves_df, fits_broadcast(leaves_df))
            .filter(f"{_length('{0} - c{0}')} <= bound")
            .select(
                *_CENTRE_COLUMNS,
                haversine_miles().alias("distance_miles"),
                inline("members"),
            )
        )
        return top_per_key(
            candidates_df,
            _CENTRE_COLUMNS,
            ["distance_miles", *self.columns],
            self.count,
        )

    def _descend(self, frontier: DataFrame, level: int) -> DataFrame:
        """Expand each query's boxes into their children, pruning those beyond the distance bound."""
        lower_bound = _length("greatest(low_{0} - c{0}, c{0} - high_{0}, 0)")
        upper_bound = (
            f"{_length('witness_{0} - c{0}')} + witness_radius + {CHORD_MARGIN}"
        )
        boxes = self.boxes.filter(f"level = {level}")
        max_boxes = (self.positions >> level * _FAN_OUT_BITS) + 1
        return (
            _join_children(
                frontier,
                boxes,
                max_boxes * _BYTES_PER_BOX <= probe_broadcast_limit(boxes.sparkSession),
            )
            .selectExpr(
                *_CENTRE_COLUMNS,
                "cx",
                "cy",
                "cz",
                "bound",
                "box",
                f"{lower_bound} AS gap",
                f"{upper_bound} AS assured",
            )
            .filter("gap <= bound")
            .withColumn(
                "bound",
                expr(
                    "least(bound, min(assured) OVER (PARTITION BY centre_lat, centre_lon))"
                ),
            )
            .filter("gap <= bound")
            .withColumnRenamed("box", "parent")
        )


def _join_children(
    frontier: DataFrame, children: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Join queries to the children of their boxes. Hot boxes are salted by query coordinates."""
    if can_broadcast:
        return frontier.join(broadcast(children), "parent")
    return skew_join(
        store(frontier).withColumn("_centre", xxhash64(*_CENTRE_COLUMNS)),
        children,
        "parent",
    ).drop("_centre")


def _bounding_boxes(points_df: DataFrame, height: int, k: int) -> DataFrame:
    """Build the bounding boxes for all levels, each with a *witness*: a small sphere known to contain ``k`` points."""
    memberships = points_df.selectExpr(
        "*", f"explode(sequence(1, {height})) AS level"
    ).selectExpr(
        "*",
        f"shiftright(position, level * {_FAN_OUT_BITS}) AS box",
        f"position % shiftleft(1L, level * {_FAN_OUT_BITS}) < {k} AS is_witness",
    )
    witness_min = "min(if(is_witness, {0}, NULL))"
    witness_max = "max(if(is_witness, {0}, NULL))"
    axis_aggs = [
        "min({0}) AS low_{0}",
        "max({0}) AS high_{0}",
        f"({witness_min} + {witness_max}) / 2 AS witness_{{0}}",
    ]
    radius = f"if(count_if(is_witness) = {k}, {_length(f'{witness_max} - {witness_min}')} / 2, NULL) AS witness_radius"
    boxes = memberships.groupBy("level", "box").agg(
        *(expr(template.format(axis)) for template in axis_aggs for axis in "xyz"),
        expr(radius),
    )
    return boxes.withColumn("parent", shiftright("box", _FAN_OUT_BITS))


def _length(component_template: str) -> str:
    """Build the SQL for a vector's Euclidean norm from a template of its component along axis ``{0}``."""
    return (
        "sqrt("
        + " + ".join(f"pow({component_template.format(axis)}, 2)" for axis in "xyz")
        + ")"
    )
