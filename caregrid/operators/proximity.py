"""Single-linkage spatial clustering without enumerating all nearby pairs.

Points are assigned to cubic grid cells small enough that all points in a cell are within the distance threshold.
Only edges between neighbouring cells remain to be found, and one nearby pair establishes an edge (Gan and Tao, 2015).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from caregrid.functions.geo import EARTH_RADIUS_MILES, haversine_miles, unit_vector
from caregrid.operators.graph import with_component
from caregrid.operators.joins import union_by_name
from caregrid.operators.radius import CHORD_MARGIN, chord_length, join_within_radius
from caregrid.sources.scratch import store, store_with_metric

# Maximum number of point pairs to compare directly between two cells. Above this, both cells are subdivided.
MAX_DIRECT_PAIRS = 4096


def with_cluster(
    points: DataFrame, step_miles: float, max_direct_pairs: int = MAX_DIRECT_PAIRS
) -> DataFrame:
    """Add a ``component`` label to distinct, valid points (``lat``, ``lon``). Points share a label if and only if
    they are connected by a path whose steps are each at most ``step_miles``."""
    if not 0.01 <= step_miles <= 1000:
        raise ValueError("the step must be between 0.01 and 1000 miles")
    cell_size = (chord_length(step_miles) - CHORD_MARGIN) / math.sqrt(3)
    indexed = points.withColumns(unit_vector())
    index_exprs = (
        f"shiftleft(floor(({axis} + 1) / {cell_size}D), {21 * i})"
        for i, axis in enumerate("xyz")
    )
    indexed = store(indexed.withColumn("cube", expr(" | ".join(index_exprs))))
    edges = _find_cube_edges(indexed, cell_size, step_miles, max_direct_pairs)
    return with_component(indexed.select(*points.columns, "cube"), "cube", edges).drop(
        "cube"
    )


def _find_cube_edges(
    points: DataFrame, cell_size: float, step_miles: float, max_direct_pairs: int
) -> DataFrame:
    """Return the edges (``a``, ``b``) between cubes, subdividing dense cell pairs until they are resolved."""
    cell_points = points.withColumn("part", _part(cell_size))
    cells = _summarise_parts(cell_points)
    # A cell's representative is within one step of all its points, so those of connected cells are within three.
    pairs = join_within_radius(
        cells.selectExpr("summary AS a", "summary.lat", "summary.lon"),
        cells.selectExpr(
            "summary AS b", "summary.lat AS centre_lat", "summary.lon AS centre_lon"
        ),
        3 * step_miles + CHORD_MARGIN * EARTH_RADIUS_MILES,
    ).filter("a.part.cube < b.part.cube")

    squared_gaps = (
        f"pow(greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0), 2)"
        for axis in "xyz"
    )
    bbox_in_range = f"sqrt({' + '.join(squared_gaps)}) <= {chord_length(step_miles) + CHORD_MARGIN}D"
    is_close = haversine_miles("a.lat", "a.lon", "b.lat", "b.lon") <= step_miles
    edge_exprs = ["part_a.cube AS cube_a", "part_b.cube AS cube_b"]
    edges = []
    while True:
        classified, dense_count = store_with_metric(
            pairs.filter(bbox_in_range)
            .withColumns(
                {
                    "linked": is_close,
                    "crowded": expr("a.size * b.size") > max_direct_pairs,
                }
            )
            .selectExpr("a.part AS part_a", "b.part AS part_b", "linked", "crowded"),
            "count_if(crowded AND NOT linked)",
        )
        coordinates = cell_points.selectExpr(
            "part AS parent", "struct(lat, lon) AS summary"
        )
        close_pairs = _expand_pairs(
            classified.filter("NOT linked AND NOT crowded"), coordinates
        ).filter(is_close)
        edges.append(
            union_by_name(
                classified.filter("linked").selectExpr(edge_exprs),
                close_pairs.selectExpr(edge_exprs),
            ).distinct()
        )
        if not dense_count:
            return union_by_name(*edges).toDF("a", "b")

        edges[-1] = store(edges[-1])
        unresolved = (
            classified.filter("crowded")
            .selectExpr("*", *edge_exprs)
            .join(edges[-1], ["cube_a", "cube_b"], "left_anti")
        )
        cells_to_split = unresolved.selectExpr("explode(array(part_a, part_b)) AS part")
        cell_size /= 2
        cell_points = cell_points.join(cells_to_split, "part", "left_semi")
        cell_points = store(
            cell_points.withColumns({"parent": col("part"), "part": _part(cell_size)})
        )
        pairs = _expand_pairs(unresolved, _summarise_parts(cell_points, "parent"))


def _part(cell_size: float) -> Column:
    return expr(
        "struct(cube, "
        + ", ".join(f"floor(({axis} + 1) / {cell_size}D) AS {axis}" for axis in "xyz")
        + ")"
    )


def _summarise_parts(cell_points: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate each cell into a ``summary`` of its point count, bounding box and representative point."""
    bbox = ", ".join(
        f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}" for axis in "xyz"
    )
    representative = "min(struct(lat, lon))"
    summary = f"struct(part, count(*) AS size, {bbox}, {representative}.lat AS lat, {representative}.lon AS lon) AS summary"
    return cell_points.groupBy("part", *extra_keys).agg(expr(summary))


def _expand_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each cell pair into all combinations (``a``, ``b``) of child summaries, joined on ``parent``."""
    for side in "ab":
        pairs = pairs.join(
            children.selectExpr(f"parent AS part_{side}", f"summary AS {side}"),
            f"part_{side}",
        )
    return pairs
