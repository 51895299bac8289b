"""Accident hotspots: dense areas of accident locations found by grid-density clustering.

Accident points are counted per square grid cell; a cell holding at least ``min_points``
accidents is dense, and dense cells that touch (including diagonally) form one cluster. The
grouping is repeated at several cell sizes, coarse to fine, so a broad hotspot and the tighter
cores inside it are both reported. Counting per cell is a combinable aggregate, each dense cell
links to at most its eight neighbours, and clusters come from the same distributed connected
components as the road network, so no task ever holds all the points of a hot area or pairs of
points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sizing import broadcast_if_small, materialize
from roadpulse.operators.network import connected_components

DEFAULT_CELL_SIZES = (0.01, 0.005, 0.0025)
DEFAULT_MIN_POINTS = 5


def accident_points(stored: DataFrame) -> DataFrame:
    """Stored accident events that have a point: (event_id, x, y)."""
    return stored.where((F.col("event_category") == "accident") & F.col("point_geom").isNotNull()).select(
        "event_id", F.col("point_geom.x").alias("x"), F.col("point_geom.y").alias("y")
    )


def _cell_key(cx, cy) -> F.Column:
    return F.concat_ws(":", cx.cast("string"), cy.cast("string"))


def density_clusters(points: DataFrame, cell_deg: float, min_points: int = DEFAULT_MIN_POINTS) -> DataFrame:
    """One row per cluster of touching dense cells at one cell size, with its accidents and extent."""
    cells = points.select(
        "x",
        "y",
        F.floor(F.col("x") / F.lit(cell_deg)).cast("long").alias("cx"),
        F.floor(F.col("y") / F.lit(cell_deg)).cast("long").alias("cy"),
    )
    dense = materialize(
        cells.groupBy("cx", "cy")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_points)
        .select("cx", "cy", _cell_key(F.col("cx"), F.col("cy")).alias("cell"))
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) > (0, 0)])
    around = dense.select("cell", "cx", "cy", F.explode(offsets).alias("o")).select(
        F.col("cell").alias("a"), _cell_key(F.col("cx") + F.col("o.dx"), F.col("cy") + F.col("o.dy")).alias("nb")
    )
    links = around.join(dense.select(F.col("cell").alias("nb")), "nb").select("a", F.col("nb").alias("b"))
    comp = connected_components(dense.select(F.col("cell").alias("node")), links)
    cell_cluster, _ = broadcast_if_small(
        dense.join(comp, F.col("cell") == F.col("node")).select("cx", "cy", F.col("component").alias("cluster"))
    )
    members = cells.join(cell_cluster, ["cx", "cy"])
    return members.groupBy("cluster").agg(
        F.count_distinct("cx", "cy").alias("cells"),
        F.count(F.lit(1)).alias("accidents"),
        F.avg("x").alias("center_x"),
        F.avg("y").alias("center_y"),
        F.min("x").alias("xmin"),
        F.min("y").alias("ymin"),
        F.max("x").alias("xmax"),
        F.max("y").alias("ymax"),
    )


def accident_hotspot_clusters(
    stored: DataFrame,
    cell_sizes: tuple[float, ...] = DEFAULT_CELL_SIZES,
    min_points: int = DEFAULT_MIN_POINTS,
) -> DataFrame:
    """Clusters of dense accident cells at every cell size, coarse to fine."""
    points = materialize(accident_points(stored))
    levels = [
        density_clusters(points, size, min_points).select(
            F.lit(level).alias("level"), F.lit(size).alias("cell_deg"), "*"
        )
        for level, size in enumerate(cell_sizes, start=1)
    ]
    out = levels[0]
    for nxt in levels[1:]:
        out = out.unionByName(nxt)
    return out
