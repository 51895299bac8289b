"""Snapping event points to road segments with a partition-based spatial join.

Both sides are boxed (padded by the match radius) and cut into grid cells; the join is an
equi-join on the cell followed by the exact, inclusive box-overlap test. The grid has several
levels, each with cells four times as wide as the one before. A segment is filed at the first
level whose cells are no smaller than its box, so even a road across the whole map takes four
cells at most, and a point looks at every level in use. A pair whose boxes share several cells is
kept only in the cell holding the lower-left corner of their intersection, so every overlapping
pair appears exactly once without a distinct. The nearest segment is then an arg-min aggregate
per event, combined map-side.

The segments are materialised once. When they pass a size check, their cells are broadcast with
the boxes alone, and the edges join the pairs that remain; otherwise both sides shuffle on the
cell, which carries the edges, and adaptive execution splits hot cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geometry import (
    DEFAULT_RADIUS_M,
    boxes_overlap,
    edges,
    parts_box,
    point_box,
    point_edges_distance,
    wkb_to_parts,
)
from roadpulse.functions.sizing import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BROADCAST_ROWS,
    is_small,
    materialize,
)

DEFAULT_CELL_DEG = 0.01


@dataclass(frozen=True)
class MatchParams:
    radius_m: float = DEFAULT_RADIUS_M
    cell_deg: float = DEFAULT_CELL_DEG
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES


def segment_load(road_segments: DataFrame) -> DataFrame:
    """Every network row with its WKB geometry decoded to ``parts``; NULL geometry gives NULL parts."""
    others = [c for c in road_segments.columns if c != "wkb_geometry"]
    return road_segments.select(*others, wkb_to_parts("wkb_geometry").alias("parts"))


def segment_geometries(road_segments: DataFrame) -> DataFrame:
    """One row per code with all its distinct decodable geometries' parts combined.

    Exact repeated rows count once; a code stored with two different geometries keeps both.
    """
    distinct = road_segments.where(F.col("wkb_geometry").isNotNull()).select("tmc", "wkb_geometry").distinct()
    decoded = distinct.select("tmc", wkb_to_parts("wkb_geometry").alias("parts")).where(
        F.col("parts").isNotNull() & (F.size(F.flatten("parts")) > 0)
    )
    return decoded.groupBy("tmc").agg(F.flatten(F.collect_list("parts")).alias("parts"))


def buffer_envelope(road_segments: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Each code's bounding box grown by the radius."""
    segs = segment_geometries(road_segments)
    return segs.select("tmc", parts_box("parts", radius_m).alias("b")).select(
        "tmc", "b.xmin", "b.ymin", "b.xmax", "b.ymax"
    )


def _cell(v: Column, cell_deg: float) -> Column:
    """Index of the cell of the row's ``_level`` that holds the coordinate."""
    return F.floor(v / (F.lit(cell_deg) * F.pow(F.lit(4.0), F.col("_level")))).cast("long")


def _explode_cells(df: DataFrame, box: str, cell_deg: float) -> DataFrame:
    b = F.col(box)
    xs = F.sequence(_cell(b["xmin"], cell_deg), _cell(b["xmax"], cell_deg))
    ys = F.sequence(_cell(b["ymin"], cell_deg), _cell(b["ymax"], cell_deg))
    return df.withColumn("_cx", F.explode(xs)).withColumn("_cy", F.explode(ys))


@dataclass(frozen=True)
class SegmentGrid:
    """A road network ready to be matched, possibly several times."""

    cells: DataFrame
    """Code and padded box of each segment for every cell it covers, with its edges unless ``shapes`` has them."""
    shapes: DataFrame | None
    """Code and ordered edges of each segment, when the network is small enough to be broadcast."""
    levels: list[int]


def prepare_segments(road_segments: DataFrame, params: MatchParams = MatchParams()) -> tuple[SegmentGrid, bool]:
    """The network's grid, and whether it is broadcast.

    The segments are written to the checkpoint folder, so their size is known before deciding to broadcast them. A caller
    that matches several times against one network passes the grid on as ``segment_cells``.
    """
    box = F.col("s_box")
    size = F.greatest(box["xmax"] - box["xmin"], box["ymax"] - box["ymin"])
    level = F.greatest(F.lit(0), F.ceil(F.log2(size / F.lit(params.cell_deg)) / 2)).cast("int")
    segs = segment_geometries(road_segments).select(
        F.col("tmc"),
        parts_box("parts", params.radius_m).alias("s_box"),
        edges("parts").alias("s_edges"),
    )
    segs = materialize(segs.withColumn("_level", level))
    levels = sorted(r["_level"] for r in segs.select("_level").distinct().collect())
    cells = _explode_cells(segs, "s_box", params.cell_deg)
    # Up to four cells with the code and a box each, and 40 bytes per edge.
    row_bytes = 4 * (F.lit(96) + F.length("tmc")) + F.lit(40) * F.size("s_edges")
    if is_small(segs, params.broadcast_rows, params.broadcast_bytes, row_bytes):
        return SegmentGrid(F.broadcast(cells.drop("s_edges")), F.broadcast(segs.select("tmc", "s_edges")), levels), True
    return SegmentGrid(cells, None, levels), False


def event_cells(events: DataFrame, levels: list[int], params: MatchParams = MatchParams()) -> DataFrame:
    """The cells that each event's padded box covers at every given level."""
    pts = events.where(F.col("point_geom").isNotNull()).select(
        "event_id",
        F.col("point_geom").alias("e_point"),
        point_box("point_geom", params.radius_m).alias("e_box"),
        F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("_level"),
    )
    return _explode_cells(pts, "e_box", params.cell_deg)


def candidate_pairs(
    events: DataFrame,
    road_segments: DataFrame,
    params: MatchParams = MatchParams(),
    segment_cells: SegmentGrid | None = None,
    with_edges: bool = True,
) -> DataFrame:
    """Each (event, segment) whose padded boxes overlap, once, with the event point and segment edges."""
    grid = segment_cells or prepare_segments(road_segments, params)[0]
    ev = event_cells(events, grid.levels, params)
    joined = ev.join(grid.cells, ["_level", "_cx", "_cy"], "inner").where(boxes_overlap(F.col("e_box"), F.col("s_box")))
    home_x = _cell(F.greatest(F.col("e_box.xmin"), F.col("s_box.xmin")), params.cell_deg)
    home_y = _cell(F.greatest(F.col("e_box.ymin"), F.col("s_box.ymin")), params.cell_deg)
    pairs = joined.where((F.col("_cx") == home_x) & (F.col("_cy") == home_y))
    if not with_edges:
        return pairs.select("event_id", "tmc")
    if grid.shapes is not None:
        pairs = pairs.select("event_id", "tmc", "e_point").join(grid.shapes, "tmc")
    return pairs.select("event_id", "tmc", "e_point", "s_edges")


def bbox_candidate_join(events: DataFrame, road_segments: DataFrame, params: MatchParams = MatchParams()) -> DataFrame:
    return candidate_pairs(events, road_segments, params, with_edges=False)


def point_line_distance(
    events: DataFrame,
    road_segments: DataFrame,
    params: MatchParams = MatchParams(),
    segment_cells: SegmentGrid | None = None,
) -> DataFrame:
    """Candidate pairs with the planar distance, in degrees, from the point to the segment."""
    pairs = candidate_pairs(events, road_segments, params, segment_cells)
    return pairs.select("event_id", "tmc", point_edges_distance("e_point", "s_edges").alias("distance"))


def min_distance_window(events: DataFrame, road_segments: DataFrame, params: MatchParams = MatchParams()) -> DataFrame:
    """Every candidate pair annotated with the least distance among its event's candidates.

    The per-event minimum is an aggregate joined back on the key rather than a window, so an
    event with very many candidates is combined map-side instead of sorted in one task.
    """
    dist = materialize(point_line_distance(events, road_segments, params))
    least = dist.groupBy("event_id").agg(F.min("distance").alias("min_distance"))
    return dist.join(least, "event_id").select("event_id", "tmc", "distance", "min_distance")


def nearest_segment_join(
    events: DataFrame,
    road_segments: DataFrame,
    params: MatchParams = MatchParams(),
    segment_cells: SegmentGrid | None = None,
) -> DataFrame:
    """Per event with a candidate: the nearest segment, smallest code in binary order on exact ties."""
    dist = point_line_distance(events, road_segments, params, segment_cells)
    best = dist.groupBy("event_id").agg(F.min(F.struct("distance", "tmc")).alias("_best"))
    return best.select("event_id", F.col("_best.tmc").alias("tmc"), F.col("_best.distance").alias("distance"))


def tie_break_min_tmc(events: DataFrame, road_segments: DataFrame, params: MatchParams = MatchParams()) -> DataFrame:
    """Per matched event: the winning code and how many distinct codes share the least distance."""
    dist = materialize(point_line_distance(events, road_segments, params))
    least = dist.groupBy("event_id").agg(F.min("distance").alias("_least"))
    at_least = dist.join(least, "event_id").where(F.col("distance") == F.col("_least"))
    return at_least.groupBy("event_id").agg(
        F.min("tmc").alias("tmc"), F.count_distinct("tmc").alias("tied_count")
    )


def match_events(
    table: DataFrame,
    road_segments: DataFrame,
    eligible: Column,
    params: MatchParams = MatchParams(),
) -> DataFrame:
    """Fill ``tmc`` for rows satisfying ``eligible`` (and having a point) with their nearest segment."""
    from roadpulse.operators.merge import fill_missing_tmc

    todo = table.where(eligible & F.col("tmc").isNull() & F.col("point_geom").isNotNull())
    matches = nearest_segment_join(todo, road_segments, params)
    return fill_missing_tmc(table, matches)
