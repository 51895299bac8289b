"""The nearest-segment join: plan shape, and results independent of strategy and cell size."""

from __future__ import annotations

import struct

from roadpulse.operators import spatial
from roadpulse.plans import tables
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _inputs(spark):
    d = data_dir("sf0.01")
    return tables.stored_events(spark, d), tables.road_segments(spark, d)


def test_match_plan_has_no_nested_loop_or_python(spark):
    events, roads = _inputs(spark)
    cells, _ = spatial.prepare_segments(roads)
    plan = spatial.nearest_segment_join(events, roads, segment_cells=cells)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_shuffle_and_broadcast_strategies_agree(spark):
    events, roads = _inputs(spark)
    broadcast = spatial.nearest_segment_join(events, roads, spatial.MatchParams())
    shuffled = spatial.nearest_segment_join(events, roads, spatial.MatchParams(broadcast_rows=0))
    assert rows_of_spark(broadcast) == rows_of_spark(shuffled)


def test_cell_size_does_not_change_matches(spark):
    events, roads = _inputs(spark)
    coarse = spatial.nearest_segment_join(events, roads, spatial.MatchParams(cell_deg=0.05))
    fine = spatial.nearest_segment_join(events, roads, spatial.MatchParams(cell_deg=0.003))
    assert rows_of_spark(coarse) == rows_of_spark(fine)
    pairs_coarse = spatial.bbox_candidate_join(events, roads, spatial.MatchParams(cell_deg=0.05))
    pairs_fine = spatial.bbox_candidate_join(events, roads, spatial.MatchParams(cell_deg=0.003))
    assert rows_of_spark(pairs_coarse) == rows_of_spark(pairs_fine)
    assert pairs_fine.count() == pairs_fine.distinct().count()


def test_long_roads_take_few_cells_and_are_still_found(spark):
    """Made-up roads: one across a degree, one along a parallel, and a short one near the middle of the first."""
    lines = [("long", [(-75, 41), (-74, 42)]), ("flat", [(-76, 41.5), (-73, 41.5)]), ("short", [(-74.502, 41.498), (-74.501, 41.499)])]
    wkb = [(tmc, struct.pack(f"<BII{2 * len(line)}d", 1, 2, len(line), *[c for p in line for c in p])) for tmc, line in lines]
    roads = spark.createDataFrame(wkb, "tmc string, wkb_geometry binary")
    points = "event_id string, point_geom struct<x: double, y: double>"
    events = spark.createDataFrame([("a", (-74.9, 41.1)), ("b", (-74.5013, 41.4988)), ("c", (-73.2, 41.5)), ("d", (-73.2, 41.6))], points)
    for params in (spatial.MatchParams(), spatial.MatchParams(broadcast_rows=0)):
        grid, small = spatial.prepare_segments(roads, params)
        assert small == (params.broadcast_rows > 0)
        assert max(r["count"] for r in grid.cells.groupBy("tmc").count().collect()) <= 4
        found = spatial.nearest_segment_join(events, roads, params, grid)
        assert {r.event_id: r.tmc for r in found.collect()} == {"a": "long", "b": "short", "c": "flat"}
        # "b" lies 130 m from "flat", within the padding of both boxes.
        pairs = [("a", "long"), ("b", "flat"), ("b", "long"), ("b", "short"), ("c", "flat")]
        assert sorted(map(tuple, spatial.bbox_candidate_join(events, roads, params).collect())) == pairs


def test_load_merges_once(spark):
    from pyspark.sql import functions as F

    from roadpulse.operators.clean import clean_raw_events
    from roadpulse.operators.merge import dedup_events
    from roadpulse.plans.load import merge_and_match

    d = data_dir("sf0.01")
    cleaned = clean_raw_events(tables.raw_events(spark, d), tables.event_types(spark, d))
    result = merge_and_match(tables.stored_events(spark, d), dedup_events(cleaned), tables.road_segments(spark, d))
    plan = result.where(F.col("tmc").isNotNull())._jdf.queryExecution().executedPlan().toString()
    # The merged table is written once; the final plan only reads it and joins the matches back.
    assert "FullOuter" not in plan
    assert "SortMergeJoin" not in plan
