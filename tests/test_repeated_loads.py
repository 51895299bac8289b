"""Loading again and again: buckets spare a shuffle, hopeless matches aren't repeated, and counts come with the load."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse.operators import spatial
from roadpulse.operators.merge import upsert_events
from roadpulse.plans import tables
from roadpulse.plans.load import load_and_match
from roadpulse.schemas import LOADED_COLUMNS
from roadpulse.session import new_work_dir
from roadpulse.sources.versions import VersionedTable
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def test_a_merge_does_not_shuffle_a_bucketed_table(spark):
    stored = tables.stored_events(spark, data_dir("sf0.01"))
    store = VersionedTable(spark, new_work_dir(spark, "buckets"), buckets=6)
    store.write(stored)
    table = VersionedTable(spark, store.root).read()
    assert rows_of_spark(table) == rows_of_spark(stored)
    batch = stored.where("length(event_id) % 2 = 0 or state = 'NJ'").select(*LOADED_COLUMNS)
    merged = upsert_events(table, batch.hint("merge"))
    assert rows_of_spark(merged) == rows_of_spark(upsert_events(stored, batch))
    sides = merged._jdf.queryExecution().executedPlan().toString().split("FullOuter")[1].split("FileScan")
    assert "Exchange" not in sides[0] and "Bucketed: true" in sides[1]
    assert "Exchange" in sides[1]
    store.write(merged.select(*stored.columns))
    assert rows_of_spark(store.read()) == rows_of_spark(upsert_events(stored, batch))


def test_events_without_a_road_are_tried_once_per_network_and_place(spark, monkeypatch):
    d = data_dir("sf0.001")
    raw, taxonomy, roads = tables.raw_events(spark, d), tables.event_types(spark, d), tables.road_segments(spark, d)
    tried = []
    nearest = spatial.nearest_segment_join
    monkeypatch.setattr(spatial, "nearest_segment_join", lambda events, *args: tried.append(events.count()) or nearest(events, *args))

    def load(stored, network, records=raw, on=roads):
        return load_and_match(records, stored, taxonomy, on, new_work_dir(spark, "events"), tried_on=network, buckets=4)

    first = load(tables.stored_events(spark, d), None)
    assert first.counts == {
        "records": raw.count(), "events": first.table.count(), "matched": first.table.where("tmc is not null").count()
    }
    again = load(first.table, first.network)
    assert tried[0] > 0 and tried[1] == 0
    assert rows_of_spark(again.table) == rows_of_spark(first.table)

    # Made-up move of one event that had no road nearby, and a network that lacks a road.
    lost = first.table.where("tmc is null and close_time is not null and point_geom is not null").join(
        raw.where("startDateTime > ''").select(F.col("id").alias("event_id")), "event_id", "left_semi"
    ).first()
    moved = F.when(F.col("id") == lost.event_id, F.lit("44.5")).otherwise(F.col("pointLAT"))
    load(first.table, first.network, raw.withColumn("pointLAT", moved))
    assert tried[2] == 1
    fewer = load(first.table, first.network, on=roads.where(F.col("tmc") != roads.first().tmc))
    assert tried[3] > 1 and fewer.network != first.network
