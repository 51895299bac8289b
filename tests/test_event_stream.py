"""A continuous load takes in a run with one job, merges many runs at once, and readers see every run at once."""

from __future__ import annotations

import os
import struct
from datetime import datetime

from roadpulse.schemas import EVENT_TABLE_SCHEMA, FEED_FIELDS, RAW_EVENT_SCHEMA
from roadpulse.streaming.event_load import (
    CHECKPOINT_WRITER,
    PLAIN_CHECKPOINT_WRITER,
    current_segment_counts,
    current_table,
    landed_runs,
    merge_is_due,
    start_event_stream,
    start_writer,
)


def _land(spark, landing, run, records):
    """A run of made-up records, given by id, type and longitude."""
    rows = []
    for i, kind, lon in records:
        known = {"id": i, "eventType": kind, "pointLAT": "40.0", "pointLON": lon, "manualCloseDate": "2024-01-01 06:00:00"}
        rows.append(tuple(known.get(f) for f in FEED_FIELDS) + (run, datetime(2024, 1, 1, run), "made up"))
    out = f"{landing}-{run}"
    spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.parquet(out)
    part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    os.rename(f"{out}/{part}", f"{landing}/run-{run}.parquet")
    os.utime(f"{landing}/run-{run}.parquet", (1_600_000_000 + run, 1_600_000_000 + run))


def test_waiting_runs_take_one_job_and_are_read(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    line = struct.pack("<BII4d", 1, 2, 2, -74.0, 39.999, -74.0, 40.001)
    roads = spark.createDataFrame([("road", bytearray(line))], "tmc string, wkb_geometry binary")
    taxonomy = spark.createDataFrame([(1, "crash", "accident")], "entry_no int, event_type string, event_category string")
    stored = spark.createDataFrame([], EVENT_TABLE_SCHEMA)

    def load():
        query = start_event_stream(spark, landing, stored, taxonomy, roads, root)
        query.awaitTermination()
        table = {r.event_id: (r.event_category, r.tmc) for r in current_table(spark, root).collect()}
        counts = {(r.tmc, r.event_category): r.events for r in current_segment_counts(spark, root).collect()}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))), table, counts

    _land(spark, landing, 1, [("a", "crash", "-74.0"), ("b", "crash", "-74.0")])
    _land(spark, landing, 2, [("c", "crash", "-74.0"), ("d", "crash", "west")])
    _land(spark, landing, 3, [("b", "crash", "-74.0")])
    _, table, counts = load()
    assert table == {"a": ("accident", "road"), "b": ("accident", "road")}
    assert counts == {("road", "accident"): 2}

    _land(spark, landing, 4, [("a", "fog", "-74.0"), ("b", "crash", "-75.0"), ("e", "crash", "-74.0")])
    jobs, table, counts = load()
    assert jobs == 1
    assert table == {"a": ("other", "road"), "b": ("accident", None), "e": ("accident", "road")}
    assert counts == {("road", "other"): 1, ("road", "accident"): 1}


def test_local_checkpoints_use_the_plain_writer(spark, tmp_path):
    landing, used = str(tmp_path / "landing"), []
    _land(spark, landing, 1, [("a", "crash", "-74.0")])

    def load(name):
        writer = landed_runs(spark, landing).writeStream.foreachBatch(lambda batch, _: used.append(batch.sparkSession.conf.get(CHECKPOINT_WRITER)))
        start_writer(spark, writer, str(tmp_path / name), available_now=True).awaitTermination()

    load("plain")
    assert spark.conf.get(CHECKPOINT_WRITER, None) is None
    named = PLAIN_CHECKPOINT_WRITER.replace("FileSystemBased", "FileContextBased")
    spark.conf.set(CHECKPOINT_WRITER, named)
    try:
        load("named")
        assert spark.conf.get(CHECKPOINT_WRITER) == named
    finally:
        spark.conf.unset(CHECKPOINT_WRITER)
    assert used == [PLAIN_CHECKPOINT_WRITER, named]


def test_merges_wait_for_many_runs():
    merges = [0]
    for version in range(1, 2501):
        if merge_is_due(version, merges[-1]):
            merges.append(version)
    assert merges == [0, 1, 2, 3, 503, 1003, 1503, 2003]
