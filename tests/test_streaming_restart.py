"""A continuous load stopped between runs and restarted from its checkpoint neither loses nor
repeats a run: the final table equals one batch load of the same runs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadpulse.operators.reports import segment_event_counts
from roadpulse.operators.spatial import MatchParams
from roadpulse.plans import tables
from roadpulse.plans.load import load_and_match
from roadpulse.streaming import event_load
from roadpulse.streaming.event_load import current_segment_counts, current_table, start_event_stream
from tests.compare import rows_of_spark
from tests.conftest import data_dir

RUNS = 6


def _land(raw, batch_ids, staging, landing, first_no):
    os.makedirs(landing, exist_ok=True)
    for i, b in enumerate(batch_ids):
        out = os.path.join(staging, f"run{first_no + i}")
        raw.where(F.col("batch_id") == b).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        dst = os.path.join(landing, f"run-{first_no + i:04d}.parquet")
        os.rename(os.path.join(out, part), dst)
        stamp = 1_600_000_000 + 10 * (first_no + i)
        os.utime(dst, (stamp, stamp))


def _stop_at_third(real):
    calls = []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return real(*args)

    return stopping


def test_restart_equals_batch(spark, tmp_path, monkeypatch):
    d = data_dir("odd")
    raw_all = tables.raw_events(spark, d)
    order = raw_all.select("batch_id", "fetched_at").distinct().orderBy("fetched_at", "batch_id").limit(RUNS).collect()
    ids = [r.batch_id for r in order]
    raw = raw_all.where(F.col("batch_id").isin(ids))
    stored, taxonomy, roads = tables.stored_events(spark, d), tables.event_types(spark, d), tables.road_segments(spark, d)
    landing, staging, state = str(tmp_path / "landing"), str(tmp_path / "staging"), str(tmp_path / "state")

    _land(raw, ids[:3], staging, landing, 0)
    # Stopped after the third run's table was written and before its counts were.
    with monkeypatch.context() as stop:
        stop.setattr(event_load, "_counts_after", _stop_at_third(event_load._counts_after))
        q = start_event_stream(spark, landing, stored, taxonomy, roads, state, compact_every=2)
        with pytest.raises(StreamingQueryException):
            q.awaitTermination()
    _land(raw, ids[3:], staging, landing, 3)
    q = start_event_stream(spark, landing, stored, taxonomy, roads, state, compact_every=2)
    q.awaitTermination()
    assert q.exception() is None

    batch = load_and_match(raw, stored, taxonomy, roads, str(tmp_path / "batch"), MatchParams()).table
    assert rows_of_spark(current_table(spark, state)) == rows_of_spark(batch)
    assert rows_of_spark(current_segment_counts(spark, state)) == rows_of_spark(segment_event_counts(batch))
