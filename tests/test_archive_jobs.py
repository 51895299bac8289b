"""Compacted and searched archives against Python over the responses; event states as of a moment; reports of a rematch."""

from __future__ import annotations

import glob
import gzip
import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import states
from roadpulse.plans import feed, spatial, tables
from roadpulse.schemas import LOADED_COLUMNS
from roadpulse.session import new_work_dir
from tests.compare import rows_of_spark
from tests.conftest import data_dir

FIELDS = ("id", "startDateTime", "lastUpdate", "state", "eventType", "county", "FromCity", "facility", "eventStatus", "organizationName")


def _time(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?", text or ""):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_the_last_states_are_what_a_load_keeps_and_earlier_ones_what_it_kept_then(spark):
    d = data_dir("sf0.01")
    history = feed.event_state_history_job(spark, d)
    assert rows_of_spark(states.events_as_of(history, "2030-01-01 00:00:00")) == rows_of_spark(feed.dedup_events(spark, d).select(*LOADED_COLUMNS))
    raw = tables.raw_events(spark, d)
    moment = sorted(r.fetched_at for r in raw.select("fetched_at").distinct().collect())[10]
    cleaned = feed.clean_raw_events(spark, d).where(F.col("fetched_at") <= F.lit(moment))
    assert rows_of_spark(states.events_as_of(history, str(moment))) == rows_of_spark(feed.merge.dedup_events(cleaned).select(*LOADED_COLUMNS))


def test_rematch_reports_changed_codes_and_leaves_none_stale(spark):
    d = data_dir("sf0.001")
    stored, roads = tables.stored_events(spark, d), tables.road_segments(spark, d)
    table, changed = spatial.rematch_network(stored, roads, new_work_dir(spark, "network"))
    before, after = ({r.event_id: r.tmc for r in t.collect()} for t in (stored, table))
    assert {r.event_id: (r.before, r.after) for r in changed.collect()} == {e: (before[e], after[e]) for e in after if before[e] != after[e]}
    again, changed = spatial.rematch_network(table, roads, new_work_dir(spark, "network"))
    assert changed.count() == 0
    assert rows_of_spark(again) == rows_of_spark(table)
