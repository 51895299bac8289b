"""Laws of the load and the window generator: idempotent loads, unique keys, stored codes kept,
and month windows that tile their requested range."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F
from roadpulse.plans import tables
from roadpulse.plans.load import load_and_match
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def test_load_is_idempotent_and_keeps_codes(spark, tmp_path):
    d = data_dir("odd")
    raw, stored = tables.raw_events(spark, d), tables.stored_events(spark, d)
    taxonomy, roads = tables.event_types(spark, d), tables.road_segments(spark, d)
    once = load_and_match(raw, stored, taxonomy, roads, str(tmp_path / "a")).table
    twice = load_and_match(raw, once, taxonomy, roads, str(tmp_path / "b")).table
    assert rows_of_spark(once) == rows_of_spark(twice)
    assert once.count() == once.select("event_id").distinct().count()
    kept = stored.where(F.col("tmc").isNotNull()).select("event_id", F.col("tmc").alias("before"))
    changed = kept.join(once, "event_id").where(F.col("before") != F.col("tmc")).count()
    assert changed == 0


_instants = st.datetimes(min_value=dt.datetime(2016, 1, 1), max_value=dt.datetime(2020, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)


def _request_text(t: dt.datetime) -> str:
    """Unpadded month and day, as requests may write them."""
    return f"{t.year}-{t.month}-{t.day} {t:%H:%M:%S}"
