"""The incremental run from requests to table, and the reports on what a load changed."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import reports, spatial
from roadpulse.plans import fetch, tables
from roadpulse.plans.load import load_and_match_job
from roadpulse.schemas import EVENT_COLUMNS
from roadpulse.session import new_work_dir
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def loaded(spark):
    return load_and_match_job(spark, data_dir("sf0.001"))


def test_requests_are_fetched_loaded_and_reported(spark):
    d = data_dir("sf0.01")
    stored = tables.stored_events(spark, d)
    inputs = (tables.event_types(spark, d), tables.road_segments(spark, d), new_work_dir(spark, "events"))
    recordings = tables.service_recordings(spark, d)
    # A made-up request for a day that doesn't exist.
    impossible = spark.range(1).selectExpr("-1L as range_id", "'load' as purpose", "'2018-2-30 00:00:00' as start_text")
    ranges = tables.fetch_ranges(spark, d).unionByName(impossible, allowMissingColumns=True)
    result, report = fetch.fetch_load_match(ranges, recordings, stored, *inputs)
    requests = ranges.where("purpose = 'load'").count()
    assert report.invalid.count() + report.failed.count() + report.fetched.count() == requests
    assert -1 in {r.range_id for r in report.invalid.collect()} and report.fetched.agg(F.sum("records")).first()[0] > 0
    kept = stored.where("tmc is not null").select("event_id", "tmc")
    assert kept.exceptAll(result.table.select("event_id", "tmc")).count() == 0
    known = ranges.where("start_text is not null or purpose <> 'load'")
    once, _ = fetch.fetch_load_match(known, recordings, stored, *inputs)
    twice, _ = fetch.fetch_load_match(known, recordings, once.table, *inputs)
    assert reports.load_change_report(once.table, twice.table).count() == 0


def test_change_report_names_the_differing_columns(spark, loaded):
    before = tables.stored_events(spark, data_dir("sf0.001"))
    old = {r.event_id: r for r in before.collect()}
    expected = {}
    for row in loaded.collect():
        was = old.get(row.event_id)
        columns = [c for c in EVENT_COLUMNS if c != "event_id" and row[c] != (was[c] if was else None)]
        if columns or not was:
            reopened = bool(was and was.close_time and not row.close_time)
            expected[row.event_id] = ("changed" if was else "added", columns, reopened)
    found = {r.event_id: (r.change, r.changed_columns, r.reopened) for r in reports.load_change_report(before, loaded).collect()}
    assert found == expected


def test_disruption_hours_count_overlaps_once(spark, loaded):
    until = dt.datetime(2019, 1, 1)
    spans = defaultdict(list)
    for r in loaded.where("tmc is not null and creation is not null").collect():
        start, end = r.creation, min(r.close_time or until, until)
        while start < end:
            following = (start.replace(day=1, hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=32)).replace(day=1)
            spans[r.tmc, start.year, start.month].append((start, min(end, following)))
            start = following
    expected = {}
    for key, own in spans.items():
        total, reached = dt.timedelta(), dt.datetime.min
        for start, end in sorted(own):
            total += max(dt.timedelta(), end - max(start, reached))
            reached = max(reached, end)
        expected[key] = (pytest.approx(total.total_seconds() / 3600), len(own))
    found = {(r.tmc, r.year, r.month): (r.hours, r.events) for r in reports.segment_disruption_hours(loaded, str(until)).collect()}
    assert found == expected


def test_matching_a_filtered_network_gives_its_codes_only(spark):
    d = data_dir("sf0.001")
    events, roads = tables.stored_events(spark, d), tables.road_segments(spark, d)
    spatial.nearest_segment_join(events, roads).count()
    northbound = roads.where(F.col("tmc").contains("-"))
    found = spatial.nearest_segment_join(events, northbound)
    assert found.count() > 0 and found.where(~F.col("tmc").contains("-")).count() == 0
