"""The event-search service through a stub that answers from recorded calls: jobs, retries, filters and the stream."""

from __future__ import annotations

import json
import sqlite3
from functools import cache

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse.plans import fetch, tables
from roadpulse.session import new_work_dir
from roadpulse.sources.event_search import EventSearchDataSource, call_windows, scan_windows
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

D = "sf0.01"


@cache
def _answers(path):
    calls = pq.read_table(path).to_pylist()
    calls.sort(key=lambda c: (c["received_at"], c["recording_id"]))
    return {(c["endpoint"], c["window_start"], c["window_end"]): (c["status"], c["body"]) for c in calls}


class Replay:
    """Answers as the newest recorded call did; bounds that were never recorded can't be reached."""

    def __init__(self, options):
        self.path = options["recorded"]

    def post(self, url, body):
        key = ("history" if "eventCategoryIds" in body else "live", body["startDateTime"], body["endDateTime"])
        if key not in _answers(self.path):
            raise ConnectionError(key)
        return _answers(self.path)[key]


class Logged:
    """Logs each request in a database file. The first call for a window is refused; then it holds an event per whole hour."""

    def __init__(self, options):
        self.log = options["log"]

    def post(self, url, body):
        with sqlite3.connect(self.log, timeout=60) as db:
            db.execute("CREATE TABLE IF NOT EXISTS calls (start, body)")
            first = db.execute("SELECT count(*) FROM calls WHERE start = ?", [body["startDateTime"]]).fetchone()[0] == 0
            db.execute("INSERT INTO calls VALUES (?, ?)", [body["startDateTime"], json.dumps(body)])
        if first:
            return 503, "busy"
        hours = pd.date_range(body["startDateTime"], body["endDateTime"], freq="s").strftime("%Y-%m-%d %H:%M:%S")
        hours = [h[:13] for h in hours if h.endswith("00:00")]
        # Made-up events; the service compares without regard to case.
        return 200, json.dumps({"list": [{"id": h, "county": ["Kings", "kings"][int(h[-1]) % 2]} for h in hours]})


@pytest.fixture
def stub():
    return {"transport": f"{__name__}:Replay", "recorded": f"{data_dir(D)}/service_recordings.parquet", "attempts": "1"}


@pytest.fixture
def logged(tmp_path):
    return {"transport": f"{__name__}:Logged", "log": str(tmp_path / "calls.db"), "pause": "0"}


def requests(options):
    with sqlite3.connect(options["log"]) as db:
        return [json.loads(body) for (body,) in db.execute("SELECT body FROM calls")]


def test_loading_from_the_service_equals_the_replay(spark, stub):
    d = data_dir(D)
    inputs = [t(spark, d) for t in (tables.stored_events, tables.event_types, tables.road_segments)]
    result, report = fetch.load_from_service(tables.fetch_ranges(spark, d), *inputs, new_work_dir(spark, "events"), **stub)
    assert_same_rows(rows_of_spark(result.table), rows_of_spark(fetch.fetch_load_match_job(spark, d)), "load")
    assert report.fetched.count() > 0

    months = tables.reload_months(spark, d)
    result, _ = fetch.reload_months_from_service(months, *inputs, new_work_dir(spark, "events"), **stub)
    assert_same_rows(rows_of_spark(result.table), rows_of_spark(fetch.fetch_months_reload_job(spark, d)), "months")


DAYS = [("2018-01-01 00:00:00", "2018-01-01 23:59:59"), ("2018-01-02 00:00:00", "2018-01-02 23:59:59"), ("2018-01-03 00:00:00", "2018-01-03 01:59:59")]


def test_calls_are_repeated_and_kept_whatever_their_status(spark, logged):
    calls = call_windows(spark, "live", DAYS, parallel="2", **logged)
    assert calls.rdd.getNumPartitions() == 2
    rows = {r.recording_id: r for r in calls.collect()}
    assert [(rows[n].window_start, rows[n].window_end, rows[n].status) for n in range(3)] == [(*day, 200) for day in DAYS]
    assert len(requests(logged)) == 6
    failed = call_windows(spark, "live", [("2018-01-04 00:00:00", "2018-01-04 23:59:59")], attempts="1", **logged).first()
    assert (failed.status, failed.body) == (503, "busy")


def test_filters_reach_the_request_and_hold_exactly(spark, logged):
    found = scan_windows(spark, "live", DAYS[:1], **logged)
    wanted = (F.col("county") == "Kings") & (F.col("direction").isNull())
    assert found.where(wanted).count() == 12
    assert {r["county"] for r in requests(logged)} == {"Kings"}
    names = {"eventType": "Accident", "FromCity": "Albany", "facility": "I-87", "direction": "North", "county": "Kings"}
    condition = F.lit(True)
    for field, value in names.items():
        condition = condition & (F.col(field) == value)
    assert found.where(condition).count() == 0
    body = requests(logged)[-1]
    assert [body[k] for k in ("eventType", "city", "facility", "direction", "county")] == [*names.values()]


def test_a_restarted_stream_neither_loses_nor_repeats_events(spark, logged, tmp_path):
    spark.dataSource.register(EventSearchDataSource)

    def run(until):
        events = spark.readStream.format("event_search").options(endpoint="live", since="2018-01-01 05:00:00", until=until, hours="6", **logged).load()
        sink = events.select("id").writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
        query = sink.trigger(availableNow=True).start(str(tmp_path / "events"))
        query.awaitTermination()
        return sorted(r.id for r in spark.read.schema("id string").parquet(str(tmp_path / "events")).collect())

    hours = [f"2018-01-{day:02} {hour:02}" for day in (1, 2) for hour in range(24)]
    assert run("2018-01-01 17:30:00") == hours[5:18]
    assert run("2018-01-01 17:30:00") == hours[5:18]
    assert run("2018-01-02 03:00:00") == hours[5:27]
