"""Replayed fetches against plain Python over the recordings, and their loads against the reference SQL of a load."""

from __future__ import annotations

import calendar
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadpulse.plans import fetch
from tests.compare import duck_connection
from tests.conftest import data_dir

D = "sf0.01"


@pytest.fixture(scope="module")
def duck():
    return duck_connection(data_dir(D))


@pytest.fixture(scope="module")
def newest(duck):
    """(endpoint, start, end) -> (status, body) of the newest call."""
    calls = duck.execute(
        "SELECT endpoint, window_start, window_end, status, body FROM service_recordings ORDER BY received_at, recording_id"
    ).fetchall()
    return {(e, s, t): (status, body) for e, s, t, status, body in calls}


def test_an_answer_that_many_requests_share_is_parsed_once(spark):
    """Made-up requests for one range, and its answer."""
    asked = spark.range(40).selectExpr("id AS range_id", "'2018-01-01 00:00:00' AS window_start", "'2018-01-31 23:59:59' AS window_end")
    body = json.dumps({"data": [{"id": f"EV{n}"} for n in range(250)]})
    call = asked.limit(1).selectExpr("1L AS recording_id", "'history' AS endpoint", "window_start", "window_end", "now() AS received_at", "200 AS status")
    rows = fetch._fetched_rows(asked, call.withColumn("body", F.lit(body)), "history")
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()
    assert {(r.range_id, r.position, r.id) for r in rows.collect()} == {(n, p, f"EV{p}") for n in range(40) for p in range(250)}
