"""Filters reach the Parquet scan and narrow queries read only the columns they use."""

from __future__ import annotations

from roadpulse.plans import feed
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_filter_pushes_time_and_state(spark):
    plan = _plan(feed.search_filter(spark, data_dir("sf0.01")))
    assert "PushedFilters" in plan and "creation" in plan.split("PushedFilters")[1] and "state" in plan.split("PushedFilters")[1]


def test_unmatched_closed_filter_pushes_close_time_and_tmc(spark):
    plan = _plan(feed.unmatched_closed_filter(spark, data_dir("sf0.01")))
    pushed = plan.split("PushedFilters")[1].split("]")[0]
    assert "close_time" in pushed and "tmc" in pushed


def test_watermark_reads_one_column(spark):
    plan = _plan(feed.creation_watermark(spark, data_dir("sf0.01")))
    schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert schema == "struct<creation:timestamp_ntz"
