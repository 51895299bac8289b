"""What jobs report beside their result, saved files, and the size check before a broadcast."""

from __future__ import annotations

import pytest

from roadpulse.functions.sizing import is_small, materialize
from roadpulse.operators.clean import record_is_bad
from roadpulse.plans import feed, tables
from roadpulse.plans.file_load import load_saved_files
from roadpulse.session import new_work_dir
from tests.conftest import data_dir


def test_bad_ranges_and_months_are_reported(spark, tmp_path):
    d = data_dir("odd")
    good = {r.range_id for r in feed.month_windows(spark, d, str(tmp_path / "ranges")).collect()}
    bad = {r.range_id for r in spark.read.parquet(str(tmp_path / "ranges")).collect()}
    assert bad and good | bad == {r.range_id for r in tables.fetch_ranges(spark, d).collect()}
    feed.backfill_windows(spark, d, str(tmp_path / "months"))
    months = [(r.entry_id, r.month) for r in spark.read.parquet(str(tmp_path / "months")).collect()]
    assert sorted(months, key=str) == sorted(
        ((r.entry_id, r.month) for r in tables.reload_months(spark, d).collect() if r.month not in range(1, 13)), key=str
    )


def test_rejected_runs_are_reported_with_their_records(spark, tmp_path):
    d = data_dir("odd")
    raw = tables.raw_events(spark, d)
    runs = feed.batch_validation(spark, d, str(tmp_path / "quarantine"))
    rejected = {r.batch_id: (r.records, r.bad_records) for r in runs.where("not accepted").collect()}
    kept = spark.read.parquet(str(tmp_path / "quarantine")).groupBy("batch_id").agg({"*": "count", "bad": "count"})
    assert rejected and {r[0]: r[1] for r in kept.select("batch_id", "count(1)").collect()} == {b: n for b, (n, _) in rejected.items()}
    cleaned = feed.clean_raw_events(spark, d, str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "bad")).count() == raw.where(record_is_bad()).count()
    assert not rejected.keys() & {r.batch_id for r in cleaned.select("batch_id").distinct().collect()}


def test_saved_files_are_loaded_from_a_folder(spark, tmp_path):
    # Made-up response files: a list of two events, and a body without a list.
    (tmp_path / "a.json").write_text('{"list": [{"id": "EVa", "state": "NY"}, {"id": "EVb"}]}')
    (tmp_path / "b.json").write_text('{"error": "busy"}')
    stored = tables.stored_events(spark, data_dir("sf0.001"))
    table, rejected = load_saved_files(spark, f"{tmp_path}/*.json", stored, new_work_dir(spark, "events"))
    assert {r.event_id for r in table.collect()} == {r.event_id for r in stored.collect()} | {"EVa", "EVb"}
    assert [r.reason for r in rejected.collect()] == ["missing_key"]


@pytest.mark.parametrize("column", ["sequence(1, 100000)", "array(repeat('x', 400000))", "map(1, repeat('x', 400000))", "named_struct('a', repeat('x', 400000))", "cast(repeat('x', 400000) as binary)"])
def test_wide_values_count_in_the_size_check(spark, column):
    wide = materialize(spark.range(20).selectExpr("id", f"{column} as wide"))
    assert not is_small(wide, max_bytes=8_000_000)
    assert is_small(wide, max_bytes=20_000_000)
    assert is_small(wide.select("id"), max_bytes=1000)
