"""Secondary accidents on made-up events of one busy place."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse.operators.secondary import secondary_accidents


def test_pairs_are_counted_without_sorting_them(spark):
    minute = F.expr("timestamp_ntz'2018-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, cast(id div 2 AS int), 0)")
    loaded = spark.range(40).select(
        F.format_string("EV%02d", "id").alias("event_id"),
        F.lit("accident").alias("event_category"),
        F.lit("I-1").alias("facility"),
        minute.alias("creation"),
        F.lit(None).cast("timestamp_ntz").alias("close_time"),
        F.struct(F.lit(-73.9).alias("x"), F.lit(40.7).alias("y")).alias("point_geom"),
    )
    found = secondary_accidents(loaded)
    counting = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "partial_count(1)" in line]
    assert counting and all("HashAggregate" in line for line in counting)
    # Two events begin each minute; of the two before an accident, the smaller id is named.
    got = {(r.event_id, r.primary_event_id, r.minutes_after, r.open_events) for r in found.collect()}
    assert got == {(f"EV{n:02}", f"EV{n // 2 * 2 - 2:02}", 1.0, n // 2 * 2) for n in range(2, 40)}
