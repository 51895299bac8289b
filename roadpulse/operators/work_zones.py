"""Accidents on road segments while construction is open there, compared with other times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def work_zone_accident_rates(loaded: DataFrame, road_segments: DataFrame, start: str, end: str) -> DataFrame:
    """Per road class: hours with and without open construction, accidents in both, and the ratio of their rates.

    Only segments under work at some time from ``start`` to before ``end`` count. Construction without a close time stays open. Work
    is cut at month ends, so a window never holds more than one segment's events of one month.
    """
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    events = loaded.where(F.col("tmc").isNotNull() & F.col("creation").isNotNull())
    work = events.where(F.col("event_category") == "construction").select(
        "tmc", F.greatest("creation", first).alias("from"), F.least(F.coalesce("close_time", last), last).alias("to")
    )
    starts = [F.date_trunc("month", c).cast("timestamp_ntz") for c in ("from", "to")]
    months = F.explode(F.sequence(*starts, F.expr("interval 1 month")))
    work = work.where(F.col("to") > F.col("from")).select("*", months.alias("month")).select(
        "tmc",
        "month",
        F.greatest("from", "month").alias("from"),
        F.least(F.col("to"), F.col("month") + F.expr("interval 1 month")).alias("to"),
    )
    accidents = events.where((F.col("event_category") == "accident") & (F.col("creation") >= first) & (F.col("creation") < last))
    accidents = accidents.select("tmc", F.date_trunc("month", "creation").cast("timestamp_ntz").alias("month"), F.col("creation").alias("from"))

    # An accident has no end. Work that begins at the same moment comes first, as it is open then.
    both = work.unionByName(accidents, allowMissingColumns=True)
    earlier = Window.partitionBy("tmc", "month").orderBy("from", F.col("to").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("to").over(earlier), F.col("from"))
    accident, until = F.col("to").isNull(), F.greatest("from", "reached")
    segments = (
        both.withColumn("reached", reached)
        .groupBy("tmc")
        .agg(
            F.sum(F.greatest(F.timestamp_diff("MICROSECOND", until, F.col("to")), F.lit(0))).alias("open"),
            F.count_if(accident & (F.col("reached") > F.col("from"))).alias("inside"),
            F.count_if(accident).alias("accidents"),
        )
        .where(F.col("open") > 0)
    )
    classes = road_segments.groupBy("tmc").agg(F.max("frc").alias("frc"))
    period = F.timestamp_diff("MICROSECOND", first, last)
    rates = segments.join(classes, "tmc", "left").groupBy("frc").agg(
        F.count(F.lit(1)).alias("segments"),
        (F.sum("open") / 3.6e9).alias("work_hours"),
        (F.sum(period - F.col("open")) / 3.6e9).alias("other_hours"),
        F.sum("inside").alias("work_accidents"),
        F.sum(F.col("accidents") - F.col("inside")).alias("other_accidents"),
    )
    other_rate = F.try_divide("other_accidents", "other_hours")
    return rates.withColumn("rate_ratio", F.try_divide(F.col("work_accidents") / F.col("work_hours"), other_rate))
