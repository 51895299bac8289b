"""Reports over the loaded event table: where, when and how long events happen.

All of them are grouped aggregates with map-side combining; no report sorts a whole group.
Top-k reports take the k rows first (a bounded per-task heap) and rank only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.quantiles import exact_median
from roadpulse.schemas import EVENT_COLUMNS


def minutes_between(start: str, end: str) -> Column:
    """Fractional minutes from ``start`` to ``end`` (both zoneless timestamps)."""
    micros = F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))
    return micros / F.lit(60_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return micros / F.lit(3_600_000_000.0)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def segment_event_counts(loaded: DataFrame) -> DataFrame:
    """Events per (road segment, category); unmatched rows are left out."""
    return (
        loaded.where(F.col("tmc").isNotNull())
        .groupBy("tmc", "event_category")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def monthly_category_counts(loaded: DataFrame) -> DataFrame:
    """Events, closed events and matched events per start month and category."""
    return loaded.groupBy(
        F.year("creation").alias("year"), F.month("creation").alias("month"), F.col("event_category")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("close_time").isNotNull()).alias("closed"),
        _count_if(F.col("tmc").isNotNull()).alias("matched"),
    )


def facility_event_counts(loaded: DataFrame) -> DataFrame:
    """Per facility: accident, construction and other counts, and the total."""
    cat = F.col("event_category")
    return loaded.groupBy("facility").agg(
        _count_if(cat == "accident").alias("accidents"),
        _count_if(cat == "construction").alias("construction"),
        _count_if(cat == "other").alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def county_category_counts(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("from_count", "state", "event_category").agg(
        F.count(F.lit(1)).alias("events"), _count_if(F.col("tmc").isNotNull()).alias("matched")
    )


def top_accident_segments(loaded: DataFrame, k: int = 20) -> DataFrame:
    """The k segments with the most accidents, ties by code in binary order, ranked from 1."""
    counts = (
        loaded.where((F.col("event_category") == "accident") & F.col("tmc").isNotNull())
        .groupBy("tmc")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )
    top = counts.orderBy(F.col("accidents").desc(), F.col("tmc").asc()).limit(k)
    order = Window.orderBy(F.col("accidents").desc(), F.col("tmc").asc())
    return top.select(F.row_number().over(order).alias("rank"), "tmc", "accidents")


def clearance_rows(loaded: DataFrame, strictly_after: bool = False) -> DataFrame:
    """Rows with a start and a close not before it, with ``minutes`` open."""
    ok = F.col("creation").isNotNull() & F.col("close_time").isNotNull()
    ok = ok & ((F.col("close_time") > F.col("creation")) if strictly_after else (F.col("close_time") >= F.col("creation")))
    return loaded.where(ok).withColumn("minutes", minutes_between("creation", "close_time"))


def clearance_time_by_category(loaded: DataFrame) -> DataFrame:
    """Per category: closed events, mean, exact median and longest time open, in minutes."""
    rows = clearance_rows(loaded).select("event_category", "minutes")
    stats = rows.groupBy("event_category").agg(
        F.count(F.lit(1)).alias("closed"),
        F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    med = exact_median(rows, ["event_category"], "minutes", bucket_width=1.0).withColumnRenamed(
        "median", "median_minutes"
    )
    joined = stats.join(med, stats["event_category"].eqNullSafe(med["event_category"]), "left")
    return joined.select(
        stats["event_category"], "closed", "avg_minutes", "median_minutes", "max_minutes"
    )


def approx_clearance_quantiles(loaded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: closed count and q50, q90, q99 of minutes open, each within 1/accuracy in rank."""
    rows = clearance_rows(loaded)
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("event_category").agg(F.count(F.lit(1)).alias("closed"), q.alias("_q")).select(
        "event_category",
        "closed",
        F.col("_q")[0].alias("q50"),
        F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"),
    )


def open_events_as_of(loaded: DataFrame, at: str) -> DataFrame:
    """Events open at instant ``at``, with hours open so far."""
    at_ts = F.lit(at).cast("timestamp_ntz")
    open_now = (F.col("creation") <= at_ts) & (F.col("close_time").isNull() | (F.col("close_time") > at_ts))
    return loaded.where(open_now).select(
        "event_id", "event_category", "facility", hours_between(F.col("creation"), at_ts).alias("hours_open")
    )


def hourly_weekday_profile(loaded: DataFrame) -> DataFrame:
    """Events per weekday (1 = Sunday) and hour of start, per category."""
    return (
        loaded.where(F.col("creation").isNotNull())
        .groupBy(F.dayofweek("creation").alias("weekday"), F.hour("creation").alias("hour"), "event_category")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def segment_events_per_mile(loaded: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Every network code with its length, its loaded events and events per mile."""
    miles = road_segments.groupBy("tmc").agg(F.max("miles").alias("miles"))
    counts = loaded.where(F.col("tmc").isNotNull()).groupBy("tmc").agg(F.count(F.lit(1)).alias("events"))
    joined = miles.join(counts, "tmc", "left").withColumn("events", F.coalesce("events", F.lit(0)).cast("long"))
    per_mile = F.when(F.col("miles").isNull() | (F.col("miles") == 0), F.lit(None).cast("double")).otherwise(
        F.col("events") / F.col("miles")
    )
    return joined.select("tmc", "miles", "events", per_mile.alias("events_per_mile"))


def load_change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Events that are new in ``after`` or differ from ``before``: ``event_id, change, changed_columns, reopened``.

    Values compare exactly, NULL being equal to NULL only. An added event lists its columns that are not NULL.
    """
    columns = [c for c in EVENT_COLUMNS if c != "event_id"]
    old = before.select("event_id", F.struct(*columns).alias("old"))
    both = after.select("event_id", F.struct(*columns).alias("new")).join(old, "event_id", "left")
    differing = F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns])
    added = F.col("old").isNull()
    report = both.select(
        "event_id",
        F.when(added, "added").otherwise("changed").alias("change"),
        F.array_compact(differing).alias("changed_columns"),
        (F.col("old.close_time").isNotNull() & F.col("new.close_time").isNull()).alias("reopened"),
    )
    return report.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def segment_disruption_hours(loaded: DataFrame, until: str) -> DataFrame:
    """Hours per segment and month in which some event was open, overlaps counted once, and how many events were.

    An event without a close time, or with a later one, counts as open to ``until``. Each event is cut at month ends, so a
    window never holds more than one segment's events of one month.
    """
    end = F.least(F.coalesce("close_time", F.lit(until).cast("timestamp_ntz")), F.lit(until).cast("timestamp_ntz"))
    spans = loaded.where(F.col("tmc").isNotNull()).select("tmc", F.col("creation").alias("from"), end.alias("to"))
    first = F.date_trunc("month", "from").cast("timestamp_ntz")
    months = F.explode(F.sequence(first, F.date_trunc("month", "to").cast("timestamp_ntz"), F.expr("interval 1 month")))
    cut = spans.where(F.col("to") > F.col("from")).select("*", months.alias("month"))
    cut = cut.select(
        "tmc",
        "month",
        F.greatest("from", "month").alias("from"),
        F.least(F.col("to"), F.col("month") + F.expr("interval 1 month")).alias("to"),
    ).where(F.col("to") > F.col("from"))
    earlier = Window.partitionBy("tmc", "month").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("from"), F.coalesce(F.max("to").over(earlier), F.col("from")))
    micros = F.greatest(F.timestamp_diff("MICROSECOND", fresh, F.col("to")), F.lit(0))
    return (
        cut.select("tmc", "month", micros.alias("open"))
        .groupBy("tmc", F.year("month").alias("year"), F.month("month").alias("month"))
        .agg((F.sum("open") / 3.6e9).alias("hours"), F.count(F.lit(1)).alias("events"))
    )
