"""Secondary accidents: those that happen near an earlier event of the same road that is still open.

Accidents and events meet in an equi-join on the road, the calendar month and a grid cell. An event lies in one cell
and in every month in which it is open; an accident lies in one month and looks into every cell that its
search circle can touch. A pair so meets once, and a busy road is spread over as many keys as it has cells and months.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.reports import minutes_between

EARTH_RADIUS_M = 6_371_008.8
TWO_MILES_M = 3_218.688
CELL_DEG = 0.05
_AROUND = round(360 / CELL_DEG)
"""Cells around the globe: the ones beside 180 degrees are neighbours."""


def great_circle_metres(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Distance over the ground between two points in degrees, by the haversine formula."""
    lat1, lat2 = F.radians(y1), F.radians(y2)
    half_lat, half_lon = F.sin((lat1 - lat2) / 2), F.sin((F.radians(x1) - F.radians(x2)) / 2)
    chord = F.sqrt(half_lat * half_lat + F.cos(lat1) * F.cos(lat2) * half_lon * half_lon)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), chord))


def _cells(low: Column, high: Column) -> Column:
    return F.sequence(F.floor(low / CELL_DEG), F.floor(high / CELL_DEG))


def secondary_accidents(loaded: DataFrame, radius_m: float = TWO_MILES_M) -> DataFrame:
    """Accidents that began within ``radius_m`` of an earlier event still open on the same road, one row each.

    Columns: ``event_id, primary_event_id, primary_category, minutes_after, metres, open_events``. The primary event is the
    one that began last, the smallest id among equals; ``open_events`` counts all of them. Events without a start, a
    road name or a point take no part.
    """
    placed = loaded.where("creation is not null and facility is not null and point_geom is not null").select(
        "event_id", "event_category", "facility", "creation", "close_time", F.col("point_geom.x").alias("x"), F.col("point_geom.y").alias("y")
    )
    accidents = placed.where(F.col("event_category") == "accident")
    newest = F.lit(accidents.agg(F.max("creation")).first()[0]).cast("timestamp_ntz")

    # A little wider than the circle, so that rounding can't lose a cell; near a pole every longitude is near.
    reach = math.degrees(radius_m / EARTH_RADIUS_M) * 1.001
    wide = F.when(F.abs("y") < 89, reach / F.cos(F.radians(F.abs("y") + reach))).otherwise(180.0)
    columns = F.array_distinct(F.transform(_cells(F.col("x") - wide, F.col("x") + wide), lambda c: F.pmod(c, F.lit(_AROUND))))
    month = F.date_trunc("month", "creation").cast("date")
    searching = (
        accidents.select("event_id", "facility", "creation", "x", "y", month.alias("month"), F.explode(columns).alias("column"))
        .withColumn("row", F.explode(_cells(F.col("y") - reach, F.col("y") + reach)))
        .alias("a")
    )

    open_until = F.least(F.coalesce("close_time", newest), newest)
    months = F.sequence(month, F.date_trunc("month", open_until).cast("date"), F.expr("interval 1 month"))
    earlier = (
        placed.where(open_until > F.col("creation"))
        .select("facility", "creation", "close_time", "x", "y", F.explode(months).alias("month"))
        .withColumn("column", F.pmod(F.floor(F.col("x") / CELL_DEG), F.lit(_AROUND)))
        .withColumn("row", F.floor(F.col("y") / CELL_DEG))
        .alias("e")
    )
    meet = [F.col(f"a.{c}") == F.col(f"e.{c}") for c in ("facility", "month", "column", "row")]
    still_open = F.col("e.close_time").isNull() | (F.col("e.close_time") > F.col("a.creation"))
    metres = great_circle_metres(F.col("a.x"), F.col("a.y"), F.col("e.x"), F.col("e.y"))
    near = great_circle_metres(F.col("a.x"), F.col("a.y"), F.col("e.x"), F.col("e.y"))
    # Only numbers are kept per accident here, so its pairs, which can be very many, are counted as they arrive and never sorted.
    found = (
        searching.join(earlier, [*meet, F.col("e.creation") < F.col("a.creation"), still_open, near <= radius_m])
        .groupBy(*[F.col(f"a.{c}") for c in ("event_id", "facility", "creation", "x", "y")])
        .agg(F.max("e.creation").alias("latest"), F.count(F.lit(1)).alias("open_events"))
        .alias("a")
    )
    # The events that began at that very time say which one it was.
    began = [F.col("a.facility") == F.col("e.facility"), F.col("a.latest") == F.col("e.creation")]
    candidate = F.struct(
        minutes_between("e.creation", "a.creation").alias("minutes_after"),
        F.col("e.event_id").alias("primary_event_id"),
        F.col("e.event_category").alias("primary_category"),
        near.alias("metres"),
    )
    primary = (
        found.join(placed.alias("e"), [*began, still_open, near <= radius_m])
        .groupBy("a.event_id", "a.creation", "a.facility", "a.x", "a.y", "a.open_events")
        .agg(F.min(candidate).alias("p"))
    )
    named = primary.groupBy("event_id").agg(F.min("p").alias("p"), F.sum("open_events").alias("open_events"))
    return named.select("event_id", "p.primary_event_id", "p.primary_category", "p.minutes_after", "p.metres", "open_events")
