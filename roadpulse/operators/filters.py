"""Row filters of the event table. All are plain predicates, so Parquet scans receive them as pushed filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def search_filter(events: DataFrame, start: str, end: str, states: Iterable[str]) -> DataFrame:
    """Events whose start lies in [start, end + 1 second) and whose state is one of ``states`` exactly.

    Request bounds are whole seconds, so the extra second keeps fractional starts within the
    last second of the range.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND")
    return events.where((F.col("creation") >= lo) & (F.col("creation") < hi) & F.col("state").isin(list(states)))


def unmatched_closed(events: DataFrame, since: str = "1900-01-01 00:00:00") -> DataFrame:
    """Events closed at or after ``since`` that have no road code yet; open events never qualify."""
    return events.where((F.col("close_time") >= F.lit(since).cast("timestamp_ntz")) & F.col("tmc").isNull())


def equals(wanted: dict[str, str]) -> Column:
    """Whether the named columns hold exactly the given values; an empty value restricts nothing."""
    condition = F.lit(True)
    for column, value in wanted.items():
        if value:
            condition = condition & F.coalesce(F.col(column) == value, F.lit(False))
    return condition
