"""The states an event went through, each with the time for which it was the latest that the feed had delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.merge import dedup_events
from roadpulse.schemas import LOADED_COLUMNS

STATE_COLUMNS = LOADED_COLUMNS[1:]
RUN = ("fetched_at", "batch_id")


def event_states(cleaned: DataFrame) -> DataFrame:
    """One row per event and unbroken series of equal records: ``event_id, version_no, valid_from, valid_to, runs`` and the state.

    Each run counts with the record it alone would load. A state that comes back later is a new version, and runs without the event
    change nothing. ``valid_to`` is NULL for the state in force. A window holds an event's runs, not its records.
    """
    records = dedup_events(cleaned, (), ("event_id", *RUN)).select("event_id", *RUN, F.struct(*STATE_COLUMNS).alias("state"))
    in_order = Window.partitionBy("event_id").orderBy(*RUN)
    is_new = (F.row_number().over(in_order) == 1) | ~F.col("state").eqNullSafe(F.lag("state").over(in_order))
    numbered = records.withColumn("is_new", is_new.cast("long")).withColumn("version_no", F.sum("is_new").over(in_order))
    versions = numbered.groupBy("event_id", "version_no").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("runs"), F.first("state").alias("state")
    )
    following = F.lead("valid_from").over(Window.partitionBy("event_id").orderBy("version_no"))
    return versions.select("event_id", "version_no", "valid_from", following.alias("valid_to"), "runs", "state.*")


def events_as_of(states: DataFrame, moment: str) -> DataFrame:
    """The loaded columns of every event known at ``moment``, as the feed had last delivered them."""
    at = F.lit(moment).cast("timestamp_ntz")
    return states.where((F.col("valid_from") <= at) & F.coalesce(F.col("valid_to") > at, F.lit(True))).select(*LOADED_COLUMNS)
