"""Column lists and types of the feed records and of the keyed event table."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen fields of a delivered event record, in feed spelling (keys are case-sensitive),
# paired with the event-table column each one becomes.
FEED_TO_TABLE = (
    ("id", "event_id"),
    ("eventType", "event_type"),
    ("facility", "facility"),
    ("startDateTime", "creation"),
    ("lastUpdate", "open_time"),
    ("manualCloseDate", "close_time"),
    ("eventDuration", "duration"),
    ("summaryDescription", "description"),
    ("FromCity", "from_city"),
    ("county", "from_count"),
    ("ToCity", "to_city"),
    ("state", "state"),
    ("PrimaryMarker", "from_mile_marker"),
    ("secondaryMarker", "to_mile_marker"),
    ("pointLAT", "latitude"),
    ("pointLON", "longitude"),
)

FEED_FIELDS = tuple(feed for feed, _ in FEED_TO_TABLE)

# Feed fields holding a time, and those holding a decimal number.
FEED_TIME_FIELDS = ("startDateTime", "lastUpdate", "manualCloseDate")
FEED_NUMBER_FIELDS = ("PrimaryMarker", "secondaryMarker", "pointLAT", "pointLON")

TIME_COLUMNS = ("creation", "open_time", "close_time")
NUMBER_COLUMNS = ("from_mile_marker", "to_mile_marker", "latitude", "longitude")

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

EVENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("creation", T.TimestampNTZType()),
        T.StructField("open_time", T.TimestampNTZType()),
        T.StructField("close_time", T.TimestampNTZType()),
        T.StructField("duration", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("from_city", T.StringType()),
        T.StructField("from_count", T.StringType()),
        T.StructField("to_city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("from_mile_marker", T.DoubleType()),
        T.StructField("to_mile_marker", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("event_category", T.StringType()),
        T.StructField("point_geom", POINT_TYPE),
        T.StructField("tmc", T.StringType()),
    ]
)

EVENT_COLUMNS = tuple(f.name for f in EVENT_TABLE_SCHEMA.fields)

# The eighteen columns a load writes; tmc is written only by road matching.
LOADED_COLUMNS = EVENT_COLUMNS[:-1]

# The seventeen columns of the bulk-load text form (point_geom and tmc are derived).
TSV_COLUMNS = EVENT_COLUMNS[:17]

# Raw feed record as stored after delivery: every feed field is text, plus run bookkeeping.
RAW_EVENT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in FEED_FIELDS]
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

FEED_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])
