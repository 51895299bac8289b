"""High-water marks of the event table and the bounds of load requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.parse import parse_request_bound

WATERMARK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def creation_watermark(stored: DataFrame) -> DataFrame:
    """One row: the newest ``creation`` as text, fraction dropped; NULL for an empty table.

    The next incremental fetch restarts inclusively from this value.
    """
    return stored.agg(F.date_format(F.max("creation"), WATERMARK_FORMAT).alias("watermark"))


def update_watermark(stored: DataFrame) -> DataFrame:
    """One row: the newest ``open_time`` as text; take it before a merge to use as a match-since bound."""
    return stored.agg(F.date_format(F.max("open_time"), WATERMARK_FORMAT).alias("watermark"))


def creation_watermark_value(stored: DataFrame) -> str | None:
    return creation_watermark(stored).first()["watermark"]


def load_request_bounds(fetch_ranges: DataFrame, stored: DataFrame) -> DataFrame:
    """Effective bounds of each load request.

    A missing start defaults to the stored creation watermark and a missing end to the request
    time truncated to the second. Bounds that do not parse, a needed but missing watermark, or a
    start after the end make the request invalid, with NULL bounds.
    """
    wm_text = creation_watermark_value(stored)
    wm = F.lit(wm_text).cast("timestamp_ntz") if wm_text is not None else F.lit(None).cast("timestamp_ntz")
    req = fetch_ranges.where(F.col("purpose") == "load").withColumn("_wm", wm)
    start_parsed = parse_request_bound("start_text")
    end_parsed = parse_request_bound("end_text")
    start = F.when(F.col("start_text").isNull(), F.col("_wm")).otherwise(start_parsed)
    end = F.when(F.col("end_text").isNull(), F.date_trunc("second", F.col("requested_at")).cast("timestamp_ntz")).otherwise(
        end_parsed
    )
    resolved = req.select("range_id", start.alias("_s"), end.alias("_e"))
    valid = F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_s") <= F.col("_e"))
    return resolved.select(
        "range_id",
        F.when(valid, F.col("_s")).alias("start"),
        F.when(valid, F.col("_e")).alias("end"),
        valid.alias("valid"),
    )
