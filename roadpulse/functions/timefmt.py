"""The three text forms of an instant that the jobs exchange.

- dash: ``yyyy-MM-dd HH:mm:ss`` (watermarks, window bounds)
- slash: ``yyyy/MM/dd HH:mm:ss`` (what the service accepts as a start time)
- stamp: ``yyyyMMdd'T'HHmmss`` (archive and snapshot names)

Formatting drops fractions of a second; parsing is strict and returns NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.parse import col_of

DASH = "yyyy-MM-dd HH:mm:ss"
SLASH = "yyyy/MM/dd HH:mm:ss"
STAMP = "yyyyMMdd'T'HHmmss"


def format_ts(c: str | Column, fmt: str) -> Column:
    return F.date_format(col_of(c), fmt)


def parse_ts(c: str | Column, fmt: str) -> Column:
    """Text in ``fmt`` as TIMESTAMP_NTZ, or NULL when it does not parse."""
    return F.try_to_timestamp(col_of(c), F.lit(fmt)).cast("timestamp_ntz")
