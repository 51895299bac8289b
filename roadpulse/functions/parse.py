"""Column expressions that type feed text strictly.

Every feed field arrives as text. These expressions turn it into timestamps and doubles without
ever throwing under ANSI mode: a value that does not have the expected shape becomes NULL, and
a matching ``*_is_bad`` predicate tells the loaders which non-NULL values failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with a space or 'T' between date and time and an optional fraction.
FEED_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

# Request bounds: yyyy-M-d HH:mm:ss, month and day with or without a leading zero.
REQUEST_BOUND_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """The value, or NULL when it is exactly the empty string. No trimming."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def parse_feed_timestamp(c: str | Column) -> Column:
    """Feed time text as TIMESTAMP_NTZ; NULL when NULL, misshapen or not a real date and time."""
    c = col_of(c)
    return F.when(c.rlike(FEED_TIMESTAMP_PATTERN), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def feed_timestamp_is_bad(c: str | Column) -> Column:
    """True for non-NULL text that is not a real feed timestamp."""
    c = col_of(c)
    return c.isNotNull() & parse_feed_timestamp(c).isNull()


def parse_decimal(c: str | Column) -> Column:
    """Decimal text as DOUBLE; NULL when NULL or not a plain decimal number."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def decimal_is_bad(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & parse_decimal(c).isNull()


def parse_request_bound(c: str | Column) -> Column:
    """Request bound text ``yyyy-M-d HH:mm:ss`` as TIMESTAMP_NTZ, NULL unless it names a real instant.

    Month and day are zero-padded before the strict cast, so ``2018-2-30`` is rejected rather
    than rolled over into March.
    """
    c = col_of(c)
    parts = F.split(c, "[- ]")
    padded = F.concat_ws(
        " ",
        F.concat_ws("-", parts.getItem(0), F.lpad(parts.getItem(1), 2, "0"), F.lpad(parts.getItem(2), 2, "0")),
        parts.getItem(3),
    )
    return F.when(c.rlike(REQUEST_BOUND_PATTERN), padded.try_cast("timestamp_ntz"))
