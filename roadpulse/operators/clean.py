"""From delivered feed records to typed, categorised event rows.

A fetch run (``batch_id``) is the unit of acceptance: one bad record rejects its whole run, the
way one bad value used to fail a whole bulk load. Validation is an aggregate per run, so it is
computed map-side and never gathers a run's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.geometry import make_point
from roadpulse.functions.parse import (
    decimal_is_bad,
    empty_to_null,
    feed_timestamp_is_bad,
    parse_decimal,
    parse_feed_timestamp,
)
from roadpulse.functions.sizing import broadcast_if_small
from roadpulse.operators.taxonomy import categorize_lookup
from roadpulse.schemas import (
    EVENT_TABLE_SCHEMA,
    FEED_FIELDS,
    FEED_NUMBER_FIELDS,
    FEED_TIME_FIELDS,
    FEED_TO_TABLE,
    LOADED_COLUMNS,
    NUMBER_COLUMNS,
    TIME_COLUMNS,
)

RUN_COLUMNS = ("batch_id", "fetched_at")


def normalize_events(raw: DataFrame, keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Rename the sixteen feed fields to event-table names; values stay untouched text."""
    return raw.select(*[F.col(feed).alias(table) for feed, table in FEED_TO_TABLE], *keep)


def empty_to_null_fields(raw: DataFrame, keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """The sixteen feed fields with exact empty strings turned into NULL, before any typing."""
    return raw.select(*[empty_to_null(f).alias(f) for f in FEED_FIELDS], *keep)


def record_is_bad(raw: DataFrame | None = None) -> Column:
    """Predicate over feed fields (after empty-to-NULL) marking a record no loader accepts.

    Bad: NULL or empty id, a time that is not a real ``yyyy-MM-dd HH:mm:ss`` timestamp, or a
    marker or coordinate that is not a decimal number. Out-of-range coordinates are not bad.
    """
    bad = F.col("id").isNull() | (F.col("id") == "")
    for f in FEED_TIME_FIELDS:
        bad = bad | F.coalesce(feed_timestamp_is_bad(empty_to_null(f)), F.lit(False))
    for f in FEED_NUMBER_FIELDS:
        bad = bad | F.coalesce(decimal_is_bad(empty_to_null(f)), F.lit(False))
    return bad


def batch_validation(raw: DataFrame, bad: Column | None = None) -> DataFrame:
    """One row per fetch run: records, bad records and whether the run may be loaded.

    ``bad`` says which records are bad, where they were checked before.
    """
    if bad is None:
        bad = record_is_bad()
    return (
        raw.groupBy("batch_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.count(F.lit(1)).alias("records"),
            F.sum(bad.cast("long")).alias("bad_records"),
        )
        .withColumn("accepted", F.col("bad_records") == 0)
        .select("batch_id", "fetched_at", "records", "bad_records", "accepted")
    )


def rejected_runs(raw: DataFrame) -> DataFrame:
    """Distinct ``batch_id`` of runs holding at least one bad record."""
    return raw.where(record_is_bad()).select("batch_id").distinct()


def quarantined_records(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Every record of a rejected run, flagged with whether it is itself bad."""
    return raw.join(rejected, "batch_id", "left_semi").withColumn("bad", record_is_bad())


def accepted_records(raw: DataFrame, rejected: DataFrame | None = None, side: DataFrame | None = None) -> DataFrame:
    """Records of runs without any bad record. The rejected-run list is size-checked and broadcast.

    ``side`` may carry an already size-checked rejected-run list, which is then used as it is.
    """
    if side is None:
        if rejected is None:
            rejected = rejected_runs(raw)
        side, _ = broadcast_if_small(rejected)
    return raw.join(side, "batch_id", "left_anti")


def type_records(records: DataFrame, keep: tuple[str, ...] = RUN_COLUMNS) -> DataFrame:
    """Rename, empty-to-NULL and type feed records; bad values become NULL (callers reject them first)."""
    cols = []
    for feed, table in FEED_TO_TABLE:
        v = empty_to_null(feed)
        if table in TIME_COLUMNS:
            v = parse_feed_timestamp(v)
        elif table in NUMBER_COLUMNS:
            v = parse_decimal(v)
        cols.append(v.alias(table))
    return records.select(*cols, *keep)


def add_point(df: DataFrame) -> DataFrame:
    return df.withColumn("point_geom", make_point("longitude", "latitude"))


def finish_rows(df: DataFrame, keep: tuple[str, ...] = RUN_COLUMNS) -> DataFrame:
    """Event-table column order with a NULL road code, plus the kept bookkeeping columns."""
    return df.select(*LOADED_COLUMNS, F.lit(None).cast("string").alias("tmc"), *keep)


def conform_to_target(batch: DataFrame, target: T.StructType = EVENT_TABLE_SCHEMA) -> DataFrame:
    """The batch with exactly the target's columns, in its order and types; missing columns are typed NULLs."""
    have = set(batch.columns)
    return batch.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
    )


def clean_raw_events(
    raw: DataFrame,
    taxonomy: DataFrame,
    rejected: DataFrame | None = None,
    rejected_side: DataFrame | None = None,
    taxonomy_lookup: DataFrame | None = None,
    keep: tuple[str, ...] = RUN_COLUMNS,
) -> DataFrame:
    """Typed, categorised and pointed rows of every record of accepted runs, repeats kept.

    ``rejected_side`` and ``taxonomy_lookup`` may carry prepared join sides reused across batches.
    """
    typed = type_records(accepted_records(raw, rejected, rejected_side), keep)
    categorised = categorize_lookup(typed, taxonomy, side=taxonomy_lookup)
    return finish_rows(add_point(categorised), keep)


def column_quality_report(raw: DataFrame) -> DataFrame:
    """Per feed field: total rows, NULLs, exact empty strings and values failing the field's type."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for f in FEED_FIELDS:
        c = F.col(f)
        if f in FEED_TIME_FIELDS:
            bad = (c != "") & feed_timestamp_is_bad(c)
        elif f in FEED_NUMBER_FIELDS:
            bad = (c != "") & decimal_is_bad(c)
        else:
            bad = F.lit(False)
        aggs += [
            F.sum(c.isNull().cast("long")).alias(f"{f}__nulls"),
            F.sum((c == "").cast("long")).alias(f"{f}__empties"),
            F.sum(F.coalesce(bad, F.lit(False)).cast("long")).alias(f"{f}__bad"),
        ]
    wide = raw.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"{f}__nulls").alias("nulls"),
                    F.col(f"{f}__empties").alias("empties"),
                    F.col(f"{f}__bad").alias("bad"),
                )
                for f in FEED_FIELDS
            ]
        )
    ).alias("s")
    return wide.select("total", stacked).select(
        "s.field",
        "total",
        F.coalesce("s.nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("s.empties", F.lit(0)).cast("long").alias("empties"),
        F.coalesce("s.bad", F.lit(0)).cast("long").alias("bad"),
    )
