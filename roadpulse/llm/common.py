"""Helpers shared by the corpus operators: what a word is, free column names, distributed row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.sizing import materialize

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_ROW_BITS = (1 << 33) - 1


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space) as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first of ``wanted_``, ``wanted__``... that names no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a column ``name``: each row's 0-based position in the order given.

    Rows are dealt out by range, sorted and numbered within their partition, and written once;
    the partitions' sizes then say where each one begins. No task sees more than its own range,
    and equal rows may take each other's number.
    """
    part, row = free_name(df, "_part"), free_name(df, "_row")
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    saved = materialize(
        dealt.withColumn(part, F.spark_partition_id()).withColumn(
            row, F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
        )
    )
    sizes = saved.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    # One row per partition of the write, so the broadcast is bounded by the number of tasks.
    joined = saved.join(F.broadcast(starts), part)
    return joined.select(*[saved[f"`{c}`"] for c in df.columns], (F.col("_start") + F.col(row)).alias(name))
