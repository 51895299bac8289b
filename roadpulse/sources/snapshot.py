"""Timestamp-stamped snapshots of the event table and restoring the newest complete one.

A snapshot is a compressed Parquet folder ``snapshot=<yyyyMMdd'T'HHmmss>`` under one root.
It counts as complete only once Spark's job commit has written its ``_SUCCESS`` marker, so an
interrupted snapshot is never restored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources import fs

SNAPSHOT_PREFIX = "snapshot="


def snapshot_stamp(now: dt.datetime) -> str:
    return now.strftime("%Y%m%dT%H%M%S")


def snapshot_path(root: str, stamp: str) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{stamp}"


def table_snapshot(table: DataFrame, root: str, now: dt.datetime, compression: str = "gzip") -> str:
    """Write a complete compressed copy of ``table`` stamped with ``now``; refuse an existing stamp."""
    spark = table.sparkSession
    stamp = snapshot_stamp(now)
    path = snapshot_path(root, stamp)
    if fs.exists(spark, path):
        raise FileExistsError(f"snapshot {stamp} already exists under {root}")
    table.write.mode("errorifexists").option("compression", compression).parquet(path)
    return stamp


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Stamps of committed snapshots, oldest first by text order."""
    stamps = [d[len(SNAPSHOT_PREFIX):] for d in fs.list_dirs(spark, root) if d.startswith(SNAPSHOT_PREFIX)]
    return sorted(s for s in stamps if fs.is_complete(spark, snapshot_path(root, s)))


def read_snapshot(spark: SparkSession, root: str, stamp: str) -> DataFrame:
    return spark.read.parquet(snapshot_path(root, stamp)).withColumn("stamp", F.lit(stamp))


def restore_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot, whole, with its stamp; it replaces the table rather than merging."""
    stamps = complete_snapshots(spark, root)
    if not stamps:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return read_snapshot(spark, root, stamps[-1])
