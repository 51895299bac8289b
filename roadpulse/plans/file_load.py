"""Loading saved live responses, with categories taken from stored history instead of the taxonomy.

Each saved response (file) is one run: one bad record rejects its file, and among competing
records of one event the latest file wins (received time, then response id). This load never
matches events to roads; the next load-and-match run picks them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.sizing import materialize
from roadpulse.operators.clean import accepted_records, add_point, finish_rows, record_is_bad, type_records
from roadpulse.operators.merge import dedup_events, upsert_events
from roadpulse.operators.taxonomy import categorize_from_history
from roadpulse.schemas import EVENT_COLUMNS, LOADED_COLUMNS
from roadpulse.sources.envelopes import envelope_records, parsed_responses
from roadpulse.sources.versions import VersionedTable


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved response files as rows: one whole body per file, received time = file modification time."""
    files = spark.read.option("wholetext", True).text(path)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.lit("live").alias("endpoint"),
        F.lit(200).alias("status"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"),
    )


def rejected_files(responses: DataFrame) -> DataFrame:
    """Saved live responses that cannot be loaded, with the reason."""
    return parsed_responses(responses).where(F.col("_elements").isNull()).select("response_id", "reason")


def file_records(responses: DataFrame) -> DataFrame:
    """Feed records of loadable files, shaped as delivered runs (``batch_id`` = file, ``fetched_at`` = received)."""
    recs = envelope_records(responses, keep=("response_id", "received_at"))
    return recs.select(
        *[c for c in recs.columns if c not in ("response_id", "received_at", "position")],
        F.col("response_id").alias("batch_id"),
        F.col("received_at").alias("fetched_at"),
    )


def file_load(responses: DataFrame, stored: DataFrame, table_root: str) -> tuple[DataFrame, int]:
    """Merge saved live responses into a new version of the table; returns it and its version."""
    spark = responses.sparkSession
    live = responses.where(F.col("endpoint") == "live")
    records = materialize(file_records(live))
    bad_files = records.where(record_is_bad()).select("batch_id").distinct()
    typed = type_records(accepted_records(records, bad_files))
    categorised = categorize_from_history(typed, stored)
    rows = finish_rows(add_point(categorised))
    batch = dedup_events(rows, ("fetched_at", "batch_id"))
    merged = upsert_events(stored, batch.select(*LOADED_COLUMNS)).select(*EVENT_COLUMNS)
    store = VersionedTable(spark, table_root)
    version = store.write(merged)
    return store.read(version), version


def load_saved_files(spark: SparkSession, path: str, stored: DataFrame, table_root: str) -> tuple[DataFrame, DataFrame]:
    """``file_load`` of the response files at ``path``; returns the new table and the files that hold no list, with the reason."""
    responses = materialize(read_saved_responses(spark, path))
    table, _ = file_load(responses, stored, table_root)
    return table, rejected_files(responses)
