"""Jobs that move feed data through files: response archives, record archives, TSV, snapshots, saved files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.parse import empty_to_null, parse_feed_timestamp
from roadpulse.functions.sizing import materialize
from roadpulse.operators import filters
from roadpulse.plans import tables
from roadpulse.plans.backfill import backfill_reload
from roadpulse.plans.file_load import file_load
from roadpulse.plans.load import load_and_match
from roadpulse.schemas import TSV_COLUMNS
from roadpulse.session import new_work_dir
from roadpulse.sources import archive, envelopes, snapshot, tsv
from roadpulse.sources.event_search import SEARCH_FIELDS

SNAPSHOT_NOW = dt.datetime(2019, 1, 2, 3, 4, 5)


def list_envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.list_envelope_scan(tables.api_responses(spark, data_dir))


def data_envelope_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.data_envelope_unnest(tables.api_responses(spark, data_dir))


def envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.envelope_check(tables.api_responses(spark, data_dir))


def union_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.union_windows(tables.api_responses(spark, data_dir))


def history_responses(responses: DataFrame) -> DataFrame:
    return responses.where((F.col("endpoint") == "history") & (F.col("status") == 200))


def archive_history(responses: DataFrame, out_dir: str) -> DataFrame:
    """Archive every successful history response and return the archive read back."""
    archive.write_response_archive(history_responses(responses), out_dir)
    return archive.read_response_archive(responses.sparkSession, out_dir)


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_history(tables.api_responses(spark, data_dir), new_work_dir(spark, "archive"))


def archived_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archived history elements with where they came from: ``response_id, position, received_at, line``."""
    lines = archive.read_response_archive(spark, archive_dir, with_file=True)
    stamp = F.regexp_extract("archive_file", r"\.(\d{8}T\d{6}\.\d{6})r\d+\.ndjson\.gz$", 1)
    received = F.to_timestamp(stamp, archive.RECEIVED_FORMAT).cast("timestamp_ntz")
    return lines.select("response_id", "position", received.alias("received_at"), "line")


def archived_runs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archived history elements as delivered runs: one run per response, ordered by received time."""
    recs = envelopes.line_records(archived_lines(spark, archive_dir))
    return recs.select(
        *envelopes.FIELDS,
        F.col("response_id").alias("batch_id"),
        F.col("received_at").alias("fetched_at"),
    )


def _archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of a new archive of the history responses of ``data_dir``."""
    out = new_work_dir(spark, "archive")
    archive.write_response_archive(history_responses(tables.api_responses(spark, data_dir)), out)
    return archived_lines(spark, out)


def compact_archive(lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge archived lines into one archive per month, ``out_dir/events/month=<yyyy-MM>``, that holds each event once.

    An event is kept as its latest response gave it, by ``received_at`` and ``response_id``; within that the latest update counts, then
    the last position. It lies in the month in which it then started. Returns what was kept: ``id, month, response_id, position,
    copies, line``. Lines without an id or a start are listed in ``out_dir/left_out``.
    """
    spark, text = lines.sparkSession, F.col("line").alias("text")
    read = envelopes.line_records(lines.select("*", text), "text", ("id", "startDateTime", "lastUpdate"))
    start, update = (parse_feed_timestamp(empty_to_null(c)) for c in ("startDateTime", "lastUpdate"))
    read = materialize(read.select("response_id", "position", "received_at", "line", "id", start.alias("start"), update.alias("update")))
    usable = F.col("id").isNotNull() & (F.col("id") != "") & F.col("start").isNotNull()
    read.where(~usable).select("response_id", "position", "line").write.parquet(f"{out_dir}/left_out")

    latest = F.max(F.struct("received_at", "response_id", "update", "position", "start", "line")).alias("e")
    kept = read.where(usable).groupBy("id").agg(latest, F.count(F.lit(1)).alias("copies"))
    month = F.date_format("e.start", "yyyy-MM").alias("month")
    kept = materialize(kept.select("id", month, "e.response_id", "e.position", "copies", "e.line"))
    # Months are spread over files of similar size, however many events they hold.
    months = kept.select("month", F.col("line").alias("value")).hint("rebalance", F.col("month"))
    months.write.partitionBy("month").option("compression", "gzip").text(f"{out_dir}/events")
    return kept


def archive_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history responses and merge the overlapping archives by month."""
    return compact_archive(_archived(spark, data_dir), new_work_dir(spark, "compacted"))


SEARCHES = {
    1: {"eventType": "Collision"},
    2: {"county": "Gilmore"},
    3: {"FromCity": "Crestmoor"},
    4: {"facility": "Alder Pkwy"},
    5: {"eventStatus": "Cleared", "organizationName": "County DPW"},
    6: {},
}
"""Filters by feed field, as the service takes them too."""


def search_archive(lines: DataFrame, searches: dict[int, dict[str, str]], start: str, end: str, state: str) -> DataFrame:
    """Archived lines that match each search: ``search_no, response_id, position, id``.

    Events of ``state`` that start from ``start`` to before ``end`` are searched, in one pass for all searches. Values must be equal
    exactly; an empty value restricts nothing. The same filters can be put into requests: see ``sources.event_search``.
    """
    fields = ("id", "startDateTime", *SEARCH_FIELDS)
    read = envelopes.line_records(lines.select("response_id", "position", "line"), "line", fields)
    at = parse_feed_timestamp(empty_to_null("startDateTime"))
    bounds = [F.lit(t).cast("timestamp_ntz") for t in (start, end)]
    read = read.where((at >= bounds[0]) & (at < bounds[1]) & (F.col("state") == state))
    found = [F.when(filters.equals(search), F.lit(number)) for number, search in searches.items()]
    return read.select(F.explode(F.array_compact(F.array(*found))).alias("search_no"), "response_id", "position", "id")


def archive_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the archived events of New York that started in 2018."""
    return search_archive(_archived(spark, data_dir), SEARCHES, "2018-01-01 00:00:00", "2019-01-01 00:00:00", "NY")


def archive_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history responses, then load the archive as the load-and-match job would."""
    responses = tables.api_responses(spark, data_dir)
    out = new_work_dir(spark, "archive")
    archive.write_response_archive(history_responses(responses), out)
    result = load_and_match(
        archived_runs(spark, out),
        tables.stored_events(spark, data_dir),
        tables.event_types(spark, data_dir),
        tables.road_segments(spark, data_dir),
        new_work_dir(spark, "events"),
    )
    return result.table


def ndjson_archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every delivered record and read the archive back with the feed fields as text."""
    raw = tables.raw_events(spark, data_dir)
    bounds = raw.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    out = new_work_dir(spark, "records")
    archive.write_record_archive(raw, out, bounds["lo"], bounds["hi"], bounds["hi"])
    return archive.read_record_archive(spark, f"{out}/*.ndjson.gz")


def tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored table as tab-separated text; returns each row's exported line."""
    stored = tables.stored_events(spark, data_dir)
    out = new_work_dir(spark, "tsv")
    tsv.tsv_export(stored, out)
    return stored.select("event_id", tsv.tsv_line(stored).alias("line"))


def tsv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load exported tab-separated text by position into typed columns (any bad value fails the load)."""
    stored = tables.stored_events(spark, data_dir)
    out = new_work_dir(spark, "tsv")
    tsv.tsv_export(stored, out)
    return tsv.tsv_typed_load(spark, out)


def tsv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = tables.stored_events(spark, data_dir)
    out = new_work_dir(spark, "tsv")
    tsv.tsv_export(stored, out)
    return tsv.tsv_typed_load(spark, out).select(*TSV_COLUMNS)


def table_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "snapshots")
    stamp = snapshot.table_snapshot(tables.stored_events(spark, data_dir), root, SNAPSHOT_NOW)
    return snapshot.read_snapshot(spark, root, stamp)


def file_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = file_load(
        tables.api_responses(spark, data_dir), tables.stored_events(spark, data_dir), new_work_dir(spark, "events")
    )
    return table


def backfill_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _, _ = backfill_reload(
        tables.raw_events(spark, data_dir),
        tables.stored_events(spark, data_dir),
        tables.event_types(spark, data_dir),
        tables.road_segments(spark, data_dir),
        tables.reload_months(spark, data_dir),
        new_work_dir(spark, "events"),
    )
    return table
