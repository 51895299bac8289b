"""Fetching from the remote event-search service and loading or archiving what it answers.

Requested ranges become request windows. The jobs take the calls for them as a table, which ``call_service`` fills from the
service itself; saved calls can be replayed in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.sizing import materialize
from roadpulse.operators import watermark, windows
from roadpulse.plans import tables
from roadpulse.plans.load import LoadResult, load_and_match
from roadpulse.session import new_work_dir
from roadpulse.sources import archive
from roadpulse.sources.archive_sink import gzipped_block
from roadpulse.sources.envelopes import FIELDS, array_elements, parsed_responses
from roadpulse.sources.event_search import call_windows

WINDOW_FORMAT = "yyyy-MM-dd HH:mm:ss"
BOUNDS = ("window_start", "window_end")
# Events of one answer that meet its requests in one task.
PIECE = 100


def history_request_windows(fetch_ranges: DataFrame, purpose: str = "archive") -> DataFrame:
    """Month windows of the valid ranges requested for ``purpose``: (range_id, window_no, window_start, window_end)."""
    return windows.month_windows(fetch_ranges.where(F.col("purpose") == purpose))


def live_request_windows(fetch_ranges: DataFrame, stored: DataFrame) -> DataFrame:
    """One window per valid load request, a missing start resolved to the stored watermark."""
    bounds = watermark.load_request_bounds(fetch_ranges, stored).where(F.col("valid"))
    return bounds.select(
        "range_id",
        F.date_format("start", WINDOW_FORMAT).alias("window_start"),
        F.date_format("end", WINDOW_FORMAT).alias("window_end"),
    )


def _window_list(wins: DataFrame) -> list[tuple[str, str]]:
    # The request plan (a few rows per requested range) becomes the source's partition list.
    # Requests with equal bounds get one call.
    wins = wins.select("window_start", "window_end").distinct()
    return [(r.window_start, r.window_end) for r in wins.orderBy("window_start", "window_end").collect()]


def call_service(bounds: DataFrame, endpoint: str, folder: str, **options: str) -> DataFrame:
    """Ask the service once for each of ``bounds`` (``window_start, window_end``) and keep the calls in ``folder``, a new one.

    ``options`` go to the data source: ``url``, ``parallel``, ``attempts``, ``filters``...
    """
    spark = bounds.sparkSession
    call_windows(spark, endpoint, _window_list(bounds), **options).write.parquet(folder)
    return spark.read.parquet(folder)


@dataclass
class FetchReport:
    """What became of the requests of one incremental run."""

    invalid: DataFrame
    """Requests without usable bounds: ``range_id, start_text, end_text``."""
    failed: DataFrame
    """Requests whose call failed or was never answered: ``range_id, status, reason``."""
    fetched: DataFrame
    """Records fetched for each answered request, before deduplication: ``range_id, records``."""


def latest_answers(recordings: DataFrame, endpoint: str) -> DataFrame:
    """The newest recorded answer of each pair of bounds."""
    calls = recordings.where(F.col("endpoint") == endpoint)
    newest = calls.groupBy("window_start", "window_end").agg(
        F.max(F.struct("received_at", "recording_id")).alias("_newest")
    )
    ids = newest.select(F.col("_newest.recording_id").alias("recording_id"))
    return calls.join(ids, "recording_id", "left_semi")


def fetch_load_match(
    fetch_ranges: DataFrame,
    recordings: DataFrame,
    stored: DataFrame,
    taxonomy: DataFrame,
    road_segments: DataFrame,
    table_root: str,
) -> tuple[LoadResult, FetchReport]:
    """One incremental run: resolve the load requests, take their answers, load them and match.

    A request without a start resumes from the newest stored event; one whose start, so resolved, lies after its end is
    invalid. Every answered request is a delivered run, in order of ``requested_at`` and ``range_id``. The reports are written beside
    the new table version.
    """
    bounds = watermark.load_request_bounds(fetch_ranges, stored).select("range_id", "valid")
    requests = fetch_ranges.join(bounds, "range_id")
    asked = live_request_windows(fetch_ranges, stored).join(fetch_ranges.select("range_id", "requested_at"), "range_id")
    parsed = materialize(answers(asked, recordings, "live"))
    result = load_and_match(_runs(parsed, "range_id", "requested_at"), stored, taxonomy, road_segments, table_root)
    return result, FetchReport(
        **_write_reports(
            result,
            invalid=requests.where(~F.col("valid")).select("range_id", "start_text", "end_text"),
            failed=parsed.where(F.col("reason").isNotNull()).select("range_id", "status", "reason"),
            fetched=parsed.where(F.col("reason").isNull()).select("range_id", F.col("elements").alias("records")),
        )
    )


def answers(asked: DataFrame, recordings: DataFrame, endpoint: str) -> DataFrame:
    """``asked`` (one row per request, with its bounds) with the parsed newest answer; ``reason`` says why there is none."""
    # An answer that many requests share is parsed once, so the requests are read twice.
    asked = materialize(asked)
    return asked.join(materialize(_parsed_answers(asked, recordings, endpoint)), [*BOUNDS])


def _parsed_answers(asked: DataFrame, recordings: DataFrame, endpoint: str) -> DataFrame:
    """The parsed newest answer for each pair of bounds in ``asked``."""
    answered = asked.select(*BOUNDS).distinct().join(latest_answers(recordings, endpoint), [*BOUNDS], "left")
    missing = F.col("recording_id").isNull()
    parsed = parsed_responses(_spread(answered.withColumn("endpoint", F.lit(endpoint))))
    return parsed.withColumn("reason", F.when(missing, F.lit("no answer")).otherwise(F.col("reason")))


def _runs(parsed: DataFrame, run: str, at: str) -> DataFrame:
    """The records of every good answer as a delivered run, numbered by ``run`` and ordered by ``at``."""
    elements = parsed.where(F.col("reason").isNull()).select(run, at, F.explode("_elements").alias("e"))
    return elements.select(*[F.col(f"e.{f}").alias(f) for f in FIELDS], F.col(run).alias("batch_id"), F.col(at).alias("fetched_at"))


def _write_reports(result: LoadResult, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write reports beside the table version they belong to, and read them back."""
    written = {}
    for name, report in reports.items():
        path = f"{result.table_root}/_requests/version={result.version:08d}/{name}"
        report.write.parquet(path)
        written[name] = report.sparkSession.read.parquet(path)
    return written


def load_from_service(
    fetch_ranges: DataFrame, stored: DataFrame, taxonomy: DataFrame, road_segments: DataFrame, table_root: str, **options: str
) -> tuple[LoadResult, FetchReport]:
    """``fetch_load_match`` with answers from the service itself, which are kept beside the table."""
    calls = call_service(live_request_windows(fetch_ranges, stored), "live", _calls_folder(table_root), **options)
    return fetch_load_match(fetch_ranges, calls, stored, taxonomy, road_segments, table_root)


def _calls_folder(root: str) -> str:
    return f"{root.rstrip('/')}/_calls/{uuid4().hex}"


@dataclass
class MonthsReport:
    """What became of the months of one reload."""

    invalid: DataFrame
    """Entries that name no month: ``entry_id, year, month``."""
    months: DataFrame
    """Every requested month: ``year, month, records`` fetched (null without an answer), and ``reason`` if it wasn't loaded."""


def fetch_months_reload(
    reload_months: DataFrame,
    recordings: DataFrame,
    stored: DataFrame,
    taxonomy: DataFrame,
    road_segments: DataFrame,
    table_root: str,
    run_id: int | None = None,
) -> tuple[LoadResult, MonthsReport]:
    """Fetch the whole months that a reload run lists (default: the run with the smallest id), load them and match.

    Each month is a delivered run of its own and a later month's record of an event wins. A month without a good answer, or with a
    bad record in it, loads nothing and doesn't keep the others from loading.
    """
    entries = _reload_entries(reload_months, run_id)
    number = (F.col("year") * 100 + F.col("month")).cast("long")
    asked = windows.backfill_windows(entries).select(
        "year", "month", "window_start", "window_end", number.alias("number"), F.col("window_start").cast("timestamp_ntz").alias("begins")
    )
    parsed = materialize(answers(asked, recordings, "live"))
    result = load_and_match(_runs(parsed, "number", "begins"), stored, taxonomy, road_segments, table_root)
    rejected = result.runs.where(~F.col("accepted")).select(F.col("batch_id").alias("number"), F.lit("bad record").alias("rejected"))
    months = parsed.join(rejected, "number", "left").select(
        "year", "month", F.col("elements").cast("long").alias("records"), F.coalesce("reason", "rejected").alias("reason")
    )
    invalid = windows.invalid_month_entries(entries).select("entry_id", "year", "month")
    return result, MonthsReport(**_write_reports(result, invalid=invalid, months=months))


def _reload_entries(reload_months: DataFrame, run_id: int | None) -> DataFrame:
    if run_id is None:
        run_id = reload_months.agg(F.min("run_id")).first()[0]
    return reload_months.where(F.col("run_id") == F.lit(run_id))


def reload_months_from_service(
    reload_months: DataFrame,
    stored: DataFrame,
    taxonomy: DataFrame,
    road_segments: DataFrame,
    table_root: str,
    run_id: int | None = None,
    **options: str,
) -> tuple[LoadResult, MonthsReport]:
    """``fetch_months_reload`` with answers from the service itself, which are kept beside the table."""
    months = windows.backfill_windows(_reload_entries(reload_months, run_id))
    calls = call_service(months, "live", _calls_folder(table_root), **options)
    return fetch_months_reload(reload_months, calls, stored, taxonomy, road_segments, table_root, run_id)


@dataclass
class ArchiveReport:
    """What became of the ranges of one archive run."""

    invalid: DataFrame
    """Ranges without usable bounds, with the reason."""
    left_out: DataFrame
    """The failed calls, for which their ranges were left out: ``range_id, window_no, window_start, window_end, status, reason``."""


def fetch_archive(fetch_ranges: DataFrame, recordings: DataFrame, out_dir: str) -> ArchiveReport:
    """Fetch every archive range month by month and archive its events, one compressed file per range, in ``out_dir``.

    A range is archived only if all of its calls succeeded. The archives become visible together, by one rename.
    """
    wanted = fetch_ranges.where(F.col("purpose") == "archive")
    asked = materialize(history_request_windows(wanted))
    # A window that many ranges share is parsed and compressed once.
    lines = history_answers(asked.select(*BOUNDS).distinct(), recordings)
    parsed = materialize(lines.withColumn("block", gzipped_block("lines")).drop("lines"))
    calls = asked.join(parsed.drop("block"), [*BOUNDS])
    failed = materialize(calls.where(F.col("reason").isNotNull()))
    good = calls.join(failed.select("range_id").distinct(), "range_id", "left_anti")

    ranges = windows.parsed_ranges(wanted).select(
        "range_id", archive.range_archive_name(F.col("_start"), F.col("_end"), F.col("requested_at")).alias("archive")
    )
    named = _spread(good.select("range_id", "window_no", *BOUNDS).join(ranges, "range_id"))
    blocks = parsed.where(F.col("block").isNotNull()).select(*BOUNDS, "block")
    archive.write_range_archives(named.join(blocks, [*BOUNDS]), out_dir)
    failed = failed.select("range_id", "window_no", "window_start", "window_end", "status", "reason")
    return ArchiveReport(invalid=materialize(windows.invalid_ranges(wanted)), left_out=failed)


def archive_from_service(fetch_ranges: DataFrame, out_dir: str, calls_dir: str, **options: str) -> ArchiveReport:
    """``fetch_archive`` with answers from the service itself, which are kept in ``calls_dir``."""
    calls = call_service(history_request_windows(fetch_ranges), "history", calls_dir, **options)
    return fetch_archive(fetch_ranges, calls, out_dir)


def history_answers(bounds: DataFrame, recordings: DataFrame) -> DataFrame:
    """For each pair of bounds the newest answer's ``status``, ``reason`` if it failed, and ``lines``, its elements as written."""
    answered = _spread(bounds.join(latest_answers(recordings, "history"), [*BOUNDS], "left"))
    lines = F.when(F.col("status") == 200, array_elements("body", "data"))
    reason = (
        F.when(F.col("recording_id").isNull(), "no answer")
        .when(F.col("status") != 200, "status")
        .when(F.col("lines").isNull(), "no array")
    )
    return answered.withColumn("lines", lines).select("window_start", "window_end", "status", reason.alias("reason"), "lines")


def _spread(rows: DataFrame) -> DataFrame:
    """Few rows that bring much work each, over all tasks: without a number of partitions, Spark would put them in one."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def fetch_load_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded answers to every load request of ``data_dir`` into its stored table, then match."""
    result, _ = fetch_load_match(
        tables.fetch_ranges(spark, data_dir),
        tables.service_recordings(spark, data_dir),
        tables.stored_events(spark, data_dir),
        tables.event_types(spark, data_dir),
        tables.road_segments(spark, data_dir),
        new_work_dir(spark, "events"),
    )
    return result.table


def _fetched_rows(asked: DataFrame, recordings: DataFrame, endpoint: str) -> DataFrame:
    """One row per element of every good answer, with the request's columns and the sixteen feed fields.

    Each answer is parsed once, however many requests share it. Requests then meet its events piece by piece, so that the rows
    of a month that all ask for are spread over many tasks.
    """
    good = _parsed_answers(asked, recordings, endpoint).where(F.col("reason").isNull())
    elements = good.select(*BOUNDS, F.posexplode("_elements").alias("position", "e"))
    piece = F.floor(F.col("position") / PIECE).alias("piece")
    events = materialize(elements.select(*BOUNDS, piece, "position", *[F.col(f"e.{f}").alias(f) for f in FIELDS]))
    pieces = events.select(*BOUNDS, "piece").distinct()
    wanted = _spread(asked.join(pieces, [*BOUNDS]))
    return wanted.join(events, [*BOUNDS, "piece"]).select(*asked.columns, "position", *FIELDS)


def history_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of every archive range of ``data_dir``, month by month, from the recorded answers of the history service.

    A window whose newest call failed gives no rows.
    """
    asked = history_request_windows(tables.fetch_ranges(spark, data_dir))
    return _fetched_rows(asked, tables.service_recordings(spark, data_dir), "history")


def live_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of every load request of ``data_dir`` from the recorded answers of the live service.

    A request whose newest call failed gives no rows.
    """
    asked = live_request_windows(tables.fetch_ranges(spark, data_dir), tables.stored_events(spark, data_dir))
    return _fetched_rows(asked, tables.service_recordings(spark, data_dir), "live")


def fetch_months_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded answers for the first reload run of ``data_dir`` into its stored table, then match."""
    result, _ = fetch_months_reload(
        tables.reload_months(spark, data_dir),
        tables.service_recordings(spark, data_dir),
        tables.stored_events(spark, data_dir),
        tables.event_types(spark, data_dir),
        tables.road_segments(spark, data_dir),
        new_work_dir(spark, "events"),
    )
    return result.table


def fetch_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the recorded answers to every archive range of ``data_dir`` and read the archives back."""
    out = new_work_dir(spark, "ranges")
    fetch_archive(tables.fetch_ranges(spark, data_dir), tables.service_recordings(spark, data_dir), out)
    return archive.read_range_archives(spark, out)
