"""Jobs over the delivered feed and the stored table of a data folder.

Each function takes a session and the folder holding the tables (one Parquet dataset per
table name) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.geometry import make_point as point_of
from roadpulse.functions.sizing import broadcast_if_small, materialize
from roadpulse.functions.timefmt import DASH, SLASH, STAMP, format_ts, parse_ts
from roadpulse.operators import audit, clean, filters, merge, states, taxonomy, watermark, windows
from roadpulse.plans import tables
from roadpulse.schemas import EVENT_COLUMNS
from roadpulse.session import new_work_dir
from roadpulse.sources.versions import VersionedTable

SEARCH_START = "2018-01-01 00:00:00"
SEARCH_END = "2018-01-31 23:59:59"
SEARCH_STATES = ("NY",)
MATCH_SINCE_DEFAULT = "1900-01-01 00:00:00"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raw_events(spark, data_dir)


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_events(_raw(spark, data_dir))


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.empty_to_null_fields(_raw(spark, data_dir))


def batch_validation(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Which fetch runs may be loaded. The records of the others are put in quarantine in ``report_dir``."""
    raw = _raw(spark, data_dir)
    runs = materialize(clean.batch_validation(raw))
    rejected, _ = broadcast_if_small(runs.where(~F.col("accepted")).select("batch_id"))
    clean.quarantined_records(raw, rejected).write.parquet(report_dir or new_work_dir(spark, "quarantine"))
    return runs


def clean_raw_events(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Typed records of accepted runs. The bad records for which runs were rejected are listed in ``report_dir``."""
    raw = _raw(spark, data_dir)
    bad = raw.where(clean.record_is_bad())
    bad.write.parquet(report_dir := report_dir or new_work_dir(spark, "bad_records"))
    rejected = spark.read.parquet(report_dir).select("batch_id").distinct()
    return clean.clean_raw_events(raw, tables.event_types(spark, data_dir), rejected)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_raw_events(_raw(spark, data_dir), tables.event_types(spark, data_dir))


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.column_quality_report(_raw(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.dedup_events(_cleaned(spark, data_dir))


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deduplicated feed into the stored table and publish the result as a new version."""
    stored = tables.stored_events(spark, data_dir)
    merged = merge.upsert_events(stored, dedup_events(spark, data_dir)).select(*EVENT_COLUMNS)
    store = VersionedTable(spark, new_work_dir(spark, "upsert"))
    return store.read(store.write(merged))


def event_state_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every state in which the feed delivered an event as a table; ``states.events_as_of`` reads it as of a moment."""
    store = VersionedTable(spark, new_work_dir(spark, "states"))
    return store.read(store.write(states.event_states(_cleaned(spark, data_dir))))


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.event_version_history(_cleaned(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_arrival_report(_raw(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_row_report(_raw(spark, data_dir))


def reload_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reload_month_audit(_raw(spark, data_dir), tables.stored_events(spark, data_dir))


def window_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wins = windows.backfill_windows(tables.reload_months(spark, data_dir))
    return audit.window_event_counts(wins, _raw(spark, data_dir))


def approx_distinct_types_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_distinct_types_by_month(_raw(spark, data_dir))


def approx_top_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_top_facilities(_raw(spark, data_dir))


def taxonomy_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.taxonomy_resolve(tables.event_types(spark, data_dir))


def categorize_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.feed_type_categories(_raw(spark, data_dir), tables.event_types(spark, data_dir))


def categorize_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.feed_type_history_categories(_raw(spark, data_dir), tables.stored_events(spark, data_dir))


def category_history_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.category_history_conflicts(tables.stored_events(spark, data_dir))


def unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.unknown_event_types(_raw(spark, data_dir), tables.event_types(spark, data_dir))


def make_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event's point rebuilt from its coordinates (the stored point is ignored)."""
    p = point_of("longitude", "latitude")
    return tables.stored_events(spark, data_dir).select("event_id", p["x"].alias("x"), p["y"].alias("y"))


def timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored start time as dash, slash and stamp text, and the slash form parsed back."""
    stored = tables.stored_events(spark, data_dir)
    slash = format_ts("creation", SLASH)
    return stored.select(
        "event_id",
        format_ts("creation", DASH).alias("dash_text"),
        slash.alias("slash_text"),
        format_ts("creation", STAMP).alias("stamp_text"),
        parse_ts(slash, SLASH).alias("parsed"),
    )


def search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.search_filter(tables.stored_events(spark, data_dir), SEARCH_START, SEARCH_END, SEARCH_STATES).select("event_id")


def unmatched_closed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.unmatched_closed(tables.stored_events(spark, data_dir), MATCH_SINCE_DEFAULT).select("event_id")


def creation_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermark.creation_watermark(tables.stored_events(spark, data_dir))


def update_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermark.update_watermark(tables.stored_events(spark, data_dir))


def load_request_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermark.load_request_bounds(tables.fetch_ranges(spark, data_dir), tables.stored_events(spark, data_dir))


def month_windows(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Month windows of all requested ranges. Ranges that give none are listed in ``report_dir`` with the reason."""
    ranges = tables.fetch_ranges(spark, data_dir)
    windows.invalid_ranges(ranges).write.parquet(report_dir or new_work_dir(spark, "invalid_ranges"))
    return windows.month_windows(ranges)


def backfill_windows(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Windows of all months to reload. Entries that name no month are listed in ``report_dir``."""
    months = tables.reload_months(spark, data_dir)
    windows.invalid_month_entries(months).write.parquet(report_dir or new_work_dir(spark, "invalid_months"))
    return windows.backfill_windows(months)


def event_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event table read with the declared event-table schema."""
    return clean.conform_to_target(tables.stored_events(spark, data_dir))


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of accepted runs given exactly the event table's columns, order and types."""
    raw = tables.raw_events(spark, data_dir)
    typed = clean.type_records(clean.accepted_records(raw))
    return clean.conform_to_target(typed)
