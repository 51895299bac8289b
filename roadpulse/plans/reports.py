"""Reports over the table the load-and-match job publishes for a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import reports, secondary, work_zones
from roadpulse.plans import tables
from roadpulse.plans.load import load_and_match_job

OPEN_AT = "2018-06-30 23:59:59"
DISRUPTION_UNTIL = "2019-01-01 00:00:00"
WORK_PERIOD = ("2017-10-01 00:00:00", "2019-01-01 00:00:00")


def segment_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_event_counts(load_and_match_job(spark, data_dir))


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_category_counts(load_and_match_job(spark, data_dir))


def facility_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.facility_event_counts(load_and_match_job(spark, data_dir))


def county_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.county_category_counts(load_and_match_job(spark, data_dir))


def top_accident_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_accident_segments(load_and_match_job(spark, data_dir))


def clearance_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clearance_time_by_category(load_and_match_job(spark, data_dir))


def approx_clearance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_clearance_quantiles(load_and_match_job(spark, data_dir))


def open_events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.open_events_as_of(load_and_match_job(spark, data_dir), OPEN_AT)


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_weekday_profile(load_and_match_job(spark, data_dir))


def segment_events_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_events_per_mile(load_and_match_job(spark, data_dir), tables.road_segments(spark, data_dir))


def load_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which events the load added or altered, and in which columns."""
    return reports.load_change_report(tables.stored_events(spark, data_dir), load_and_match_job(spark, data_dir))


def segment_disruption_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per road segment and month with at least one open event, up to the end of 2018."""
    return reports.segment_disruption_hours(load_and_match_job(spark, data_dir), DISRUPTION_UNTIL)


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded accidents near an earlier event that was still open on the same road."""
    return secondary.secondary_accidents(load_and_match_job(spark, data_dir))


def work_zone_accident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often accidents start on segments under construction and at other times, per road class."""
    return work_zones.work_zone_accident_rates(
        load_and_match_job(spark, data_dir), tables.road_segments(spark, data_dir), *WORK_PERIOD
    )
