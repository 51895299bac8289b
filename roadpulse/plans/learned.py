"""Learned and clustered views of a data folder: clearance-time predictions, categories for
unlisted event types, and accident hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import hotspots, models
from roadpulse.plans import tables
from roadpulse.plans.load import load_and_match_job


def clearance_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.clearance_time_model(load_and_match_job(spark, data_dir))


def unknown_type_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.unknown_type_category_model(
        tables.stored_events(spark, data_dir), tables.raw_events(spark, data_dir), tables.event_types(spark, data_dir)
    )


def accident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.accident_hotspot_clusters(tables.stored_events(spark, data_dir))
