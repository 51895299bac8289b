"""Reading the input tables of a data folder (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import apply_conf


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_conf(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_events")


def event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_types")


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_segments")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def fetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_ranges")


def reload_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reload_months")


def service_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_recordings")
