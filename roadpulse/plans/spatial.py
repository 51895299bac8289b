"""Road-network jobs: decoding, boxes, candidate pairs, nearest segments and re-matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.geometry import METRES_PER_DEGREE
from roadpulse.operators import network, spatial
from roadpulse.operators.merge import fill_missing_tmc as fill_codes
from roadpulse.plans import tables
from roadpulse.plans.feed import MATCH_SINCE_DEFAULT
from roadpulse.schemas import EVENT_COLUMNS
from roadpulse.session import new_work_dir
from roadpulse.sources.versions import VersionedTable


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stored_events(spark, data_dir)


def _roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.road_segments(spark, data_dir)


def segment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.segment_load(_roads(spark, data_dir))


def buffer_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.buffer_envelope(_roads(spark, data_dir))


def bbox_candidate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.bbox_candidate_join(_stored(spark, data_dir), _roads(spark, data_dir))


def point_line_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.point_line_distance(_stored(spark, data_dir), _roads(spark, data_dir))


def min_distance_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.min_distance_window(_stored(spark, data_dir), _roads(spark, data_dir))


def nearest_segment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearest_segment_join(_stored(spark, data_dir), _roads(spark, data_dir))


def tie_break_min_tmc(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.tie_break_min_tmc(_stored(spark, data_dir), _roads(spark, data_dir))


def fill_missing_tmc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored codes, filled from the nearest segment for closed, unmatched events with a point."""
    stored = _stored(spark, data_dir)
    todo = stored.where(F.col("close_time").isNotNull() & F.col("tmc").isNull() & F.col("point_geom").isNotNull())
    matches = spatial.nearest_segment_join(todo, _roads(spark, data_dir))
    return fill_codes(stored.select("event_id", "tmc"), matches)


def match_distance_profile(spark: SparkSession, data_dir: str, band_m: int = 10) -> DataFrame:
    """Matched stored events per distance band (distance in degrees times 111,320 m)."""
    near = spatial.nearest_segment_join(_stored(spark, data_dir), _roads(spark, data_dir))
    metres = F.col("distance") * F.lit(METRES_PER_DEGREE)
    band = (F.floor(metres / F.lit(band_m)) * F.lit(band_m)).cast("long")
    return near.groupBy(band.alias("band_m")).agg(F.count(F.lit(1)).alias("events"))


def stale_tmc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored codes that are unknown to the network or no longer the nearest segment."""
    stored = _stored(spark, data_dir)
    roads = _roads(spark, data_dir)
    coded = stored.where(F.col("tmc").isNotNull() & F.col("point_geom").isNotNull()).select(
        "event_id", "tmc", "point_geom"
    )
    near = spatial.nearest_segment_join(coded, roads).select("event_id", F.col("tmc").alias("nearest_tmc"))
    known_codes = roads.select(F.col("tmc").alias("_known")).distinct().withColumn("known", F.lit(True))
    joined = coded.join(near, "event_id", "left").join(known_codes, F.col("tmc") == F.col("_known"), "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    stale = ~known | F.col("nearest_tmc").isNull() | (F.col("nearest_tmc") != F.col("tmc"))
    return joined.where(stale).select("event_id", F.col("tmc").alias("stored_tmc"), "nearest_tmc", known.alias("known"))


def match_unmatched_events(
    stored: DataFrame, road_segments: DataFrame, table_root: str, since: str = MATCH_SINCE_DEFAULT
) -> tuple[DataFrame, int]:
    """Retry matching for events closed at or after ``since`` without a code; publish a new version."""
    eligible = F.col("close_time") >= F.lit(since).cast("timestamp_ntz")
    matched = spatial.match_events(stored, road_segments, eligible).select(*EVENT_COLUMNS)
    store = VersionedTable(stored.sparkSession, table_root)
    version = store.write(matched)
    return store.read(version), version


def match_unmatched_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = match_unmatched_events(_stored(spark, data_dir), _roads(spark, data_dir), new_work_dir(spark, "rematch"))
    return table


def rematch_network(stored: DataFrame, road_segments: DataFrame, table_root: str) -> tuple[DataFrame, DataFrame]:
    """Match all closed events anew, whatever code they held, and publish the result as a new version.

    Returns the table and, kept beside it, the events whose code differs: ``event_id, before, after`` (NULL for no code).
    """
    bare = stored.withColumn("tmc", F.lit(None).cast("string"))
    store = VersionedTable(stored.sparkSession, table_root)
    version = store.write(spatial.match_events(bare, road_segments, F.col("close_time").isNotNull()).select(*EVENT_COLUMNS))
    table = store.read(version)
    both = stored.select("event_id", F.col("tmc").alias("before")).join(table.select("event_id", F.col("tmc").alias("after")), "event_id")
    path = f"{store.root}/_changed_codes/version={version:08d}"
    both.where(~F.col("before").eqNullSafe(F.col("after"))).write.parquet(path)
    return table, stored.sparkSession.read.parquet(path)


def network_rematch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every closed stored event the nearest segment of the road network as it is now."""
    table, _ = rematch_network(_stored(spark, data_dir), _roads(spark, data_dir), new_work_dir(spark, "network"))
    return table


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.road_network_components(_roads(spark, data_dir))
