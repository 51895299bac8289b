"""The load-and-match job: validate runs, clean, categorise, deduplicate, upsert, snap to roads.

Shuffles: one aggregate per run (validation, combined map-side), one arg-max aggregate on
``event_id`` (deduplication), one full outer join on ``event_id`` (upsert), and the spatial
join (broadcast segments, or a cell shuffle). The job publishes exactly one new table version;
its input version is never touched, so a stopped run can simply be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.sizing import materialize
from roadpulse.operators.clean import batch_validation, clean_raw_events, quarantined_records
from roadpulse.operators.merge import dedup_events, upsert_events
from roadpulse.operators.spatial import MatchParams, match_events
from roadpulse.operators.watermark import creation_watermark_value
from roadpulse.plans import tables
from roadpulse.schemas import EVENT_COLUMNS, LOADED_COLUMNS
from roadpulse.session import new_work_dir
from roadpulse.sources.versions import VersionedTable


@dataclass
class LoadResult:
    table: DataFrame
    version: int
    table_root: str
    runs: DataFrame
    quarantine: DataFrame
    watermark: str | None = None
    network: str | None = None
    """The road network matched against; pass it on as ``tried_on`` with this table."""
    counts: dict[str, int] = field(default_factory=dict)
    """Events in the table, those with a road code, and records delivered, counted while they were written."""


def _closed(since: str | None) -> Column:
    cond = F.col("close_time").isNotNull()
    if since is not None:
        cond = cond & (F.col("close_time") >= F.lit(since).cast("timestamp_ntz"))
    return cond


def merge_and_match(
    stored: DataFrame,
    batch: DataFrame,
    road_segments: DataFrame,
    params: MatchParams = MatchParams(),
    since: str | None = None,
    tried: bool = False,
) -> DataFrame:
    """Upsert a deduplicated batch, then snap every closed, unmatched row with a point.

    The merged table feeds both the match and the final write-back, so it is written once to the
    checkpoint folder (which keeps its partitioning by ``event_id``) instead of being merged twice.
    ``tried`` says that ``stored`` was matched against this network before: an event without a code then has no road nearby and is
    left out, unless it has moved.
    """
    tried_at = F.when(_closed(since) & F.col("tmc").isNull() & F.lit(tried), F.col("point_geom"))
    before = stored.withColumn("_tried_at", tried_at)
    merged = materialize(upsert_events(before, batch.select(*LOADED_COLUMNS), carry=("_tried_at",)))
    new_here = ~F.col("point_geom").eqNullSafe(F.col("_tried_at"))
    return match_events(merged, road_segments, _closed(since) & new_here, params).select(*EVENT_COLUMNS)


def network_version(road_segments: DataFrame, params: MatchParams = MatchParams()) -> str:
    """A text that differs for networks with other codes or geometries, or another match radius, whatever the order of rows."""
    rows = road_segments.select(F.xxhash64("tmc", "wkb_geometry").cast("decimal(38,0)").alias("h")).distinct()
    found = rows.agg(F.count("h").alias("n"), F.sum("h").alias("h")).first()
    return f"{found['n']}:{found['h']}:{params.radius_m}"


def load_and_match(
    raw: DataFrame,
    stored: DataFrame,
    taxonomy: DataFrame,
    road_segments: DataFrame,
    table_root: str,
    params: MatchParams = MatchParams(),
    priority: tuple = ("fetched_at", "batch_id"),
    tried_on: str | None = None,
    buckets: int | None = None,
) -> LoadResult:
    """Load delivered records into a new version of the table under ``table_root``.

    ``priority`` orders competing records of one key before ``open_time``; the default makes the
    latest run win. Rejected runs and per-run record counts are written beside the version.
    ``tried_on`` is the network that ``stored`` was last matched against: on the same one, events that had no road nearby aren't tried
    again. ``buckets`` keeps the table in buckets, so that the next load needn't shuffle it.
    """
    spark = raw.sparkSession
    store = VersionedTable(spark, table_root, buckets)
    delivered, written = Observation(), Observation()
    runs = materialize(batch_validation(raw.observe(delivered, F.count(F.lit(1)).alias("records"))))
    rejected = runs.where(~F.col("accepted")).select("batch_id")
    cleaned = clean_raw_events(raw, taxonomy, rejected)
    batch = dedup_events(cleaned, priority)
    network = network_version(road_segments, params)
    result = merge_and_match(stored, batch, road_segments, params, tried=network == tried_on)
    version = store.write(result.observe(written, F.count(F.lit(1)).alias("events"), F.count("tmc").alias("matched")))
    runs.write.mode("errorifexists").parquet(f"{store.root}/_runs/version={version:08d}")
    quarantine = quarantined_records(raw, rejected)
    quarantine.write.mode("errorifexists").parquet(f"{store.root}/_quarantine/version={version:08d}")
    return LoadResult(
        table=store.read(version),
        version=version,
        table_root=store.root,
        runs=spark.read.parquet(f"{store.root}/_runs/version={version:08d}"),
        quarantine=spark.read.parquet(f"{store.root}/_quarantine/version={version:08d}"),
        watermark=creation_watermark_value(stored),
        network=network,
        counts=delivered.get | written.get,
    )


def load_and_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered run of ``data_dir`` into its stored table and snap to the network."""
    result = load_and_match(
        tables.raw_events(spark, data_dir),
        tables.stored_events(spark, data_dir),
        tables.event_types(spark, data_dir),
        tables.road_segments(spark, data_dir),
        new_work_dir(spark, "events"),
    )
    return result.table
