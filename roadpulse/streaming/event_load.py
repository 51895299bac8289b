"""The load-and-match job run continuously over landed fetch runs with Structured Streaming.

Runs land as files in one folder, in fetch order; the file stream takes one file per
micro-batch, so each micro-batch is one run. ``foreachBatch`` publishes the run's records with a single small job. A merge
applies the runs published since the last one exactly as the batch job does (validate, clean, deduplicate, upsert, match). It
costs far more than taking in a run does, so it waits for many runs (``merge_is_due``). Each merge publishes:

- the rows that its runs changed, as one folder beside the last whole table. Reading the table lays the changes
  over it; every ``compact_every`` merges they make a new whole table;
- per-(segment, category) counts, brought forward from the previous ones by the changed rows.

Readers apply the runs that are not merged yet themselves, so what they see always covers every run taken in.

An output that already exists was written before a restart and is skipped, the others are completed: replays neither lose
nor repeat a run. Nothing uses an event-time watermark: late corrections are applied, never dropped.

Road codes the stream assigns itself are flagged (``_matched``, never exposed). When a later run
revises such an event, the code is cleared and the event matched again from its new state, so
after all runs the table equals one batch load of every run, which matches once on final rows.
Other codes of the starting table are never touched.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse.functions.sizing import is_small, materialize
from roadpulse.operators.clean import RUN_COLUMNS, batch_validation, clean_raw_events, quarantined_records
from roadpulse.operators.merge import dedup_events, upsert_events
from roadpulse.operators.reports import segment_event_counts
from roadpulse.operators.taxonomy import taxonomy_side
from roadpulse.operators.spatial import MatchParams, nearest_segment_join, prepare_segments
from roadpulse.schemas import EVENT_COLUMNS, LOADED_COLUMNS, RAW_EVENT_SCHEMA
from roadpulse.sources import fs
from roadpulse.sources.versions import VersionedTable


# Hidden flag column of the stream's table: the road code was assigned by the stream itself.
MATCHED = "_matched"
# Hidden columns of a changed row: the code and category that it was counted under before.
WAS_TMC, WAS_CATEGORY = "_was_tmc", "_was_category"
# The first runs are merged one by one, so that a faulty set-up shows at once; later ones wait until there are so many.
FIRST_RUNS, MERGE_RUNS = 3, 500
CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_CHECKPOINT_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one continuous load under ``root``."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def inputs(self) -> str:
        return f"{self.root}/inputs"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def segment_counts(self) -> str:
        return f"{self.root}/segment_counts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _epoch_dir(base: str, epoch: int) -> str:
    return f"{base}/epoch={epoch:08d}"


def _versions(spark: SparkSession, base: str) -> list[int]:
    return [int(d.split("=")[1]) for d in fs.list_dirs(spark, base) if d.startswith("version=")]


def merge_is_due(version: int, merged: int) -> bool:
    """Whether to merge the runs after ``merged`` up to ``version`` now."""
    return version <= FIRST_RUNS or version - merged >= MERGE_RUNS


class EventTable:
    """The stream's event table: whole versions now and then, and the rows changed by each run since."""

    def __init__(self, spark: SparkSession, layout: StreamLayout):
        self.spark = spark
        self.layout = layout
        self.whole = VersionedTable(spark, layout.table)

    def changes_path(self, version: int) -> str:
        return f"{self.layout.changes}/version={version:08d}"

    def versions(self) -> list[int]:
        """All merged versions in order, be they whole or changes."""
        return sorted({*_versions(self.spark, self.layout.changes), *self.whole.versions()})

    def write_whole(self, rows: DataFrame, version: int) -> None:
        """Write all rows in order of their ids, so that a run's keys rule out most row groups."""
        self.whole.write(rows.repartitionByRange("event_id").sortWithinPartitions("event_id"), version)

    def read(self, version: int, keys: DataFrame | None = None) -> DataFrame:
        """All rows as of ``version``, or those with one of ``keys`` (``event_id``)."""
        start = max(v for v in self.whole.versions() if v <= version)
        rows = self._only(self.whole.read(start), keys)
        since = [v for v in _versions(self.spark, self.layout.changes) if start < v <= version]
        if not since:
            return rows
        changed = self._only(self.spark.read.parquet(*[self.changes_path(v) for v in since]), keys)
        newest = changed.groupBy("event_id").agg(F.max("_version").alias("_version"))
        changed = changed.join(newest, ["event_id", "_version"]).select(*rows.columns)
        return rows.join(newest, "event_id", "left_anti").unionByName(changed)

    @staticmethod
    def _only(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return rows
        ends = keys.agg(F.min("event_id").alias("low"), F.max("event_id").alias("high")).first()
        within = rows.where(F.col("event_id").between(F.lit(ends["low"]), F.lit(ends["high"])))
        return within.join(F.broadcast(keys) if is_small(keys) else keys, "event_id", "left_semi")


class RunApplier:
    """Takes in one micro-batch (one fetch run) at a time, and merges the runs taken in into the published tables."""

    def __init__(
        self,
        layout: StreamLayout,
        taxonomy: DataFrame,
        road_segments: DataFrame,
        params: MatchParams = MatchParams(),
        compact_every: int = 10,
    ):
        self.layout = layout
        self.taxonomy = taxonomy
        self.road_segments = road_segments
        self.params = params
        self.compact_every = compact_every
        self._segment_cells = None
        self._taxonomy_lookup = None
        self._merged = None

    @classmethod
    def of_stream(cls, spark: SparkSession, layout: StreamLayout) -> RunApplier:
        """For readers: applies runs as the stream under ``layout`` does."""
        taxonomy, roads, params = (spark.read.parquet(f"{layout.inputs}/{name}") for name in ("taxonomy", "roads", "params"))
        return cls(layout, taxonomy, roads, MatchParams(**params.first().asDict()))

    def taxonomy_lookup(self) -> DataFrame:
        if self._taxonomy_lookup is None:
            self._taxonomy_lookup = taxonomy_side(self.taxonomy)
        return self._taxonomy_lookup

    def segment_cells(self) -> DataFrame:
        if self._segment_cells is None:
            self._segment_cells, _ = prepare_segments(self.road_segments, self.params)
        return self._segment_cells

    def start(self, stored: DataFrame) -> None:
        """Publish the starting table, its closed events matched, and its counts as version 0."""
        spark = stored.sparkSession
        inputs = {"taxonomy": self.taxonomy, "roads": self.road_segments, "params": spark.createDataFrame([asdict(self.params)])}
        for name, rows in inputs.items():
            if not fs.exists(spark, f"{self.layout.inputs}/{name}"):
                fs.publish(spark, f"{self.layout.inputs}/{name}", rows.write.parquet)
        table = EventTable(spark, self.layout)
        if not table.versions():
            table.write_whole(self._matched(stored.select(*EVENT_COLUMNS, F.lit(False).alias(MATCHED))), 0)
        counts = VersionedTable(spark, self.layout.segment_counts)
        if counts.latest() is None:
            counts.write(segment_event_counts(table.read(0)), 0)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        version = epoch_id + 1
        run = f"{self.layout.runs}/version={version:08d}"
        if not fs.exists(spark, run):
            fs.publish(spark, run, batch.write.parquet)
        if self._merged is None:
            self._merged = max(v for v in EventTable(spark, self.layout).versions() if v < version)
        if merge_is_due(version, self._merged):
            self._merge(spark, self._merged, version)
            self._merged = version

    def _merge(self, spark: SparkSession, merged: int, version: int) -> None:
        """Publish the tables as of ``version``, given those as of ``merged``."""
        table = EventTable(spark, self.layout)
        # Each output is finished on its own: a stop between two of them must not lose the later one.
        if not fs.exists(spark, table.changes_path(version)):
            changes = self.changes(table, merged, version, quarantine=True)
            fs.publish(spark, table.changes_path(version), changes.write.parquet)
        counts = VersionedTable(spark, self.layout.segment_counts)
        if version not in counts.versions():
            counts.write(_counts_after(counts.read(merged), spark.read.parquet(table.changes_path(version))), version)
        whole = table.whole.versions()
        if version not in whole and sum(v > whole[-1] for v in table.versions()) >= self.compact_every:
            table.write_whole(table.read(version), version)

    def _matched(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a code, flagged as the stream's own, for closed events that have none."""
        todo = rows.where(F.col("close_time").isNotNull() & F.col("tmc").isNull() & F.col("point_geom").isNotNull())
        matches = nearest_segment_join(todo, self.road_segments, self.params, self.segment_cells())
        found = matches.select("event_id", F.col("tmc").alias("_found"))
        changed = {"tmc": F.coalesce("tmc", "_found"), MATCHED: F.coalesce(MATCHED, F.lit(False)) | F.col("_found").isNotNull()}
        return rows.join(found, "event_id", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in rows.columns])

    def changes(self, table: EventTable, merged: int, version: int, quarantine: bool = False) -> DataFrame:
        """The rows that the runs after ``merged`` up to ``version`` change, in their new state."""
        spark = table.spark
        paths = [f"{self.layout.runs}/version={v:08d}" for v in range(merged + 1, version + 1)]
        batch = spark.read.option("basePath", self.layout.runs).parquet(*paths)
        runs = materialize(batch_validation(batch))
        rejected = runs.where(~F.col("accepted")).select("batch_id")
        quarantine_dir = _epoch_dir(self.layout.quarantine, version - 1)
        if quarantine and not fs.exists(spark, quarantine_dir):
            fs.publish(spark, quarantine_dir, quarantined_records(batch.drop("version"), rejected).write.parquet)

        # The run list is already written, so only its size is checked before broadcasting it.
        rejected_side = F.broadcast(rejected) if is_small(rejected) else rejected
        order = ("version", *reversed(RUN_COLUMNS))
        cleaned = clean_raw_events(batch, self.taxonomy, None, rejected_side, self.taxonomy_lookup(), keep=order)

        deduped = materialize(dedup_events(cleaned, order))
        before = table.read(merged, deduped.select("event_id"))
        before = before.select(
            *[F.when(~F.col(MATCHED), F.col("tmc")).alias("tmc") if c == "tmc" else F.col(c) for c in EVENT_COLUMNS],
            F.lit(False).alias(MATCHED),
            F.col("tmc").alias(WAS_TMC),
            F.col("event_category").alias(WAS_CATEGORY),
        )
        rows = materialize(upsert_events(before, deduped.select(*LOADED_COLUMNS), carry=(MATCHED, WAS_TMC, WAS_CATEGORY)))
        return self._matched(rows).withColumn("_version", F.lit(version))


def _counts_after(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Counts per segment and category, moved on by the rows that a run changed."""
    now = F.struct("tmc", "event_category", F.lit(1).cast("long").alias("events"))
    was = F.struct(F.col(WAS_TMC).alias("tmc"), F.col(WAS_CATEGORY).alias("event_category"), F.lit(-1).cast("long").alias("events"))
    moved = changes.select(F.explode(F.array(now, was)).alias("m")).select("m.*").where(F.col("tmc").isNotNull())
    totals = counts.unionByName(moved).groupBy("tmc", "event_category").agg(F.sum("events").alias("events"))
    return totals.where(F.col("events") > 0)


def landed_runs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The records of ``landing_dir`` as a stream, one file (one fetch run) per micro-batch."""
    source = spark.readStream.schema(RAW_EVENT_SCHEMA).option("maxFilesPerTrigger", 1)
    # By default a file over a week older than the newest one is passed over; late runs must load too.
    return source.option("maxFileAge", "36500d").parquet(landing_dir)


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool, path: str | None = None
) -> StreamingQuery:
    """Start ``writer`` with its progress kept under ``checkpoint``.

    Each run costs several small checkpoint files. On a local disk Spark's usual way to write them starts processes for every
    file, which takes a large part of a small run's time; there a plainer writer is used, which starts fewer. A writer that
    the session already names is kept.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if spark.conf.get(CHECKPOINT_WRITER, None) is not None or not fs.is_local(spark, checkpoint):
        return writer.start(path)
    # A query keeps the settings that it was started with.
    spark.conf.set(CHECKPOINT_WRITER, PLAIN_CHECKPOINT_WRITER)
    try:
        return writer.start(path)
    finally:
        spark.conf.unset(CHECKPOINT_WRITER)


def start_event_stream(
    spark: SparkSession,
    landing_dir: str,
    stored: DataFrame,
    taxonomy: DataFrame,
    road_segments: DataFrame,
    root: str,
    params: MatchParams = MatchParams(),
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Start the continuous load of runs landing in ``landing_dir`` into the tables under ``root``.

    The starting table is published as version 0 on first start; restarts resume from the
    stream checkpoint.
    """
    layout = StreamLayout(root.rstrip("/"))
    applier = RunApplier(layout, taxonomy, road_segments, params, compact_every)
    applier.start(stored)
    writer = landed_runs(spark, landing_dir).writeStream.foreachBatch(applier)
    return start_writer(spark, writer, layout.checkpoint, available_now)


def _waiting_changes(spark: SparkSession, layout: StreamLayout, merged: int) -> DataFrame | None:
    """The rows changed by runs that were taken in after version ``merged``, if there are any."""
    newest = max(_versions(spark, layout.runs), default=0)
    if newest <= merged:
        return None
    return materialize(RunApplier.of_stream(spark, layout).changes(EventTable(spark, layout), merged, newest))


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The event table with every run taken in so far."""
    layout = StreamLayout(root.rstrip("/"))
    table = EventTable(spark, layout)
    merged = table.versions()[-1]
    rows, changes = table.read(merged).select(*EVENT_COLUMNS), _waiting_changes(spark, layout, merged)
    if changes is None:
        return rows
    return rows.join(changes, "event_id", "left_anti").unionByName(changes.select(*EVENT_COLUMNS))


def current_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per segment and category with every run taken in so far."""
    layout = StreamLayout(root.rstrip("/"))
    counts = VersionedTable(spark, layout.segment_counts)
    merged = counts.latest()
    changes = _waiting_changes(spark, layout, merged)
    return counts.read(merged) if changes is None else _counts_after(counts.read(merged), changes)
