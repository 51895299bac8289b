"""An event table kept as numbered, immutable Parquet versions.

Parquet files are never updated in place: every load writes a new version folder, and the
table is its newest version. A version is written into an attempt folder and renamed into
place only after Spark's job commit, so a run that stops midway leaves nothing readers see,
and rerunning it yields the same table.

A table can be kept in buckets by its key. A merge then reads the stored side as it lies and only
shuffles the batch.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources import fs

_PREFIX = "version="
# Readers pass over folders whose names begin like this.
_BUCKETS = "_buckets-"


class VersionedTable:
    """The table under ``root``. With ``buckets``, new versions are kept in so many buckets by ``key``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, key: str = "event_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.key = key

    def _all_numbers(self) -> list[int]:
        out = []
        for name in fs.list_dirs(self.spark, self.root):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:08d}"

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v in self._all_numbers() if fs.is_complete(self.spark, self.path(v))]

    def latest(self) -> int | None:
        committed = self.versions()
        return committed[-1] if committed else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        path = self.path(v)
        for name in fs.list_dirs(self.spark, path):
            if name.startswith(_BUCKETS):
                _, buckets, key = name.split("-", 2)
                return self._read_buckets(path, int(buckets), key)
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (never over an existing folder) and return its number."""
        existing = self._all_numbers()
        if version is None:
            version = (existing[-1] + 1) if existing else 0
        if self.buckets and not existing:
            # Later versions come from merges with this one and lie close to its buckets already.
            df = df.repartition(self.buckets, self.key)
        fs.publish(self.spark, self.path(version), lambda path: self._save(df, path))
        return version

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if not self.buckets:
            writer.parquet(path)
            return
        # Spark writes buckets for catalogue tables only. Dropping an external table leaves its files.
        name = f"roadpulse_{uuid4().hex}"
        writer.format("parquet").bucketBy(self.buckets, self.key).option("path", path).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")
        fs.make_dir(self.spark, f"{path}/{_BUCKETS}{self.buckets}-{self.key}")

    def _read_buckets(self, path: str, buckets: int, key: str) -> DataFrame:
        """The files as a bucketed table, which the session's catalogue keeps for as long as it is used."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
        name = f"roadpulse_{uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)
