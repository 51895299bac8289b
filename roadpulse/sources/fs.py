"""Listing and marker checks through the Hadoop FileSystem API, so paths may be local, HDFS or S3."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a local disk (or a mount that looks like one)."""
    return _fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when ``path`` does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(hpath) if st.isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    return bool(fs.rename(hsrc, hdst))


def publish(spark: SparkSession, final_path: str, write: Callable[[str], None]) -> str:
    """Write a folder through ``write(path)`` and make it visible at ``final_path`` only once committed.

    The write goes to a fresh attempt folder beside the target; after Spark's job commit has
    marked it complete it is renamed into place. An existing ``final_path`` is never replaced,
    and an interrupted attempt is left where readers never look.
    """
    final_path = final_path.rstrip("/")
    parent, name = final_path.rsplit("/", 1)
    if exists(spark, final_path):
        raise FileExistsError(final_path)
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex}"
    write(attempt)
    if not is_complete(spark, attempt):
        raise RuntimeError(f"write into {attempt} did not commit")
    fs, _ = _fs_and_path(spark, parent)
    fs.mkdirs(_fs_and_path(spark, parent)[1])
    if not rename(spark, attempt, final_path):
        raise RuntimeError(f"could not publish {attempt} as {final_path}")
    return final_path
