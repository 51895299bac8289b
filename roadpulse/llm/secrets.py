"""Secrets in the history of files, each version scanned once.

A version is known by the hash of its content. A ledger in a shared folder records which contents were scanned with which version
of which rule, and what was found. A scan reads only contents that the ledger lacks for some rule as it stands now, adds their
findings, and then joins the findings of all contents back to every path that holds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.sizing import broadcast_if_small, materialize
from roadpulse.sources import fs


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the matches of ``pattern`` whose group ``part`` has at least ``shortest`` characters.

    Give a changed rule a new ``version``, so that known contents are scanned again.
    """

    kind: str
    version: int
    pattern: str
    part: int = 0
    shortest: int = 1

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = _compiled(self.pattern).finditer(text)
        return [m.span() for m in matches if m.end(self.part) - m.start(self.part) >= self.shortest]


@cache
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern)


RULES = [
    # The look-ahead only saves time: it skips places where none of the words can begin.
    Rule("assign", 1, r"""(?=[PpSsTtAa])(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", 1, r"://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"),
]
"""In the order in which spans with the same start are listed."""

_SPANS = "array<struct<start: int, rule: int, kind: string, end: int>>"
_LEDGER = "blob string, rules array<string>, found array<struct<rule: string, start: int, end: int>>"


def _names(rules: list[Rule]) -> list[str]:
    return [f"{r.kind}:{r.version}" for r in rules]


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """What completed scans wrote."""
    runs = [f"{ledger}/{name}" for name in fs.list_dirs(spark, ledger) if fs.is_complete(spark, f"{ledger}/{name}")]
    return spark.read.schema(_LEDGER).parquet(*runs) if runs else spark.createDataFrame([], _LEDGER)


def scan(files: DataFrame, ledger: str, rules: list[Rule] = RULES, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The secrets in each row of ``files``, a version of a file: ``path, blob, spans``.

    ``spans`` lists ``start, rule, kind, end`` in characters, the end exclusive, by start and then by the order of the rules; it is
    empty where nothing was found. ``ledger`` is a folder that may not exist yet. A scan that stops leaves it as it was, and two
    scans at once at worst do the same work twice. A null text is empty; null and repeated paths each get their row; an empty table
    gives an empty result; other columns are not read.
    """
    spark, ledger, names = files.sparkSession, ledger.rstrip("/"), _names(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    files = files.select(F.col(path_col).alias("path"), text.alias("text"), F.sha2(text, 256).alias("blob"))
    paths = materialize(files.select("path", "blob"))

    # One row stands for each content; a row that shares its place by chance is scanned as well.
    place = F.xxhash64("path", "blob")
    known = _read_ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
    missing = F.array_except(F.array(*map(F.lit, names)), F.coalesce("known", F.array().cast("array<string>")))
    unseen = paths.groupBy("blob").agg(F.min(place).alias("place")).join(known, "blob", "left")
    unseen, _ = broadcast_if_small(unseen.select("place", missing.alias("rules")).where(F.size("rules") > 0))
    todo = files.withColumn("place", place).join(unseen, "place").select("blob", "rules", "text")

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_name = dict(zip(names, rules))
        for batch in batches:
            batch["found"] = [
                [{"rule": name, "start": a, "end": b} for name in wanted for a, b in by_name[name].spans(text)]
                for wanted, text in zip(batch["rules"], batch["text"])
            ]
            yield batch[["blob", "rules", "found"]]

    fs.publish(spark, f"{ledger}/scan-{uuid4().hex}", todo.mapInPandas(scanned, _LEDGER).write.parquet)

    found = _read_ledger(spark, ledger).select("blob", F.explode("found").alias("f")).where(F.col("f.rule").isin(names))
    order = F.array_position(F.array(*map(F.lit, names)), F.col("f.rule")).cast("int")
    span = F.struct(F.col("f.start"), order.alias("rule"), F.substring_index("f.rule", ":", 1).alias("kind"), F.col("f.end"))
    spans, _ = broadcast_if_small(found.groupBy("blob").agg(F.sort_array(F.collect_set(span)).alias("spans")))
    return paths.join(spans, "blob", "left").select("path", "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))
