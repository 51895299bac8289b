"""Lines that repeat across documents, equal or within a few edits.

If two lines are at most k edits apart and one is cut into k + 1 segments, some segment is untouched and stands in the other
line, shifted by no more than the edits around it allow (Li et al., 2011). Lines meet on the hash of the segment, its place and
the length of the line it was cut from, which leaves a few substrings of each line to look up. Where two lines meet they are a
candidate pair. Where more meet, as the variants of a widespread passage do, only those are paired whose letters occur about equally
often. Candidates are verified with Spark's edit distance, which only fills the band around the diagonal that the threshold
allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sizing import broadcast_if_small, materialize
from roadpulse.operators.network import connected_components

COUNTED = "abcdefghijklmnopqrstuvwxyz0123456789"
"""Characters whose counts are compared. An edit changes them by two in all at most, so k edits by 2k."""


def lines_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line_no, line, mark``: the lines that aren't blank, without spaces around them. ``mark`` is a 64-bit hash."""
    each = F.posexplode(F.split(text_col, "\n")).alias("line_no", "line")
    lines = docs.select(F.col(id_col).alias("doc_id"), each).withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c")))
    return lines.where(F.col("line") != "").withColumn("mark", F.xxhash64("line"))


def _segment(length: Column, place: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of ``parts`` even segments of a line; the last ones take what is left over."""
    short = (length / parts).cast("int")
    long_from = parts - (length - short * parts)
    return short * place + F.greatest(place - long_from, F.lit(0)), short + (place >= long_from).cast("int")


def probes(edits: int) -> list[tuple[int, int, int]]:
    """Which substrings of a line to look up: ``(shorter, place, shift)``.

    ``shorter`` is by how much the other line is shorter, ``place`` the segment of that line, and ``shift`` how far from there
    the substring begins: no further than the edits before it and those after it allow.
    """
    found = []
    for shorter in range(edits + 1):
        for place in range(edits + 1):
            after = edits - place
            found += [(shorter, place, shift) for shift in range(max(-place, shorter - after), min(place, shorter + after) + 1)]
    return found


def _keyed(lines: DataFrame, edits: int) -> DataFrame:
    """``lines`` with a row for each substring to look up: its hash, ``key``, and whether lines are found by it, ``own``."""
    names = ("shorter", "place", "shift")
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, probe)]) for probe in probes(edits)])
    probed = lines.withColumn("chars", F.length("line")).select("*", F.explode(table).alias("p")).select("*", "p.*")
    start, size = _segment(F.col("chars") - F.col("shorter"), F.col("place"), edits + 1)
    piece = F.substring(F.col("line"), start + F.col("shift") + 1, size)
    key = F.xxhash64("place", F.col("chars") - F.col("shorter"), piece)
    own = (F.col("shorter") == 0) & (F.col("shift") == 0)
    return probed.select(*lines.columns, key.alias("key"), own.alias("own"))


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs ``(a, b)`` of hashes of lines that may be within ``edits`` edits. ``lines`` has each line once."""
    keys = _keyed(lines, edits).groupBy("key")
    ends = [F.min("mark").alias("a"), F.max("mark").alias("b"), F.count(F.lit(1)).alias("n"), F.max("own").alias("own")]
    shared = materialize(keys.agg(*ends).where(F.col("own") & (F.col("a") != F.col("b"))))

    crowded, _ = broadcast_if_small(shared.where("n > 2").select("key"))
    busy = _keyed(lines, edits).join(crowded, "key", "left_semi")
    counts = [F.length("line") - F.length(F.replace("line", F.lit(c), F.lit(""))) for c in COUNTED]
    busy = materialize(busy.select("key", "own", "mark", F.array(*counts).alias("counts")).distinct())
    apart = F.aggregate(F.zip_with("x.counts", "y.counts", lambda m, n: F.abs(m - n)), F.lit(0), lambda m, n: m + n)
    # Two lines that are found by the same key find each other both ways; once is enough.
    once = (F.col("x.mark") < F.col("y.mark")) | (~F.col("y.own") & (F.col("x.mark") != F.col("y.mark")))
    met = busy.where("own").alias("x").join(busy.alias("y"), (F.col("x.key") == F.col("y.key")) & once & (apart <= 2 * edits))
    met = met.select(F.least("x.mark", "y.mark").alias("a"), F.greatest("x.mark", "y.mark").alias("b"))
    return shared.where("n = 2").select("a", "b").union(met).distinct()


def line_groups(
    docs: DataFrame, edits: int = 2, least_chars: int = 24, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per line that isn't blank: ``doc_id, line_no, keep_doc_id, keep_line_no, group_size, kept``.

    Equal lines are in one group, spaces at their ends aside, and so are lines of ``least_chars`` characters or more that at most
    ``edits`` edits tell apart, directly or by way of others; shorter lines would be alike by chance. The first line of the group, by
    document id (null first) and place, is the one to keep. Lines are numbered from 0, blank ones included. Documents without text
    give no row; rows that repeat an id are read as separate documents, whose first lines are all kept. An empty table gives
    an empty result; other columns aren't read.
    """
    lines = materialize(lines_of(docs, id_col, text_col))
    rows = lines.select("doc_id", "line_no", "mark")
    counted = rows.groupBy("mark").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = materialize(counted)
    repeated, _ = broadcast_if_small(firsts.where("n > 1").select("mark", "first"))
    is_first = F.col("first").isNull() | F.struct("doc_id", "line_no").eqNullSafe(F.col("first"))
    long_lines = lines.where(F.length("line") >= least_chars)
    distinct = long_lines.join(repeated, "mark", "left").where(is_first).select("mark", "line")

    pairs = materialize(near_lines(distinct, edits))
    ends, _ = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("mark")).distinct())
    texts = materialize(distinct.join(ends, "mark", "left_semi"))
    links = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "two"), "b")
    links = materialize(links.where(F.levenshtein("one", "two", edits) >= 0).select("a", "b"))

    merged = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")), links)
    groups = firsts.join(merged.withColumnRenamed("node", "mark"), "mark", "left")
    groups = materialize(groups.select("mark", "first", "n", F.coalesce("component", "mark").alias("group")))
    kept = groups.groupBy("group").agg(F.min("first").alias("keep"), F.sum("n").alias("group_size"))
    labels = materialize(groups.join(kept, "group").select("mark", "keep", "group_size"))
    return rows.join(labels, "mark").select(
        "doc_id",
        "line_no",
        F.col("keep.doc_id").alias("keep_doc_id"),
        F.col("keep.line_no").alias("keep_line_no"),
        "group_size",
        F.struct("doc_id", "line_no").eqNullSafe(F.col("keep")).alias("kept"),
    )
