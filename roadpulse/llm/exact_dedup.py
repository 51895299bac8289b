"""Exact deduplication: documents whose texts are the same but for white space form one group.

Texts are grouped by a 128-bit hash of their content. The texts that share a hash are then compared
byte by byte: a group whose smallest and largest text are equal holds one text, and both are
ordinary aggregates, so copies are combined where they are read and never gathered in one task.
Should two different texts ever share a hash, their group is split by the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sizing import broadcast_if_small, materialize
from roadpulse.llm.common import SPACE


def squeezed(text: Column) -> Column:
    """``text`` without its ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", "")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_bits: int = 128) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most characters before white space was removed stays, then the one
    with the smallest id (a null id comes last). Null and empty texts are equal and form a group like
    any other. Rows that repeat an id are counted one by one and are kept or dropped together. An empty
    table gives an empty result; other columns of ``docs`` are not read. ``hash_bits`` is the width of
    the grouping hash, a multiple of 4.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("length"),
        squeezed(F.col(text_col)).alias("content"),
    )
    texts = texts.withColumn("text_sha256", F.sha2("content", 256))
    texts = texts.withColumn("hash", F.substring("text_sha256", 1, hash_bits // 4))

    rows = materialize(texts.select("doc_id", "length", "text_sha256", "hash", F.lit("").alias("apart")))
    groups = materialize(_repeated(rows))
    shared = _mixed_hashes(texts, groups)
    if not shared.isEmpty():
        # Different texts under one hash: these, and only these, are also told apart by their content.
        known = shared.withColumn("mixed", F.lit(True))
        apart = F.when(F.col("mixed"), F.col("content")).otherwise(F.lit(""))
        rows = materialize(
            texts.join(known, "hash", "left").select("doc_id", "length", "text_sha256", "hash", apart.alias("apart"))
        )
        groups = _repeated(rows)

    groups, _ = broadcast_if_small(groups)
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, ["hash", "apart"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _repeated(rows: DataFrame) -> DataFrame:
    """The groups of two or more rows, with the row that stays."""
    best = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id"))).alias("best")
    counted = rows.groupBy("hash", "apart").agg(F.count(F.lit(1)).alias("group_size"), best)
    return counted.where("group_size > 1").select("hash", "apart", "group_size", F.col("best.doc_id").alias("keep_id"))


def _mixed_hashes(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Hashes under which texts of different bytes were grouped."""
    repeated, _ = broadcast_if_small(groups.select("hash"))
    together = texts.join(repeated, "hash", "left_semi").select("hash", "content")
    ends = together.groupBy("hash").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    return materialize(ends.where(F.col("low") != F.col("high")).select("hash"))
