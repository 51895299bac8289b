"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents are laid end to end, each as long as the
copies expected of it (target over size), a random offset is added, and a document is taken once for
every whole number its stretch crosses: never more than one copy off its expectation. Documents lie in
order of their size, so every part of the size range is drawn evenly and the words taken come near
the target. A source with few documents, some of them long, can still miss it; such sources are drawn anew with their
documents laid out in other orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sizing import broadcast_if_small, materialize
from roadpulse.llm.common import free_name, numbered, word_count

UNIT = 1 << 24
"""Expected copies are counted in whole parts of this size, so that sums over any number of rows are exact."""
TRIES = 16
"""Draws that are compared in one pass over the rows."""
STRIDES = [103, 107, 109, 113, 127, 131, 137, 139, 149, 151, 157, 163, 167, 173, 179, 181, 191, 193, 197, 199]
"""Primes, whose remainders differ for small sources too. The rows of a source are also laid out in steps of these."""
PLANNED = ["source", "source_size", "target", "first", "docs"]


def source_targets(sources: DataFrame, most_copies: int = 3) -> DataFrame:
    """Share the total size of all sources among them by weight: ``sources`` with a column ``target``.

    ``sources`` has ``source_size`` and a positive ``weight``. No source gets more than ``most_copies``
    times its size; what it can't take is shared by weight among the others, until none is above.
    """
    full = F.col("source_size") * F.lit(most_copies).cast("double")
    total = sources.agg(F.sum("source_size").cast("double")).first()[0] or 0.0
    level, before = 0.0, -1.0
    while level > before:
        capped = full <= F.lit(level) * F.col("weight")
        rest = sources.agg(
            F.sum(F.when(capped, full).otherwise(0.0)).alias("taken"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        before = level
        if rest["weight"]:
            level = max(level, (total - rest["taken"]) / rest["weight"])
    return sources.withColumn("target", F.least(full, F.lit(level) * F.col("weight")))


def ranked_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in order of their names (null last), the weights in turn, over and over."""
    ranked = numbered(sizes, [F.col("source").asc_nulls_last()], "rank")
    turn = F.pmod(F.col("rank"), F.lit(len(weights))).cast("int")
    return ranked.select("source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"))


def mix(
    docs: DataFrame,
    weights: list[float],
    most_copies: int = 3,
    seed: int = 17,
    near: float = 0.01,
    turns: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each row: ``doc_id, source, size, source_size, target, copies``.

    ``size`` is the number of words (0 for a null text); ``source_size`` and ``target`` belong to the
    row's source, a null source being one of its own. ``copies`` is 0 for a row left out and at most
    ``most_copies``. Several random offsets are tried for each source, and the one that comes nearest its target is used. Sources
    that are further than the share ``near`` from their target are tried again in other orders, up to ``turns`` times in all. The
    same rows and ``seed`` give the same mix. Repeated rows are drawn one by one. An empty table gives an
    empty result; other columns of ``docs`` are not read.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
        )
    )
    sizes = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = source_targets(materialize(ranked_weights(sizes, weights)), most_copies)

    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")]
    rows = numbered(sized, order, "at")
    firsts = rows.groupBy("source").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("docs"))
    rate = F.coalesce(F.round(F.col("target") / F.nullif("source_size", F.lit(0)) * UNIT), F.lit(0)).cast("long")
    no_draw = F.lit(None).cast("struct<miss:double,stride:long,offset:long>")
    plan = materialize(_join_source(firsts, targets).select(*PLANNED, rate.alias("rate"), no_draw.alias("draw")))

    open_ones = F.col("draw").isNull() | (F.col("draw.miss") > near * F.col("target"))
    for turn in range(turns):
        missed = plan.where(open_ones)
        if missed.isEmpty():
            break
        plan = materialize(plan.where(~open_ones).union(_tried(rows, missed, seed, turn)))
    return _join_source(rows, broadcast_if_small(plan)[0]).select(
        "doc_id", "source", "size", "source_size", "target", _crossed(F.col("draw.stride"), F.col("draw.offset")).alias("copies")
    )


def _tried(rows: DataFrame, plan: DataFrame, seed: int, turn: int) -> DataFrame:
    """The sources of ``plan`` with the best draw so far, after ``TRIES`` more. The first turn keeps documents in order of size."""

    def drawn(n: int) -> tuple[Column, Column]:
        def number(what: str) -> Column:
            return F.xxhash64(F.lit(seed), F.lit(turn * TRIES + n), F.lit(what), F.col("source"))

        step = F.get(F.array(*map(F.lit, STRIDES)), F.pmod(number("stride"), F.lit(len(STRIDES))).cast("int")).cast("long")
        # A stride visits every document once unless it divides their number.
        stride = F.when(F.lit(turn > 0) & (F.col("docs") % step != 0), step).otherwise(F.lit(1).cast("long"))
        return stride, F.pmod(number("offset"), F.lit(UNIT))

    keys = [*PLANNED, "rate", "draw"]
    sums = [F.sum(F.col("size") * _crossed(*drawn(n))).alias(f"taken{n}") for n in range(TRIES)]
    tried = _join_source(rows.select("source", "size", "at"), broadcast_if_small(plan)[0]).groupBy(*keys).agg(*sums)
    draws = []
    for n in range(TRIES):
        stride, offset = drawn(n)
        miss = F.abs(F.col(f"taken{n}") - F.col("target"))
        draws.append(F.struct(miss.alias("miss"), stride.alias("stride"), offset.alias("offset")))
    return tried.select(*PLANNED, "rate", F.array_min(F.array("draw", *draws)).alias("draw"))


def _crossed(stride: Column, offset: Column) -> Column:
    """Whole numbers that a row's stretch of expected copies crosses, with the source's rows laid out ``stride`` places apart."""
    start = F.pmod((F.col("at") - F.col("first")) * stride, F.col("docs")) * F.col("rate") + offset
    return F.floor((start + F.col("rate")) / UNIT) - F.floor(start / UNIT)


def _join_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on the source, null included."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def take(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them. Rows that share an id are taken equally often."""
    key, copies = free_name(docs, "_mixed_id"), free_name(docs, "_copies")
    wanted = mixed.groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies)).where(F.col(copies) > 0)
    found = docs.join(wanted, F.col(id_col).eqNullSafe(F.col(key)))
    turns = F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))
    return found.withColumn(copies, turns).select(*[docs[f"`{c}`"] for c in docs.columns])
