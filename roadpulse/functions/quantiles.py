"""Exact medians per group without gathering a group into one task.

A median needs ranks, and ranking a group usually means sorting all of it in one place. Here
the work is split in two bounded steps: a histogram over whole-unit buckets (an aggregate,
combined map-side) locates the bucket holding each middle rank, and only the values inside
those buckets are counted exactly. Both windows below run over aggregated rows (distinct
buckets, then distinct values of one bucket), never over the raw rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _group_key(keys: list[str]) -> Column:
    # One non-NULL text key per group, so NULL group values still join (to_json drops NULL fields).
    return F.to_json(F.struct(*[F.col(k) for k in keys])) if keys else F.lit("{}")


def exact_median(df: DataFrame, keys: list[str], value: str, bucket_width: float = 1.0) -> DataFrame:
    """Per group of ``keys``: the median of non-NULL ``value`` (mean of the two middle values for an even count)."""
    v = df.where(F.col(value).isNotNull()).select(
        _group_key(keys).alias("_g"), F.col(value).cast("double").alias("_v")
    )
    v = v.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    names = df.where(F.col(value).isNotNull()).groupBy(_group_key(keys).alias("_g")).agg(
        *[F.first(k, ignorenulls=False).alias(k) for k in keys], F.count(F.lit(1)).alias("_n")
    )

    hist = v.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_before", F.col("_cum") - F.col("_c"))
    ranks = names.select(
        "_g",
        F.floor((F.col("_n") + 1) / 2).cast("long").alias("_r_lo"),
        F.ceil((F.col("_n") + 1) / 2).cast("long").alias("_r_hi"),
    )
    hist = hist.join(ranks, "_g")
    hits_lo = (F.col("_r_lo") > F.col("_before")) & (F.col("_r_lo") <= F.col("_cum"))
    hits_hi = (F.col("_r_hi") > F.col("_before")) & (F.col("_r_hi") <= F.col("_cum"))
    targets = hist.where(hits_lo | hits_hi).select("_g", "_b", "_before", "_r_lo", "_r_hi")

    inside = v.join(targets, ["_g", "_b"])
    counted = inside.groupBy("_g", "_b", "_before", "_r_lo", "_r_hi", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    upto_v = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counted.withColumn("_cum", F.col("_before") + F.sum("_vc").over(upto_v)).withColumn(
        "_from", F.col("_cum") - F.col("_vc")
    )
    lo = F.when((F.col("_r_lo") > F.col("_from")) & (F.col("_r_lo") <= F.col("_cum")), F.col("_v"))
    hi = F.when((F.col("_r_hi") > F.col("_from")) & (F.col("_r_hi") <= F.col("_cum")), F.col("_v"))
    picked = counted.groupBy("_g").agg(F.max(lo).alias("_lo"), F.max(hi).alias("_hi"))
    out = names.join(picked, "_g").select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))
    return out
