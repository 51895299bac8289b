"""Event-type categories: from the taxonomy, or from what stored history already says.

The taxonomy is a small dimension (one row per type key), so it is resolved once and joined
by broadcast after a row-count check. History is reduced to one row per type by aggregation
before it meets the batch, so a popular type never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.parse import empty_to_null
from roadpulse.functions.sizing import broadcast_if_small

CATEGORIES = ("accident", "construction", "other")
DEFAULT_CATEGORY = "other"

# Text some loads wrote into the category column instead of a real NULL.
NULL_CATEGORY_TEXT = "null"


def taxonomy_resolve(event_types: DataFrame) -> DataFrame:
    """One category per type key; the entry with the greatest ``entry_no`` wins a repeated key."""
    return event_types.groupBy("event_type").agg(F.max_by("event_category", "entry_no").alias("event_category"))


def taxonomy_side(taxonomy: DataFrame) -> DataFrame:
    """The resolved taxonomy keyed for lookups, materialised and broadcast when it passes the size check."""
    resolved = taxonomy_resolve(taxonomy).select(
        F.col("event_type").alias("_type_key"), F.col("event_category").alias("_taxonomy_category")
    )
    return broadcast_if_small(resolved)[0]


def categorize_lookup(
    df: DataFrame, taxonomy: DataFrame, type_col: str = "event_type", side: DataFrame | None = None
) -> DataFrame:
    """Add ``event_category``: the taxonomy category of the lower-cased, untrimmed type, else 'other'.

    ``taxonomy`` is the raw taxonomy table (``entry_no``, ``event_type``, ``event_category``);
    ``side`` may carry its prepared lookup side (``taxonomy_side``) for reuse across batches.
    """
    if side is None:
        side = taxonomy_side(taxonomy)
    out = df.withColumn("_type_key", F.lower(F.col(type_col))).join(side, "_type_key", "left")
    return out.withColumn("event_category", F.coalesce("_taxonomy_category", F.lit(DEFAULT_CATEGORY))).drop(
        "_type_key", "_taxonomy_category"
    )


def feed_type_categories(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each distinct feed type spelling (empty as NULL) with its taxonomy category."""
    types = raw.select(empty_to_null("eventType").alias("event_type")).distinct()
    return categorize_lookup(types, taxonomy).select("event_type", "event_category")


def history_categories(stored: DataFrame) -> DataFrame:
    """Per exact stored type, its most frequent real category, ties to the alphabetically first."""
    usable = stored.where(
        F.col("event_type").isNotNull()
        & F.col("event_category").isNotNull()
        & (F.col("event_category") != NULL_CATEGORY_TEXT)
    )
    counts = usable.groupBy("event_type", "event_category").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("event_type").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("event_category").alias("c")))["c"].alias(
            "event_category"
        )
    )


def categorize_from_history(df: DataFrame, stored: DataFrame, type_col: str = "event_type") -> DataFrame:
    """Add ``event_category`` from stored rows of exactly the same type; NULL when history has none."""
    hist = history_categories(stored).select(
        F.col("event_type").alias("_hist_type"), F.col("event_category").alias("_hist_category")
    )
    side, _ = broadcast_if_small(hist)
    out = df.join(side, F.col(type_col) == F.col("_hist_type"), "left")
    return out.withColumn("event_category", F.col("_hist_category")).drop("_hist_type", "_hist_category")


def feed_type_history_categories(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct feed type spelling (empty as NULL) with the category stored history gives it."""
    types = raw.select(empty_to_null("eventType").alias("event_type")).distinct()
    return categorize_from_history(types, stored).select("event_type", "event_category")


def category_history_conflicts(stored: DataFrame) -> DataFrame:
    """Stored types carrying two or more real categories, with the one history-based loading picks."""
    usable = stored.where(
        F.col("event_type").isNotNull()
        & F.col("event_category").isNotNull()
        & (F.col("event_category") != NULL_CATEGORY_TEXT)
    )
    counts = usable.groupBy("event_type", "event_category").agg(F.count(F.lit(1)).alias("n"))
    per_type = counts.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_categories"),
        F.sort_array(F.collect_list("event_category")).alias("categories"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("event_category").alias("c")))["c"].alias("chosen"),
    )
    return per_type.where(F.col("n_categories") >= 2)


def unknown_event_types(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Lower-cased feed type spellings the taxonomy does not know, with record and event counts."""
    keys = taxonomy.select(F.col("event_type").alias("_key")).distinct()
    side, _ = broadcast_if_small(keys)
    typed = raw.where(F.col("eventType").isNotNull() & (F.col("eventType") != "")).select(
        F.lower("eventType").alias("event_type"), F.col("id")
    )
    unknown = typed.join(side, F.col("event_type") == F.col("_key"), "left_anti")
    return unknown.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(F.col("id").isNotNull(), F.col("id"))).alias("events"),
    )
