"""Deduplication of a batch, the keyed upsert into the event table, and road-code write-back.

Deduplication is an arg-max aggregate per key rather than a window: each map task reduces its
share of a key to one candidate before the shuffle, so a key holding a large fraction of all
records never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sizing import broadcast_if_small
from roadpulse.schemas import EVENT_COLUMNS, LOADED_COLUMNS

# Survivor order after run and update recency: the remaining columns in event-table order,
# each descending with NULLs last (Spark orders NULL below any value, so max() skips them).
TIEBREAK_COLUMNS = tuple(c for c in EVENT_COLUMNS[1:-1] if c != "open_time")


def dedup_events(
    rows: DataFrame, priority: tuple[str | Column, ...] = ("fetched_at", "batch_id"), key: tuple[str, ...] = ("event_id",)
) -> DataFrame:
    """One row per ``key``: the greatest by ``priority``, then ``open_time``, then the other columns.

    ``priority`` lists the columns (or expressions) compared first, all descending; the default
    prefers the latest run. Identical rows collapse; the result does not depend on input order.
    """
    payload = [c for c in rows.columns if c not in key]
    compared = {p if isinstance(p, str) else f"_p{i}": F.col(p) if isinstance(p, str) else p for i, p in enumerate(priority)}
    # Every column is stored once, at the first place where it counts.
    for c in ("open_time", *TIEBREAK_COLUMNS, *payload):
        compared.setdefault(c, F.col(c))
    best = rows.groupBy(*key).agg(F.max(F.struct(*[value.alias(c) for c, value in compared.items()])).alias("_best"))
    return best.select(*key, *[F.col("_best").getField(c).alias(c) for c in payload])


def upsert_events(stored: DataFrame, batch: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Merge a deduplicated batch into the event table.

    New keys are inserted with a NULL road code. Existing keys take all eighteen loaded columns
    from the batch, NULLs included and regardless of recency, and keep their stored ``tmc``.
    Keys only stored are unchanged. Applying the same batch twice gives the same table.
    ``carry`` names extra stored columns to keep (NULL for new keys).
    """
    b = batch.select(
        *[F.col(c).alias(f"_b_{c}") for c in LOADED_COLUMNS], F.lit(True).alias("_in_batch")
    )
    joined = stored.select(*EVENT_COLUMNS, *carry).join(b, F.col("event_id") == F.col("_b_event_id"), "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    cols = [F.coalesce(F.col("_b_event_id"), F.col("event_id")).alias("event_id")]
    cols += [F.when(in_batch, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in LOADED_COLUMNS[1:]]
    cols.append(F.col("tmc"))
    return joined.select(*cols, *carry)


def fill_missing_tmc(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Write matched codes into rows whose ``tmc`` is NULL; a code already set is never replaced.

    The matches are materialised first; when they pass the broadcast size check the table is
    joined without being shuffled.
    """
    m, _ = broadcast_if_small(matches.select(F.col("event_id").alias("_m_event_id"), F.col("tmc").alias("_m_tmc")))
    joined = events.join(m, F.col("event_id") == F.col("_m_event_id"), "left")
    return joined.select(
        *[F.coalesce(F.col("tmc"), F.col("_m_tmc")).alias("tmc") if c == "tmc" else F.col(c) for c in events.columns]
    )
