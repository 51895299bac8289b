"""Near-duplicate documents by SimHash fingerprints, searched with pigeonring filtering.

A fingerprint has 64 bits; documents link when theirs differ in at most ``distance`` bits. Cut the bits
into ``distance + 1`` segments on a ring: if two fingerprints differ in at most ``distance`` bits, there is a
segment from which every chain of consecutive segments keeps within its share of the difference
(Qin and Xiao, 2018). The first segment of that chain is then equal and the second differs in one bit at
most, so that one of its halves is equal too: fingerprints meet in a bucket for the segment and the half, and
most candidates fall to the chain's budgets before their full distance is taken.

A bucket returns a spanning forest of its links, never all pairs. Only distinct fingerprints are
searched, so copies of a text cost one, and a crowded bucket is cut into blocks that are compared two by two
in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadpulse.functions.sizing import broadcast_if_small, materialize
from roadpulse.llm.common import free_name
from roadpulse.operators.network import connected_components

HASH_SEED = 42
BLOCK_ROWS = 20_000
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, A-Z in lower case; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def segment_masks(distance: int) -> list[int]:
    """64 bits cut into ``distance + 1`` segments, as masks."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _halves(mask: int) -> tuple[int, int]:
    low = mask & -mask
    width = mask.bit_count()
    first = low * ((1 << width // 2) - 1)
    return first, mask ^ first


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, distance: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect whatever fingerprints differ in at most ``distance`` bits.

    ``prints`` has distinct longs in ``fingerprint``. Two fingerprints within the distance are joined by a path of
    links, and every link is within the distance; not every pair within it is returned.
    """
    if not 1 <= distance <= 15:
        raise ValueError("the distance must be from 1 to 15 bits")
    masks = segment_masks(distance)
    # (start of the chain, bits that are equal): the start's segment and half of the next one.
    tables = [(i, m | half) for i, m in enumerate(masks) for half in _halves(masks[(i + 1) % len(masks)])]
    buckets = [
        F.struct(
            F.lit(start).alias("start"),
            F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))).alias("bucket"),
        )
        for n, (start, mask) in enumerate(tables)
    ]
    keyed = prints.select("fingerprint", F.explode(F.array(*buckets)).alias("b")).select("b.*", "fingerprint")

    crowded = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
    crowded, _ = broadcast_if_small(crowded.select("bucket", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    dealt = keyed.join(crowded, "bucket", "left").select("start", "bucket", "fingerprint", own.alias("own"), other)
    block = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select(block.alias("bucket"), "start", "fingerprint")

    budgets = [_budgets(masks, start, distance) for start in range(len(masks))]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, values in _runs(batches):
            a, b = spanning_links(values, budgets[start])
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    together = dealt.repartition("bucket").sortWithinPartitions("bucket")
    return together.mapInArrow(linked, "a long, b long").distinct()


def _budgets(masks: list[int], start: int, distance: int) -> list[tuple[np.uint64, int]]:
    """For chains of two segments and more from ``start``: their bits, and how many of them may differ."""
    ring = masks[start:] + masks[:start]
    return [(np.uint64(sum(ring[:n])), n * distance // len(ring)) for n in range(2, len(ring) + 1)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of two or more fingerprints from rows sorted by bucket."""
    rest: list[np.ndarray] = [np.empty(0, np.int64)] * 3
    for batch in chain(batches, [None]):
        if batch is not None:
            rest = [np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns)]
        keys = rest[0]
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        ends = np.append(cuts, len(keys)) if batch is None else cuts
        begins = np.append(0, cuts)[: len(ends)]
        for i in np.flatnonzero(ends - begins > 1):
            yield int(rest[1][begins[i]]), rest[2][begins[i] : ends[i]].view(np.uint64)
        if len(ends):
            rest = [column[ends[-1] :] for column in rest]


def spanning_links(values: np.ndarray, budgets: list[tuple[np.uint64, int]]) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of one bucket's links.

    Each fingerprint reached is compared with those not reached yet, so a bucket full of near copies is
    done after a few comparisons of each.
    """
    waiting, reached = values, np.empty(0, np.uint64)
    links: list[tuple[np.uint64, np.ndarray]] = []
    while len(waiting):
        if not len(reached):
            reached, waiting = waiting[:1], waiting[1:]
        one, reached = reached[0], reached[1:]
        near = np.arange(len(waiting))
        for mask, most in budgets:
            near = near[np.bitwise_count((waiting[near] ^ one) & mask) <= most]
        if len(near):
            links.append((one, waiting[near]))
            reached = np.concatenate([reached, waiting[near]])
            waiting = np.delete(waiting, near)
    if not links:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate([np.full(len(b), a) for a, b in links]), np.concatenate([b for _, b in links])


def near_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is a long, 0 for a null text or one without words, which links like any other. ``component_id`` is
    the smallest id that links lead to, the row's own included; null ids have no say in it. Repeated rows
    fall in one group. An empty table gives an empty result; other columns of ``docs`` are not read.
    """
    rows = materialize(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    )
    firsts = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = materialize(near_links(firsts.select("fingerprint"), distance))
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    groups = materialize(connected_components(ends, links).withColumnRenamed("node", "fingerprint"))
    smallest = groups.join(firsts, "fingerprint").groupBy("component").agg(F.min("first").alias("component_id"))
    merged = groups.join(smallest, "component").select("fingerprint", "component_id")
    labels = materialize(
        firsts.join(merged, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "first").alias("component_id")
        )
    )
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that share an id are one document and stay or go together; rows with a null id stay.
    """
    gone = free_name(docs, "_gone")
    groups = near_groups(docs, shingle_words, distance, id_col, text_col)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(gone)).distinct()
    dropped, _ = broadcast_if_small(dropped)
    return docs.join(dropped, docs[id_col] == dropped[gone], "left_anti")
