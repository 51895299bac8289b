"""Benchmark items inside training documents.

Every window of a document that is as long as some benchmark item is compared with it by the exact weighted similarity of
their word shingles. A shingle weighs the more, the fewer items it stands in. An index from shingles to items tells which
items a document shares any with, and running sums of the shared weight bound the similarity of all windows at once, so
only windows that can reach the threshold are compared shingle by shingle and none that does is missed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import fsum

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadpulse.llm.common import free_name

MOST_BYTES = 64 << 20
"""Text of a benchmark that the tasks are given."""
ROUNDING = 1e-9
"""By how much a bound may fall short of the similarity through rounding."""
# Letters in lower case, ASCII punctuation and white space as a space; bytes of other letters stay.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Hashes of the word shingles of a text in order; a shorter text is one shingle, one without words has none."""
    words = (text or "").lower().encode().translate(_PLAIN).split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxh64_intdigest, words), np.uint64)
    size = min(size, len(each))
    mixed = np.zeros(len(each) - size + 1, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[i : len(each) - size + 1 + i]
        mixed ^= mixed >> np.uint64(29)
    return mixed


@dataclass
class BenchmarkIndex:
    """The items of a benchmark, ready to be looked up in texts."""

    items: list[tuple[int, np.ndarray]]
    shingle_words: int
    least: float
    shorter: list[BenchmarkIndex] = field(default_factory=list)
    """Items with fewer words than a shingle, by their number of words: longer texts are cut into shingles of that length for them."""

    def __post_init__(self) -> None:
        count = len(self.items)
        every = np.concatenate([np.empty(0, np.uint64), *[hashes for _, hashes in self.items]])
        owners = np.repeat(np.arange(count), [len(hashes) for _, hashes in self.items])
        self.known, which = np.unique(every, return_inverse=True)
        pairs = np.unique(which * count + owners)
        # The items with shingle i are owners[first[i] : first[i + 1]].
        self.owners = pairs % max(count, 1)
        self.first = np.searchsorted(pairs, np.arange(len(self.known) + 1) * count)
        self.weight = np.log1p(count / np.diff(self.first))
        self.other = float(np.log1p(count))
        self.totals = np.bincount(owners, self.weight[which], count)

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the shingles some item has, their places in ``known``, and the weights of all."""
        at = np.searchsorted(self.known, hashes)
        hits = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] == hashes) if len(self.known) else at[:0]
        weights = np.full(len(hashes), self.other)
        weights[hits] = self.weight[at[hits]]
        return hits, at[hits], weights

    def similarity(self, one: np.ndarray, two: np.ndarray) -> float:
        """Weighted Jaccard similarity of two bags of shingles."""
        a, b = Counter(one.tolist()), Counter(two.tolist())
        either = a | b
        weight = dict(zip(either, self._look_up(np.fromiter(either, np.uint64))[2].tolist()))
        return fsum(n * weight[h] for h, n in (a & b).items()) / fsum(n * weight[h] for h, n in either.items())

    def found_in(self, text: str | None) -> dict[int, tuple[float, int]]:
        """For each item in the text: the best similarity and the word where that window starts."""
        found = self._found_in(text)
        for index in self.shorter:
            for item, (alike, start) in index._found_in(text).items():
                if alike > found.get(item, (0.0, 0))[0]:
                    found[item] = (alike, start)
        return found

    def _found_in(self, text: str | None) -> dict[int, tuple[float, int]]:
        """``found_in`` for the items that aren't shorter than a shingle."""
        hashes = shingle_hashes(text, self.shingle_words)
        hits, known, weights = self._look_up(hashes)
        found: dict[int, tuple[float, int]] = {}
        if not len(hits):
            return found
        # Every hit once for each item that has the shingle.
        many = self.first[known + 1] - self.first[known]
        owners = self.owners[np.repeat(self.first[known + 1] - np.cumsum(many), many) + np.arange(many.sum())]
        hits = np.repeat(hits, many)
        places, which = np.unique(owners, return_inverse=True)
        enough = np.bincount(which, weights[hits]) >= self.least * self.totals[places] - ROUNDING
        for place in places[enough].tolist():
            item = self.items[place][0]
            alike, start = self._best_window(place, hashes, weights, hits[owners == place])
            if alike >= self.least and alike > found.get(item, (0.0, 0))[0]:
                found[item] = (alike, start)
        return found

    def _best_window(self, place: int, hashes: np.ndarray, weights: np.ndarray, hits: np.ndarray) -> tuple[float, int]:
        """The highest similarity of an item with a window of its length, and the first start of such a window.

        A text shorter than the item is one window. Similarities below ``least`` may be given as 0.
        """
        own = self.items[place][1]
        width = min(len(own), len(hashes))
        shared = np.zeros(len(hashes))
        shared[hits] = weights[hits]
        # Shingles that a window repeats more often than the item count too often here, so this is an upper bound.
        shared = np.minimum(_window_sums(shared, width), self.totals[place])
        bound = shared / (_window_sums(weights, width) + self.totals[place] - shared)
        starts = np.flatnonzero(bound >= self.least - ROUNDING)
        best = (0.0, 0)
        for start in starts[np.argsort(-bound[starts], kind="stable")].tolist():
            if bound[start] < best[0] - ROUNDING:
                break
            alike = self.similarity(hashes[start : start + width], own)
            if (alike, -start) > (best[0], -best[1]):
                best = (alike, start)
        return best


def _window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """The sum of ``width`` values from each place on."""
    sums = np.concatenate([np.zeros(1), np.cumsum(values)])
    return sums[width:] - sums[:-width]


def benchmark_index(benchmark: DataFrame, shingle_words: int = 5, least: float = 0.8) -> BenchmarkIndex:
    """Index the texts of ``benchmark`` (``item_id, text``), which every task gets a copy of.

    Benchmarks are test sets of bounded size; one of over ``MOST_BYTES`` is refused before any of it is collected. Items that are null or
    have no words are left out, and equal texts with different ids are all kept. An item of few words is found wherever these stand.
    """
    rows = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    if size > MOST_BYTES:
        raise ValueError(f"a benchmark of {size} bytes is too large to be copied to every task; search it in parts")
    items: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        words = min(shingle_words, len(shingle_hashes(row["text"], 1)))
        items[words].append((row["item_id"], shingle_hashes(row["text"], shingle_words)))
    shorter = [BenchmarkIndex(items[words], words, least) for words in range(1, shingle_words) if items[words]]
    return BenchmarkIndex(items[shingle_words], shingle_words, least, shorter)


def contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """The benchmark items found in ``docs``: ``doc_id, item_id, similarity, start_word``.

    One row per document and item, with the most similar window and the word (from 0) where it starts. Documents without a
    match, with a null text or without words give no row; repeated rows give theirs again; an empty table or benchmark gives
    none. Other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, item, alike, start)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for item, (alike, start) in shared.value.found_in(text).items()
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "start_word"])

    return docs.select("doc_id", "text").mapInPandas(searched, "doc_id long, item_id long, similarity double, start_word long")


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """The rows of ``docs`` without any benchmark item, with all their columns.

    Each row is judged by its own text: repeated rows stay or go alike, null and empty texts stay, and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    name = free_name(docs, "_leaks")

    @F.pandas_udf("boolean")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(shared.value.found_in(t)) for t in texts], dtype=bool)

    return docs.withColumn(name, leaks("text")).where(~F.col(name)).drop(name)
