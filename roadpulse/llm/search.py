"""Ranked lexical search: the documents that match each query text best.

The documents of a task are put in a grid of terms by documents. A cell holds the impact of the term on the document, and a
K2-treap stores the grid: a quadtree whose cells know the highest impact inside them, with empty cells left out and a cell
with one impact kept whole. A query follows the row of each of its terms down the tree, all rows together. The highest
impacts of the rows in a range of documents bound every score in that range, so the most promising ranges are halved
first, and the search ends when no range can reach the scores already found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.arrow_text import byte_table, pieces, translated, words_of

TERMS = byte_table({b: 32 for b in range(128) if not chr(b).isalnum()})
"""Terms are runs of letters and digits; every character outside ASCII counts as a letter."""
QUERY_BYTES = 16 << 20
"""Queries are searched in groups of about this many characters, each group copied to every task."""
BLOCK_BYTES = 32 << 20
"""Text that one grid covers."""
AT_ONCE = 256
"""Ranges of documents that are halved in one step."""

_ONES = np.array([bin(m).count("1") for m in range(16)])


def _spread(values: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers, moved to the even places."""
    values = values.astype(np.uint64)
    for shift, mask in [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)]:
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


class ImpactTreap:
    """A K2-treap over the cells ``(row, column)`` with their impacts; no cell is given twice and impacts are positive."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        self.depth = max(int(rows.max()), int(columns.max()), 1).bit_length()
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, rows, columns, impacts = codes[order], rows[order], columns[order], impacts[order]
        # Node 0 is an empty cell and node 1 the whole grid.
        top, masks, row, column = [[0], [impacts.max()]], [[0]], [[-1, -1]], [[-1, -1]]
        points = np.arange(len(codes))
        for level in range(1, self.depth + 1):
            if not len(points):
                break
            code = codes[points] >> np.uint64(2 * (self.depth - level))
            starts = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
            sizes = np.diff(np.append(starts, len(points)))
            parent, quadrant = code[starts] >> np.uint64(2), (code[starts] & np.uint64(3)).astype(np.uint8)
            families = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
            inner = np.bitwise_or.reduceat(np.uint8(1) << quadrant, families)
            mask = np.zeros(len(top[-1]), np.uint8)
            mask[np.asarray(row[-1])[-len(top[-1]):] < 0] = inner
            masks.append(mask)
            top.append(np.maximum.reduceat(impacts[points], starts))
            alone = sizes == 1
            row.append(np.where(alone, rows[points[starts]], -1))
            column.append(np.where(alone, columns[points[starts]], -1))
            points = points[np.repeat(~alone, sizes)]
        masks.append(np.zeros(len(top[-1]), np.uint8))
        self.top, self.mask = np.concatenate(top).astype(np.int64), np.concatenate(masks).astype(np.uint8)
        self.row, self.column = np.concatenate(row).astype(np.int64), np.concatenate(column).astype(np.int64)
        children = _ONES[self.mask]
        self.first = 2 + np.cumsum(children) - children

    def _half(self, nodes: np.ndarray, rows: np.ndarray, shift: np.ndarray, half: int) -> np.ndarray:
        """For cells on the paths of ``rows``: the next cells on them in one half of their columns, 0 where there is nothing."""
        mask, alone = self.mask[nodes], self.row[nodes] >= 0
        quadrant = ((rows >> shift) & 1) * 2 + half
        below = self.first[nodes] + _ONES[mask & ((1 << quadrant) - 1)]
        below = np.where((mask >> quadrant) & 1, below, 0)
        below = np.where(alone & ((self.column[nodes] >> shift) & 1 == half), nodes, below)
        # A cell kept whole may belong to another row.
        return np.where((self.row[below] >= 0) & (self.row[below] != rows), 0, below)

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and their sums of weighted impacts: the ``count`` highest sums above 0, and all that equal the last of them."""
        nodes, level, column = np.ones((1, len(rows)), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound = np.full(1, np.iinfo(np.int64).max)
        found, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        while len(bound):
            take = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
            stay = np.ones(len(bound), bool)
            stay[take] = False
            shift = (self.depth - 1 - level[take])[:, None]
            halves = [self._half(nodes[take], rows, shift, half) for half in (0, 1)]
            new_nodes, new_level = np.concatenate(halves), np.tile(level[take] + 1, 2)
            new_column = np.concatenate([column[take] * 2, column[take] * 2 + 1])
            new_bound = self.top[new_nodes] @ weights
            done = (new_level == self.depth) & (new_bound >= least)
            if done.any():
                found, scores = np.append(found, new_column[done]), np.append(scores, new_bound[done])
                if len(scores) >= count:
                    least = max(least, int(np.partition(scores, -count)[-count]))
                    found, scores = found[scores >= least], scores[scores >= least]
            stay &= bound >= least
            more = (new_level < self.depth) & (new_bound >= least)
            nodes, level = np.concatenate([nodes[stay], new_nodes[more]]), np.append(level[stay], new_level[more])
            column, bound = np.append(column[stay], new_column[more]), np.append(bound[stay], new_bound[more])
        return found, scores


@dataclass
class Queries:
    """Query texts as terms, with what the whole collection says about these."""

    terms: pa.Array
    items: list[tuple[int, np.ndarray, np.ndarray]]
    """The id of each item, its terms' places in ``terms`` and how often it has them."""
    documents: int = 0
    words: int = 0
    weights: np.ndarray | None = None


def _terms_of(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text, and how often which text has which of the ``known`` terms."""
    words, owner = words_of(translated(texts, TERMS))
    coded = words.dictionary_encode()
    place = pc.fill_null(pc.index_in(coded.dictionary, known), -1).to_numpy().astype(np.int64)
    place = place[coded.indices.to_numpy()] if len(words) else np.empty(0, np.int64)
    hits = place >= 0
    cells, times = np.unique(owner[hits].astype(np.int64) * len(known) + place[hits], return_counts=True)
    return np.bincount(owner, minlength=len(texts)), cells // max(len(known), 1), cells % max(len(known), 1), times


def _query_groups(items: DataFrame, item_col: str, text_col: str) -> Iterator[Queries]:
    """The items in groups of bounded size."""

    def group(texts: list[tuple[int, str]]) -> Queries:
        cut = [(item, Counter(words_of(translated(pa.array([text]), TERMS))[0].to_pylist())) for item, text in texts]
        terms = sorted(set().union(*[counts for _, counts in cut]))
        place = {term: i for i, term in enumerate(terms)}
        return Queries(pa.array(terms, pa.string()), [
            (item, np.array([place[t] for t in counts], np.int64), np.array(list(counts.values()), np.int64))
            for item, counts in cut if counts
        ])

    texts, size = [], 0
    for row in items.where(F.col(text_col).isNotNull()).select(item_col, text_col).distinct().toLocalIterator():
        texts.append((row[0], row[1]))
        size += len(row[1])
        if size >= QUERY_BYTES:
            yield group(texts)
            texts, size = [], 0
    if texts:
        yield group(texts)


def _weigh(docs: DataFrame, queries: Queries) -> Queries:
    """``queries`` with the size of the collection and the weight of each term, by the number of documents that have it."""
    terms = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms.value) + 2, np.int64)
        for piece in pieces(batches, "text", BLOCK_BYTES):
            sizes, _, which, _ = _terms_of(piece["text"], terms.value)
            total += np.append(np.bincount(which, minlength=len(terms.value)), [(sizes > 0).sum(), sizes.sum()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "number"])

    sums = docs.select("text").mapInArrow(counted, "term long, number long").groupBy("term").agg(F.sum("number").alias("number"))
    number = np.zeros(len(queries.terms) + 2, np.int64)
    for row in sums.toLocalIterator():
        number[row["term"]] = row["number"]
    documents = int(number[-2])
    weights = [floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in number[:-2].tolist()]
    return Queries(queries.terms, queries.items, documents, int(number[-1]), np.array(weights, np.int64))


def _search(docs: DataFrame, queries: Queries, count: int) -> DataFrame:
    """The best documents of each grid for each item: ``item_id, doc_id, score``."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        for piece in pieces(batches, "text", BLOCK_BYTES):
            sizes, owner, term, times = _terms_of(piece["text"], q.terms)
            if not len(owner):
                continue
            length = 75 + 25 * sizes.astype(np.int64) * q.documents // q.words
            impacts = 1_000_000_000 * times // (1000 * times + 12 * length[owner])
            cells = impacts > 0
            if not cells.any():
                continue
            grid = ImpactTreap(term[cells], owner[cells], impacts[cells])
            for item, terms, repeats in q.items:
                found, scores = grid.best(terms, q.weights[terms] * repeats, count)
                if len(found):
                    ids = piece["doc_id"].take(pa.array(found))
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int64()), ids, pa.array(scores)], ["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(searched, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` documents that match each item best: ``item_id, rank, doc_id, score``; equal scores go by ``doc_id``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. A document's score adds up, over the terms of the item and
    as often as the item has them, the rarity of the term times how prominent it is in the document for its length. Only scores
    above 0 count. Null and empty texts match nothing; repeated documents each take a rank, those without an id the first of
    their score; an item that occurs twice with the same text is one, and items that share an id are ranked together. Empty
    tables give an empty result, and other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for queries in _query_groups(items, "item_id", "text"):
        if queries.items:
            found = found.unionAll(_search(docs, _weigh(docs, queries), count))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
