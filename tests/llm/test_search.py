from __future__ import annotations

import math
import re
from collections import Counter
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm import search
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(docs, items, count):
    docs = [(doc_id, terms(text)) for doc_id, text in docs]
    number, words = sum(1 for _, t in docs if t), sum(t.total() for _, t in docs)
    holders = Counter(term for _, t in docs for term in t)
    out = []
    for item, text in items:
        scores = []
        for doc_id, t in docs:
            if t:
                length = 75 + 25 * t.total() * number // words
                parts = [
                    n * math.floor(1000 * math.log((2 * number + 2) / (2 * holders[q] + 1))) * (10**9 * t[q] // (1000 * t[q] + 12 * length))
                    for q, n in terms(text).items()
                ]
                scores.append((-sum(parts), doc_id is not None, doc_id or 0))
        best = sorted(s for s in scores if s[0])[:count]
        out += [(item, rank, doc_id if known else None, -score) for rank, (score, known, doc_id) in enumerate(best, 1)]
    return sorted(out, key=str)


def test_search_of_the_tables_equals_scoring_every_document(spark):
    docs, items = (spark.read.parquet(f"{data_dir('odd')}/{name}.parquet") for name in ("documents", "benchmark"))
    got = sorted(map(tuple, search.search(docs, items).collect()), key=str)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], {(r.item_id, r.text) for r in items.collect()}, 20)


def test_odd_documents_and_items(spark, odd_docs, monkeypatch):
    items = [(1, "The RIVER, the river!"), (1, "The RIVER, the river!"), (2, None), (3, "?!"), (4, "über Fluss"), (5, "unheard-of"), (6, "text")]
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as score")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    monkeypatch.setattr(search, "QUERY_BYTES", 10)
    assert sorted(map(tuple, search.search(odd_docs, table, 2).collect()), key=str) == expected(docs, dict.fromkeys(items), 2)
    assert search.search(odd_docs.limit(0), table).count() == 0
    assert search.search(odd_docs, table.limit(0)).count() == 0


cells = st.dictionaries(st.tuples(st.integers(0, 12), st.integers(0, 40)), st.integers(1, 9), min_size=1)


@settings(deadline=None)
@given(cells, st.sets(st.integers(0, 12), min_size=1), st.integers(1, 5), st.integers(1, 50))
def test_grid_search_finds_the_highest_sums(grid, rows, count, at_once):
    row, column = np.array(list(grid)).T
    treap = search.ImpactTreap(row, column, np.array(list(grid.values())))
    rows = np.array(sorted(rows))
    sums = Counter()
    for (r, c), impact in grid.items():
        if r in rows:
            sums[c] += impact * (r + 1)
    with mock.patch.object(search, "AT_ONCE", at_once):
        columns, scores = treap.best(rows, rows + 1, count)
    least = sorted(sums.values(), reverse=True)[:count]
    assert dict(zip(columns.tolist(), scores.tolist())) == {c: s for c, s in sums.items() if s >= min(least, default=1)}
