from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from roadpulse.llm import collocations
from tests.conftest import data_dir


def expected(rows, top, least):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        often = {phrase: n for phrase, n in f.items() if len(phrase) > 1 and n >= least}
        covered = {
            phrase[i : i + size]
            for phrase, n in often.items()
            for size in range(2, len(phrase))
            for i in range(len(phrase) - size + 1)
            if 100 * n >= 80 * f[phrase[i : i + size]]
        }
        ranked = []
        for phrase in often.keys() - covered:
            a = f[phrase]
            score, k = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 10])
def test_phrases_of_the_table(spark, top):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    got = sorted(map(tuple, collocations.collocations(docs, top).collect()))
    assert got == expected([(r.lang, r.text) for r in docs.collect()], top, 30)


def test_growth_goes_on_where_longer_phrases_cover_the_best_pairs(spark, monkeypatch):
    """Made-up texts whose best pairs all stand inside longer phrases, so that the first score to settle leaves too few."""
    draw = random.Random(5)
    sets = [[f"{a}{i}" for i in range(4)] for a in "abcdefgh"]
    loose = [f"w{i}" for i in range(6)]
    texts = []
    for _ in range(400):
        words = []
        for _ in range(12):
            words += draw.choice(sets) if draw.random() < 0.5 else draw.choices(loose, k=3)
        texts.append(" ".join(words))
    rows = [(draw.choice(["x", "y", None]), t) for t in texts]
    rounds = []
    grow = collocations._grow
    monkeypatch.setattr(collocations, "_grow", lambda *args: rounds.append(1) or grow(*args))
    got = sorted(map(tuple, collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), 9, 5).collect()))
    assert got == expected(rows, 9, 5)
    assert len(rounds) > 1


def test_odd_documents(odd_docs):
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, collocations.collocations(odd_docs, 5, 2).collect())) == expected(rows, 5, 2)
    assert collocations.collocations(odd_docs.limit(0)).count() == 0
