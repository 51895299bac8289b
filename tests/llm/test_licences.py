from __future__ import annotations

import random
import re
import time

from roadpulse.llm import licences

LEAST = 0.8
# Made up for the test: short templates with words in common, and one that holds another.
TEMPLATES = [
    ("A", "free to use under the alpha terms"),
    ("B", "free to use under the beta terms"),
    ("C", "free to use under the alpha terms and to share under the alpha terms with all who ask"),
    ("D", "alpha terms"),
]


def _notices(text: str) -> set[tuple[str, str]]:
    """Licences and passages by trying every stretch of words."""
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    best = []
    for order, (licence, template) in enumerate(TEMPLATES):
        wanted = licences.template_bigrams(template)
        longest = 2 * int(len(wanted) * (2 - LEAST) / LEAST)
        for start, first in enumerate(pairs):
            fits = []
            for end in range(start, min(start + longest + 1, len(pairs))):
                stretch = pairs[start : end + 1]
                shared = set(stretch) & wanted
                size = len([p for p in stretch if p not in wanted]) + len(shared)
                dice = 2 * len(shared) / (size + len(wanted))
                if first in wanted and pairs[end] in wanted and pairs[end] not in stretch[:-1] and dice >= LEAST:
                    fits.append((dice * len(shared), dice, -order, start, end, licence))
            best += [max(fits)] if fits else []
    taken = []
    for fit in sorted(best, reverse=True):
        if all(fit[3] > t[4] + 1 or t[3] > fit[4] + 1 for t in taken):
            taken.append(fit)
    return {(t[5], " ".join(words[t[3] : t[4] + 2])) for t in taken}


def test_notices_equal_those_of_trying_every_stretch(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 7)):
            words += rng.choice([t.split() for _, t in TEMPLATES] + [["a", "walk", "by", "the", "river"]])
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(["alpha", "terms", "use", "old"])
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.licence, r.passage) for r in licences.find_licences(docs, TEMPLATES, LEAST).collect()}
    expected = {(n, *notice) for n, text in enumerate(texts) for notice in _notices(text)}
    assert len(expected) > 200
    assert found == expected


def test_a_document_without_an_id_keeps_its_notices(spark):
    text = "Released under the MIT License."
    docs = spark.createDataFrame([(None, text), (None, text), (None, "Old. " + text + " New.")], "doc_id long, text string")
    assert [(r.doc_id, r.licence) for r in licences.find_licences(docs).collect()] == [(None, "MIT")]


def test_a_megabyte_of_notices_takes_seconds(spark):
    text = "".join(f"Released under the MIT License. See {n}.\n" for n in range(25_000)) + "Licensed under CC BY 4.0."
    began = time.monotonic()
    found = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {r.licence for r in found} == {"MIT", "CC-BY-4.0"}
    assert time.monotonic() - began < 90
