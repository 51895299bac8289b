from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from roadpulse.llm import exact_dedup, line_dedup, near_dedup
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def expected_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = Counter()
    for text, members in groups.items():
        keep = min(members)[3]
        sha = hashlib.sha256(text.encode()).hexdigest()
        out.update((m[3], keep, len(members), m[3] == keep, sha) for m in members)
    return out


@pytest.mark.parametrize("bits", [128, 4])
def test_equal_documents_also_when_hashes_collide(spark, odd_docs, bits):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert Counter(rows(exact_dedup.exact_groups(odd_docs, hash_bits=bits))) == expected_groups(docs)


def test_equal_documents_of_the_table(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    assert Counter(rows(exact_dedup.exact_groups(docs))) == expected_groups([(r.doc_id, r.text) for r in docs.collect()])


def plain_simhash(text, size=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "É É Ünd a\x0bb\x0cc d d d d", "x y z " * 50])
def test_simhash_matches_its_definition(text):
    assert near_dedup.simhash(text, 3) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize(("distance", "block_rows"), [(3, 20_000), (3, 7), (2, 20_000), (5, 20_000)])
def test_links_connect_all_close_fingerprints(spark, distance, block_rows):
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))) for c in centres for _ in range(12)}
    values = np.array(sorted(prints), np.uint64)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in rows(near_dedup.near_links(df, distance, block_rows))]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance]
    assert roots(prints, links) == roots(prints, close)


def roots(nodes, links):
    """Smallest node that each one is connected with."""
    above = {n: n for n in nodes}

    def top(n):
        while above[n] != n:
            n = above[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        above[high] = low
    return {n: top(n) for n in nodes}


def test_near_duplicates_of_odd_documents(odd_docs):
    found = rows(near_dedup.near_groups(odd_docs))
    assert len(found) == odd_docs.count()
    group = {doc_id: component for doc_id, _, component in found if doc_id is not None}
    assert group[1] == group[2] == 1 and group[3] == group[4] == group[5] == 3 and group[7] == 7
    kept = near_dedup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 7]
    assert near_dedup.near_groups(odd_docs.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lines_are_grouped_like_by_comparing_all(spark):
    draw = random.Random(5)
    lines = ["".join(draw.choices("abcde fgh", k=draw.randint(22, 40))).strip() for _ in range(25)]
    for line in list(lines) * 6:
        letters = list(line)
        for _ in range(draw.randint(0, 4)):
            place = draw.randrange(len(letters))
            letters[place : place + draw.randint(0, 1)] = draw.choice(["", "x", "yz"])
        lines.append("".join(letters).strip())
    lines += ["short", "shorts", "", "  "]
    docs = spark.createDataFrame([(i // 5, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)], "doc_id long, text string")
    places = {(i // 5, i % 5): line for i, line in enumerate(lines) if line.strip()}
    near = [(p, q) for p, a in places.items() for q, b in places.items() if p < q and (a == b or min(len(a), len(b)) >= 24 and edits(a, b) <= 2)]
    found = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in line_dedup.line_groups(docs).collect()}
    assert found == roots(places, near)


def test_lines_of_odd_documents(odd_docs):
    found = line_dedup.line_groups(odd_docs).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 2, 6, 7, 7]
    assert {r.doc_id: r.kept for r in found}[2] is False
    assert line_dedup.line_groups(odd_docs.limit(0)).count() == 0
