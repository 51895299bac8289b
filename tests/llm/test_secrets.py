from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import replace

import pytest

from roadpulse.llm import queries, secrets
from roadpulse.llm.secrets import RULES
from roadpulse.session import new_work_dir
from tests.conftest import data_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def basic_spans(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_secrets_of_the_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    got = queries.document_secrets(spark, data_dir("odd")).collect()
    expected = Counter()
    for doc_id, text in docs:
        spans = basic_spans(text or "")
        kinds = Counter(kind for _, _, kind, _ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        expected[doc_id, kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(listed.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in got) == expected


@pytest.mark.parametrize(
    ("text", "found"),
    [
        # All credentials here are made up for the test.
        ("a key: TOKEN = 'abcdef.12'", ["TOKEN = 'abcdef.12"]),
        ("token=abc", []),
        ("tokenſecret=abcdefg", []),
        ("token: token=abcdef", ["token: token=abcdef"]),
        ("AKIA" + "Z" * 15 + " AKIA" + "Z" * 16, ["AKIA" + "Z" * 16]),
        ("postgres://me:pass@host", ["://me:pass@"]),
        ("-----BEGIN PRIVATE KEY-----\nAb1=\n-----END PRIVATE KEY-----", ["-----BEGIN PRIVATE KEY-----\nAb1=\n-----END PRIVATE KEY-----"]),
    ],
)
def test_rules(text, found):
    assert [text[a:b] for rule in RULES for a, b in rule.spans(text)] == found


def test_only_new_contents_and_changed_rules_are_scanned(spark):
    """Made-up history of two files; the ledger says what each run had to read."""
    ledger = new_work_dir(spark, "ledger")
    old = spark.createDataFrame([("a", "token=abcdef"), ("b", "token=abcdef"), ("b", "nothing"), (None, None)], "path string, text string")
    new = old.union(spark.createDataFrame([("c", "nothing"), ("a", "secret=123456 token=abcdef")], old.schema))

    def scanned(files, rules=RULES):
        before = secrets._read_ledger(spark, ledger).count()
        rows = secrets.scan(files, ledger, rules).collect()
        return rows, secrets._read_ledger(spark, ledger).count() - before

    rows, read = scanned(old)
    assert read == 3
    assert Counter((r.path, len(r.spans)) for r in rows) == Counter([("a", 1), ("b", 1), ("b", 0), (None, 0)])
    rows, read = scanned(new)
    assert read == 1
    assert sorted(len(r.spans) for r in rows) == [0, 0, 0, 1, 1, 2]
    assert scanned(new)[1] == 0
    changed = [replace(RULES[0], version=2, shortest=7), *RULES[1:]]
    rows, read = scanned(new, changed)
    assert read == 4
    assert not any(r.spans for r in rows)


def test_odd_documents(spark, odd_docs):
    found = secrets.scan(odd_docs, new_work_dir(spark, "ledger"), path_col="doc_id")
    assert found.count() == odd_docs.count()
    assert secrets.scan(odd_docs.limit(0), new_work_dir(spark, "ledger"), path_col="doc_id").count() == 0
