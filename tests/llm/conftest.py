from __future__ import annotations

import pytest

LONG = "stone river under the old bridge " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, very long and repeated texts, repeated rows, and columns with names the operators use."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the river", "en", "a"),
        (2, "The quick  brown fox jumps over the lazy dog near the\triver", "en", "a"),
        (3, None, None, None),
        (4, "", "en", "b"),
        (5, " \n\t ", "en", None),
        (6, LONG, "en", "b"),
        (7, "ein kurzer Satz über den alten Fluss", "de", "b"),
        (7, "ein kurzer Satz über den alten Fluss", "de", "b"),
        (None, "a text without an id", "en", "c"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return df.selectExpr("*", "1 as size", "'x' as shard", "2L as copies", "'y' as _gone", "3 as hash", "4 as _slot")
