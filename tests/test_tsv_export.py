"""Exported tab-separated lines parse back, with Python's csv module, to the stored values."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from roadpulse.plans import archive, tables
from roadpulse.schemas import TSV_COLUMNS
from tests.conftest import data_dir

TIMES = {"creation", "open_time", "close_time"}
NUMBERS = {"from_mile_marker", "to_mile_marker", "latitude", "longitude"}


def _value(col, text):
    if text == "":
        return None
    if col in TIMES:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    if col in NUMBERS:
        return float(text)
    return text


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lines_parse_back(spark, dataset):
    d = data_dir(dataset)
    lines = {r.event_id: r.line for r in archive.tsv_export(spark, d).collect()}
    stored = tables.stored_events(spark, d).select(*TSV_COLUMNS).collect()
    assert len(lines) == len(stored)
    for row in stored:
        fields = next(csv.reader([lines[row.event_id]], delimiter="\t", quotechar='"', doublequote=True, strict=True))
        assert len(fields) == len(TSV_COLUMNS)
        for col, text in zip(TSV_COLUMNS, fields):
            want = row[col]
            if isinstance(want, str) and want == "":
                want = None
            assert _value(col, text) == want, (row.event_id, col, text)
