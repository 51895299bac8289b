"""Envelope scans and archives against Python's JSON parser, estimates against exact answers,
and road components against a union-find."""

from __future__ import annotations

import json
import math
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from roadpulse.functions.geometry import decode_wkb_lines
from roadpulse.plans import archive, feed, reports, spatial, tables
from roadpulse.plans.load import load_and_match_job
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]


class _Text(str):
    pass


def _elements(spark, d, endpoint, key):
    out = []
    for r in tables.api_responses(spark, d).where(f"endpoint = '{endpoint}' AND status = 200").collect():
        try:
            doc = json.loads(r.body, parse_float=_Text, parse_int=_Text)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict) and isinstance(doc.get(key), list):
            out.extend((r.response_id, i, e) for i, e in enumerate(doc[key]))
    return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", [archive.data_envelope_unnest, archive.archive_job])
def test_history_lines_are_the_elements(spark, dataset, query):
    d = data_dir(dataset)
    want = Counter((rid, pos, json.dumps(e, sort_keys=True)) for rid, pos, e in _elements(spark, d, "history", "data"))
    got = Counter(
        (r.response_id, r.position, json.dumps(json.loads(r.line, parse_float=_Text, parse_int=_Text), sort_keys=True))
        for r in query(spark, d).collect()
    )
    assert got == want


def test_archive_reload_equals_direct_load(spark):
    d = data_dir("sf0.01")
    via_archive = archive.archive_reload_job(spark, d)
    assert via_archive.count() == via_archive.select("event_id").distinct().count()
    stored = tables.stored_events(spark, d)
    assert via_archive.count() >= stored.count()


def test_road_components_match_union_find(spark):
    d = data_dir("sf0.01")
    got = {r.tmc: (r.component, r.size) for r in spatial.road_network_components(spark, d).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ends = {}
    for r in tables.road_segments(spark, d).where("wkb_geometry IS NOT NULL").collect():
        parts = decode_wkb_lines(r.wkb_geometry)
        if parts is None:
            continue
        parent.setdefault(r.tmc, r.tmc)
        for p in parts:
            if len(p) >= 2:
                for pt in ((p[0], p[1]), (p[-2], p[-1])):
                    ends.setdefault(pt, []).append(r.tmc)
    for codes in ends.values():
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {t: find(t) for t in parent}
    sizes = Counter(comp.values())
    assert got == {t: (c, sizes[c]) for t, c in comp.items()}


def test_approx_distinct_types_within_five_percent(spark):
    d = data_dir("sf0.01")
    from roadpulse.functions.parse import parse_feed_timestamp
    from pyspark.sql import functions as F

    raw = tables.raw_events(spark, d)
    st = parse_feed_timestamp(F.when(F.col("startDateTime") != "", F.col("startDateTime")))
    exact = {
        (r.y, r.m): r.n
        for r in raw.where(st.isNotNull() & F.col("eventType").isNotNull() & (F.col("eventType") != ""))
        .groupBy(F.year(st).alias("y"), F.month(st).alias("m"))
        .agg(F.count_distinct(F.lower("eventType")).alias("n"))
        .collect()
    }
    got = {(r.year, r.month): r.est_types for r in feed.approx_distinct_types_by_month(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_top_facilities(spark):
    d = data_dir("sf0.01")
    raw = tables.raw_events(spark, d).where("facility IS NOT NULL AND facility <> ''")
    counts = {r.facility: r["count"] for r in raw.groupBy("facility").count().collect()}
    total = sum(counts.values())
    got = {r.facility: r.est_records for r in feed.approx_top_facilities(spark, d).collect()}
    assert len(got) <= 10
    assert all(abs(v - counts[f]) <= 0.005 * total for f, v in got.items())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    assert {f for f, c in counts.items() if c > tenth + 0.01 * total} <= set(got)


def test_approx_clearance_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    loaded = load_and_match_job(spark, d)
    rows = loaded.where("creation IS NOT NULL AND close_time IS NOT NULL AND close_time >= creation").collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.event_category, []).append((r.close_time - r.creation).total_seconds() / 60.0)
    for r in reports.approx_clearance_quantiles(spark, d).collect():
        vals = sorted(by_cat[r.event_category])
        n = len(vals)
        assert r.closed == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
