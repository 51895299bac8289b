"""Quality of the learned estimates on held-out rows, and hotspots against a brute-force grouping."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from roadpulse.operators import hotspots, models
from roadpulse.plans import tables
from roadpulse.plans.load import load_and_match_job
from tests.conftest import data_dir


def test_clearance_model_beats_the_median(spark):
    loaded = load_and_match_job(spark, data_dir("sf0.01"))
    examples = models.clearance_examples(loaded)
    cut = F.lit(models.CLEARANCE_SPLIT).cast("timestamp_ntz")
    test_rows = examples.where(F.col("creation") >= cut)
    pred = models.clearance_time_model(loaded)
    got = {r.event_id: r.predicted_minutes for r in pred.collect()}
    truth = {r.event_id: r.minutes for r in test_rows.select("event_id", "minutes").collect()}
    assert set(got) == set(truth)
    assert all(v > 0 for v in got.values())
    train = sorted(r.minutes for r in examples.where(F.col("creation") < cut).select("minutes").collect())
    mid = len(train) // 2
    median = train[mid] if len(train) % 2 else (train[mid - 1] + train[mid]) / 2
    model_err = sum(abs(math.log(truth[k]) - math.log(got[k])) for k in truth) / len(truth)
    base_err = sum(abs(math.log(truth[k]) - math.log(median)) for k in truth) / len(truth)
    assert model_err <= 0.9 * base_err


def test_type_model_on_held_out_taxonomy_types(spark):
    d = data_dir("sf0.01")
    stored, raw, types = tables.stored_events(spark, d), tables.raw_events(spark, d), tables.event_types(spark, d)
    resolved = {r.event_type: r.event_category for r in models.taxonomy_resolve(types).collect()}
    held = sorted(resolved)[::4]
    training_types = types.where(~F.col("event_type").isin(held))
    rows = models.type_text_rows(stored, raw)
    known, unknown = models.split_by_taxonomy(rows, training_types)
    model = models.fit_type_model(known)
    predicted = models.predict_type_categories(model, unknown.where(F.col("type_key").isin(held))).collect()
    assert predicted, "held-out types should occur in the data"
    right = sum(r.records for r in predicted if r.predicted_category == resolved[r.event_type])
    total = sum(r.records for r in predicted)
    by_class = defaultdict(int)
    for r in predicted:
        by_class[resolved[r.event_type]] += r.records
    assert right / total > max(by_class.values()) / total


def test_hotspots_match_brute_force(spark):
    stored = tables.stored_events(spark, data_dir("sf0.01"))
    size, min_points = 0.005, 3
    got = hotspots.density_clusters(hotspots.accident_points(stored), size, min_points).collect()
    pts = hotspots.accident_points(stored).collect()
    counts = defaultdict(list)
    for p in pts:
        counts[(math.floor(p.x / size), math.floor(p.y / size))].append(p)
    dense = {c for c, v in counts.items() if len(v) >= min_points}
    parent = {c: c for c in dense}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for cx, cy in dense:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                nb = (cx + dx, cy + dy)
                if nb in dense:
                    a, b = find((cx, cy)), find(nb)
                    if a != b:
                        parent[a] = b
    groups = defaultdict(list)
    for c in dense:
        groups[find(c)].append(c)
    want = sorted((len(cs), sum(len(counts[c]) for c in cs)) for cs in groups.values())
    assert sorted((r.cells, r.accidents) for r in got) == want
    assert len(want) > 0
