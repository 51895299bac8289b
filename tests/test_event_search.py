"""The event-search data source: one partition per window, request bodies, envelope parsing."""

from __future__ import annotations

import json
import os

from roadpulse.sources.event_search import request_body, scan_windows, window_key


def _record(root, endpoint, start, end, elements):
    folder = os.path.join(root, endpoint, f"window={window_key(start, end)}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(elements) + "\n")


def test_one_partition_per_window_and_fields_as_text(spark, tmp_path):
    root = str(tmp_path / "rec")
    # Made-up feed elements for the test: a number written with trailing zeros, an extra field,
    # a missing field and an escaped non-ASCII letter.
    jan = ['{"id":"EV1","pointLAT":40.7500,"eventType":"Accident","lanes":[1]}', '{"id":"EV2","facility":"I-87 \\u00e9"}']
    feb = ['{"id":"EV3","pointLON":-73.9}']
    wins = [["2018-01-01 00:00:00", "2018-01-31 23:59:59"], ["2018-02-01 00:00:00", "2018-02-28 23:59:59"],
            ["2018-03-01 00:00:00", "2018-03-31 23:59:59"]]
    _record(root, "history", *wins[0], jan)
    _record(root, "history", *wins[1], feb)
    df = scan_windows(spark, "history", [tuple(w) for w in wins], transport="recorded", recordings=root)
    assert df.rdd.getNumPartitions() == 3
    rows = {r.id: r for r in df.collect()}
    assert set(rows) == {"EV1", "EV2", "EV3"}
    assert rows["EV1"].pointLAT == "40.7500" and rows["EV1"].eventType == "Accident" and rows["EV1"].facility is None
    assert rows["EV2"].facility == "I-87 é" and rows["EV2"].position == 1
    assert rows["EV3"].window_start == "2018-02-01 00:00:00"


def test_request_bodies():
    hist = request_body("history", "2018-01-01 00:00:00", "2018-01-31 23:59:59")
    assert hist["eventCategoryIds"] == "1,2,3,4,13" and hist["orgID"] == "15" and hist["iseventbyweekday"] == 1
    assert hist["startDateTime"] == "2018-01-01 00:00:00" and hist["state"] == ""
    live = request_body("live", "2018-01-01 00:00:00", "2018-01-02 00:00:00")
    assert live == {"orgID": "15", "state": "NY", "startDateTime": "2018-01-01 00:00:00", "endDateTime": "2018-01-02 00:00:00"}
    assert json.loads(json.dumps(hist)) == hist
