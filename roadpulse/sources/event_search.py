"""The remote event-search service as Spark data sources.

``event_calls`` makes one POST per requested window and gives each call as a row, with its status and whole body, in the form of
recorded calls. A failed call is a row like any other, so a job decides itself what to do without an answer, and saved calls can
be replayed.

``event_search`` gives one row per event. Equality filters on it become part of the request, so the service only sends what is
asked for, and a failed call fails the job instead of leaving a gap. It can also be read as a stream, whose offsets are the times
up to which events were fetched.

Both spread their windows over a limited number of tasks and repeat calls that fail for the moment. The transport is
pluggable: :class:`HttpTransport` posts JSON over HTTPS, :class:`RecordedTransport` answers from a folder.

Usage::

    spark.dataSource.register(EventSearchDataSource)
    df = (spark.read.format("event_search")
          .option("endpoint", "history").option("url", URL)
          .option("windows", json.dumps([["2018-01-01 00:00:00", "2018-01-31 23:59:59"]]))
          .load().where("county = 'Kings'"))
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow.fs as pafs

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, InputPartition

from roadpulse.sources import arrow_files
from roadpulse.sources.envelopes import ENVELOPE_KEYS, FIELDS, parse_envelope

# The source, its reader and transports travel to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(arrow_files)

# Request body of the historical search: every filter blank except the event categories, the
# organisation and the weekday flag; the window bounds are added per request.
HISTORY_REQUEST = {
    "eventCategoryIds": "1,2,3,4,13",
    "eventStatus": "",
    "eventType": "",
    "state": "",
    "county": "",
    "city": "",
    "reportingOrg": "",
    "facility": "",
    "primaryLoc": "",
    "secondaryLoc": "",
    "eventDuration": None,
    "orgID": "15",
    "direction": "",
    "iseventbyweekday": 1,
    "tripIds": "",
}

# Request body of the live search: one organisation and one state.
LIVE_REQUEST = {"orgID": "15", "state": "NY"}

# Event fields by which the service can search, and what its request calls them.
SEARCH_FIELDS = {
    "eventType": "eventType",
    "eventStatus": "eventStatus",
    "state": "state",
    "county": "county",
    "FromCity": "city",
    "facility": "facility",
    "organizationName": "reportingOrg",
    "direction": "direction",
}

EVENT_FIELDS = (*FIELDS, *(f for f in SEARCH_FIELDS if f not in FIELDS))
SCHEMA = "window_start string, window_end string, position int, " + ", ".join(f"{f} string" for f in EVENT_FIELDS)
CALLS_SCHEMA = (
    "recording_id long, endpoint string, window_start string, window_end string, received_at timestamp_ntz, status int, body string"
)
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
NO_ANSWER = 0
"""Status of a call that was never answered."""


def request_body(
    endpoint: str, start: str, end: str, org: str | None = None, state: str | None = None, filters: dict[str, str] | None = None
) -> dict:
    """The JSON body posted for one window; ``org``, ``state`` and ``filters`` by event field override the defaults."""
    body = dict(HISTORY_REQUEST if endpoint == "history" else LIVE_REQUEST)
    body["startDateTime"] = start
    body["endDateTime"] = end
    if org is not None:
        body["orgID"] = org
    if state is not None:
        body["state"] = state
    return body | {SEARCH_FIELDS[field]: value for field, value in (filters or {}).items()}


class HttpTransport:
    """POSTs the body as JSON and returns (status, text)."""

    def __init__(self, options: dict):
        self.timeout = float(options.get("timeout", "600"))

    def post(self, url: str, body: dict) -> tuple[int, str]:
        req = urllib.request.Request(
            url, data=json.dumps(body).encode(), headers={"Content-Type": "application/json"}, method="POST"
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as refused:
            return refused.code, refused.read().decode("utf-8", "replace")


def window_key(start: str, end: str) -> str:
    """Folder name of one recorded window: a digest of its exact bounds."""
    return hashlib.sha1(f"{start}|{end}".encode()).hexdigest()


class RecordedTransport:
    """Answers from ``<root>/<endpoint>/window=<window_key>/`` text files of JSON elements.

    A window without a folder is answered with an empty array, as the service answers a
    window without events.
    """

    def __init__(self, options: dict):
        self.fs, self.root = arrow_files.open_folder(options["recordings"])

    def post(self, url: str, body: dict) -> tuple[int, str]:
        endpoint = "history" if "eventCategoryIds" in body else "live"
        folder = f"{self.root}/{endpoint}/window={window_key(body['startDateTime'], body['endDateTime'])}"
        elements = []
        if self.fs.get_file_info(folder).type == pafs.FileType.Directory:
            infos = self.fs.get_file_info(pafs.FileSelector(folder))
            for info in sorted(infos, key=lambda i: i.path):
                if info.base_name.startswith("part-"):
                    with self.fs.open_input_stream(info.path) as fh:
                        text = fh.read().decode("utf-8")
                    elements.extend(line for line in text.split("\n") if line.strip())
        return 200, '{"%s":[%s]}' % (ENVELOPE_KEYS[endpoint], ",".join(elements))


def _transport(options: dict):
    spec = options.get("transport", "http")
    if spec == "http":
        return HttpTransport(options)
    if spec == "recorded":
        return RecordedTransport(options)
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(options)


@dataclass
class WindowsPartition(InputPartition):
    """Windows that one task asks for, one after the other, with their numbers."""

    windows: list[tuple[int, str, str]]


class _Service:
    """Calls to one endpoint, as the options say."""

    def __init__(self, options: dict):
        self.options = options
        self.endpoint = options.get("endpoint", "history")
        if self.endpoint not in ENVELOPE_KEYS:
            raise ValueError(f"unknown endpoint {self.endpoint!r}")
        self.filters = json.loads(options.get("filters", "{}"))
        unknown = self.filters.keys() - SEARCH_FIELDS
        if unknown:
            raise ValueError(f"the service can't search by {sorted(unknown)}")

    def spread(self, windows: Iterable[tuple[str, str]]) -> list[WindowsPartition]:
        """The windows dealt out to at most ``parallel`` tasks, so that no more calls run at a time."""
        numbered = [(n, start, end) for n, (start, end) in enumerate(windows)]
        tasks = min(int(self.options.get("parallel", "8")), len(numbered))
        return [WindowsPartition(numbered[t::tasks]) for t in range(tasks)] or [WindowsPartition([])]

    def call(self, start: str, end: str) -> tuple[int, str | None]:
        """Status and body of the answer for a window. A busy or unreachable service is asked up to ``attempts`` times."""
        body = request_body(self.endpoint, start, end, self.options.get("org"), self.options.get("state"), self.filters)
        attempts, pause = int(self.options.get("attempts", "4")), float(self.options.get("pause", "2"))
        for attempt in range(attempts):
            if attempt:
                time.sleep(pause * 2 ** (attempt - 1))
            try:
                status, text = _transport(self.options).post(self.options.get("url", ""), body)
            except OSError:
                status, text = NO_ANSWER, None
            if status != NO_ANSWER and status != 429 and status < 500:
                break
        return status, text

    def events(self, partition: WindowsPartition) -> Iterator[tuple]:
        for _, start, end in partition.windows:
            status, text = self.call(start, end)
            if status != 200:
                raise RuntimeError(f"window {start} .. {end}: status {status}")
            parsed = parse_envelope(text, ENVELOPE_KEYS[self.endpoint], EVENT_FIELDS)
            if parsed["reason"] is not None:
                raise RuntimeError(f"window {start} .. {end}: {parsed['reason']}")
            for i, element in enumerate(parsed["elements"]):
                yield (start, end, i, *[element[f] for f in EVENT_FIELDS])


class CallsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.service = _Service(options)

    def partitions(self) -> list[WindowsPartition]:
        return self.service.spread(json.loads(self.service.options.get("windows", "[]")))

    def read(self, partition: WindowsPartition) -> Iterator[tuple]:
        for number, start, end in partition.windows:
            status, text = self.service.call(start, end)
            received = dt.datetime.now(dt.UTC).replace(tzinfo=None)
            yield (number, self.service.endpoint, start, end, received, status, text)


class EventSearchReader(CallsReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Put equality with a text into the request. Spark tests it again, as the service may not compare exactly."""
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in SEARCH_FIELDS and f.value:
                self.service.filters.setdefault(f.attribute[0], f.value)
            yield f

    def read(self, partition: WindowsPartition) -> Iterator[tuple]:
        return self.service.events(partition)


class EventSearchStreamReader(DataSourceStreamReader):
    """Events by their time: each batch fetches what began since the last one, up to now or to the option ``until``.

    A batch is cut into windows of ``hours`` hours. Bounds are whole seconds and both belong to a request, so a window ends a second
    before the next one begins.
    """

    def __init__(self, options: dict):
        self.service = _Service(options)

    def initialOffset(self) -> dict:
        return {"before": self.service.options["since"]}

    def latestOffset(self) -> dict:
        return {"before": self.service.options.get("until") or dt.datetime.now(dt.UTC).strftime(TIME_FORMAT)}

    def partitions(self, start: dict, end: dict) -> list[WindowsPartition]:
        at, last = (dt.datetime.strptime(offset["before"], TIME_FORMAT) for offset in (start, end))
        step, second, windows = dt.timedelta(hours=float(self.service.options.get("hours", "24"))), dt.timedelta(seconds=1), []
        while at < last:
            following = min(at + step, last)
            windows.append((at.strftime(TIME_FORMAT), (following - second).strftime(TIME_FORMAT)))
            at = following
        return self.service.spread(windows)

    def read(self, partition: WindowsPartition) -> Iterator[tuple]:
        return self.service.events(partition)


class EventCallsDataSource(DataSource):
    """``spark.read.format("event_calls")``: one row per window in the ``windows`` option."""

    @classmethod
    def name(cls) -> str:
        return "event_calls"

    def schema(self) -> str:
        return CALLS_SCHEMA

    def reader(self, schema) -> CallsReader:
        return CallsReader(self.options)


class EventSearchDataSource(DataSource):
    """``event_search``: the events of the windows in the ``windows`` option, or of all time from ``since`` on as a stream."""

    @classmethod
    def name(cls) -> str:
        return "event_search"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> EventSearchReader:
        return EventSearchReader(self.options)

    def streamReader(self, schema) -> EventSearchStreamReader:
        return EventSearchStreamReader(self.options)


def _loaded(spark, source: type[DataSource], endpoint: str, windows: list[tuple[str, str]], options: dict[str, str]):
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).options(endpoint=endpoint, windows=json.dumps(windows))
    return reader.options(**options).load()


def scan_windows(spark, endpoint: str, windows: list[tuple[str, str]], **options: str):
    """Events fetched for every window from ``endpoint`` (``history`` or ``live``); its filters are put into the requests."""
    # Spark leaves filters out of Python sources unless told otherwise.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return _loaded(spark, EventSearchDataSource, endpoint, windows, options)


def call_windows(spark, endpoint: str, windows: list[tuple[str, str]], **options: str):
    """One row per window: the call made for it, answered or not. Each read calls the service anew, so save it first."""
    return _loaded(spark, EventCallsDataSource, endpoint, windows, options)
