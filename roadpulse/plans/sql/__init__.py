"""Reference SQL for the queries whose result plain SQL can state, one ``NAME.sql`` file each.

Each file is written for DuckDB over the input tables registered as views under their own
names. Those in a folder select from the result of another query, by the folder's name:
``loaded`` is the table that the load-and-match job publishes, ``cleaned`` are the typed records
and ``nearest`` each stored event's nearest segment. The test suite runs each file beside the Spark query of the same
name and compares results.
"""

from __future__ import annotations

from importlib import resources

_FILES = resources.files(__name__)
_FOLDERS = {"loaded": "load_and_match_job", "cleaned": "clean_raw_events", "nearest": "nearest_segment_join"}


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    for folder, source in _FOLDERS.items():
        report = _FILES.joinpath(folder, f"{name}.sql")
        if report.is_file():
            return f"WITH {folder} AS (\n{reference_sql(source)}\n)\n{report.read_text()}"
    return _FILES.joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = [p for folder in (_FILES, *map(_FILES.joinpath, _FOLDERS)) for p in folder.iterdir()]
    return sorted(p.name[: -len(".sql")] for p in files if p.name.endswith(".sql"))
