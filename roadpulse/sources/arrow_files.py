"""Opening the folders of Spark paths with Arrow's file systems, within tasks."""

from __future__ import annotations

import pyarrow.fs as pafs

_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
"""What Arrow calls the stores that Hadoop knows by these names."""


def arrow_uri(path: str) -> str:
    """``path`` with the scheme that Arrow uses for it; a mounted ``dbfs:`` path becomes a local one."""
    scheme, colon, rest = path.partition(":")
    if scheme == "dbfs" and colon:
        return "/dbfs/" + rest.lstrip("/")
    return _SCHEMES.get(scheme, scheme) + colon + rest


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    uri = arrow_uri(path)
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    store, inner = pafs.FileSystem.from_uri(uri)
    return store, inner.rstrip("/")
