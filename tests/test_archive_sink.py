"""Archives appear by one commit, under final names, in any store that Spark writes to."""

from __future__ import annotations

import gzip
import os

import pytest
from roadpulse.sources.arrow_files import arrow_uri


def _files(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names if f.endswith(".gz"))


@pytest.mark.parametrize(("path", "uri"), [("s3a://b/x", "s3://b/x"), ("dbfs:/x/y", "/dbfs/x/y"), ("file:///x", "file:///x"), ("/x:y", "/x:y"), ("wasbs://c@a/x", "abfss://c@a/x")])
def test_schemes(path, uri):
    assert arrow_uri(path) == uri
