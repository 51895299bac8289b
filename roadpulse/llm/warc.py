"""WARC archives of web pages: written in parallel with repeated payloads stored once, and read in splits.

Each record is a gzip member of its own. A reader task is given a range of bytes: it looks for the marks with which gzip
members begin, takes the first one that decodes to a WARC header, and follows the records from there. A record
belongs to the range it starts in, so every record is read once however the files are cut.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.sizing import broadcast_if_small, materialize
from roadpulse.sources.arrow_files import open_folder

MAGIC = b"\x1f\x8b\x08"
PIECE = 1 << 16
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, http_length long, payload binary"
)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 100) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to WARC files in a new folder.

    The payload is the page in UTF-8, empty for null. Of equal payloads of ``least_bytes`` or more, the one with the smallest id is
    a response and the others are revisits that refer to it, without the payload. Rows that repeat that smallest id are
    responses too. Records with a null id never stand for others. ``files`` in the folder lists the archives; a file
    that a lost task left behind isn't in the list. An empty table gives an empty list. Other columns aren't stored.
    """
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = payloads.where(F.octet_length("html") >= least_bytes).groupBy("digest")
    firsts = large.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    firsts, _ = broadcast_if_small(firsts)
    records = payloads.join(firsts, "digest", "left")
    repeats = F.when(F.coalesce(F.col("page_id") != F.col("first"), F.lit(True)), F.col("first"))
    # As text, since pandas would turn a column of numbers and nulls into floats.
    ids = [F.col("page_id").cast("string").alias("page_id"), repeats.cast("string").alias("refers_to")]
    records = records.select(ids[0], "url", ids[1], "html", "digest")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    out.write(member(record(date, *row)))
            length = out.tell()
        yield pd.DataFrame({"file": [f"{folder}/{name}"], "length": [length]})

    records.mapInPandas(write, "file string, length long").write.parquet(f"{folder}/files")


def record(date: str, page_id: str | None, url: str | None, refers_to: str | None, page: str, digest: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header alone."""
    payload = page.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    own = f"urn:page:{page_id or ''}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or own, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as one gzip member."""
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Every record of the archives in ``files`` (``file, length``), read in ranges of ``split_bytes``.

    ``http_length`` is the length that the record's HTTP header states, ``payload`` what follows that header. A record that is cut
    short or damaged raises an error. An archive stored inside a payload without being compressed again could be
    taken for records if a range begins in it.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest("length", F.lit(1)) - 1, F.lit(split_bytes)))
    ranges = materialize(files.select("file", starts.alias("start")))
    tasks = max(1, ranges.count())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"]):
                rows, held = [], 0
                for data in records_from(file, int(start), int(start) + split_bytes):
                    rows.append(parsed(data))
                    held += len(data)
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return ranges.repartition(tasks, "file", "start").mapInPandas(read, RECORD_SCHEMA)


def records_from(file: str, start: int, end: int) -> Iterator[bytes]:
    """The records of an archive that start from byte ``start`` on and before ``end``."""
    store, path = open_folder(file)
    with store.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 20) as source:
        at = next((p for p in _marks(source, start, end) if _is_record(source, p)), None)
        while at is not None and at < end:
            source.seek(at)
            data, size = _unpacked(source)
            if not size:
                return
            if not data.startswith(b"WARC/"):
                raise ValueError(f"{file}: no WARC record at byte {at}")
            yield data
            at += size


def _marks(source: io.BufferedReader, start: int, end: int) -> Iterator[int]:
    """Places from ``start`` to before ``end`` where the bytes look like the start of a gzip member."""
    while start < end:
        source.seek(start)
        piece = source.read(min(PIECE, end - start) + len(MAGIC) - 1)
        yield from (start + found.start() for found in re.finditer(re.escape(MAGIC), piece))
        if len(piece) < len(MAGIC):
            return
        start += len(piece) - len(MAGIC) + 1


def _is_record(source: io.BufferedReader, at: int) -> bool:
    source.seek(at)
    try:
        return zlib.decompressobj(wbits=31).decompress(source.read(PIECE), 5) == b"WARC/"
    except zlib.error:
        return False


def _unpacked(source: io.BufferedReader) -> tuple[bytes, int]:
    """The gzip member at the source's position, and its length; length 0 at the end of the file."""
    packer, parts, size = zlib.decompressobj(wbits=31), [], 0
    while not packer.eof:
        piece = source.read(PIECE)
        if not piece and size:
            raise ValueError("the archive ends inside a record")
        if not piece:
            return b"", 0
        parts.append(packer.decompress(piece))
        size += len(piece)
    return b"".join(parts), size - len(packer.unused_data)


def parsed(data: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA`` from a record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    length = _fields(http).get("content-length")
    return (
        fields.get("warc-record-id", "").strip("<>"),
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        fields.get("warc-payload-digest"),
        int(length) if length else None,
        payload,
    )


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}
