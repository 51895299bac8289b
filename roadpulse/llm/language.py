"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

The text speaks through character trigrams, counted over all documents of known language. The page's own language
declaration and its address suffix count by how often pages of each language carry them, and the host by what the
rest of its pages are written in; all three are learned from the pages by grouped sums of the text's verdicts. A host with few pages
leans on its domain, and a domain with few on all pages. A page's own text is taken out of its host's
sums, so it is never heard twice.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sizing import broadcast_if_small, materialize

BUCKETS = 1 << 16
STRENGTH = 5.0
"""How many pages' worth of evidence a domain, or all pages together, lend to a host."""
TEXT_WEIGHT = 0.1
"""Neighbouring trigrams share letters, so each counts for a part of an independent observation."""

_TAG = re.compile(r"(?i)<(?:(!--)|(script|style|nav|title)\b)?")
_ENDS = {"!--": re.compile("-->")} | {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "nav", "title")}


def visible_text(page: str | None) -> str:
    """What a page shows, without scripts, styles and navigation. Of one that is never closed, only the tag goes.

    An end that was looked for in vain is not looked for again, so the time grows with the length of the page only.
    """
    page, shown, at, never = page or "", [], 0, set()
    while tag := _TAG.search(page, at):
        kind, end = (tag[1] or tag[2] or "").lower(), None
        if kind and kind not in never:
            end = _ENDS[kind].search(page, tag.end())
            if end is None:
                never.add(kind)
        close = end.end() if end else page.find(">", tag.start()) + 1
        if not close:
            break
        shown.append(page[at : tag.start()])
        at = close
    return html.unescape(" ".join([*shown, page[at:]]))


def trigram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the character trigrams of the letters of ``text``, in lower case."""
    letters = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    points = np.frombuffer(letters.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if len(points) < 3:
        return np.empty(0, np.int64)
    mixed = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1]) * np.uint64(0x85EBCA77) + points[2:]
    return ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)).astype(np.int64)


def trigram_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order of name, and the log chance of each bucket (rows) in each language (columns).

    Counts all documents with a language; the result has a fixed number of buckets whatever their number.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                totals[lang] += np.bincount(trigram_buckets(text), minlength=BUCKETS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": counts[seen]})

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sums = known.mapInPandas(counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = sums.toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(langs)), 0.5)
    np.add.at(counts, (rows["bucket"].to_numpy(int), np.searchsorted(langs, rows["lang"])), rows["n"].to_numpy(float))
    return langs, np.log(counts / counts.sum(axis=0))


def host_of(url: Column) -> Column:
    """Host of an address in lower case, without user name and port; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(found)


def declared_language(page: Column) -> Column:
    """Primary language in the ``lang`` attribute of the ``html`` element; empty if there is none."""
    found = F.regexp_extract(F.coalesce(page, F.lit("")), r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]+)""", 1)
    return F.lower(found)


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id, lang, confidence, text_lang, declared, host``.

    ``lang`` is the most likely language and ``confidence`` its chance; ``text_lang`` is what the text alone says, null for a page
    without text. A page with neither text nor address gets the language that is most common. Languages are
    those of ``docs``; without any, ``lang`` is null. Ties go to the first name. Repeated rows get one language; an
    empty table gives an empty result; other columns are not read.
    """
    langs, table = trigram_model(docs)
    if not langs:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("confidence", "double"), ("text_lang", "string"))]
        return pages.select("page_id", *nothing, declared_language(F.col("html")).alias("declared"), host_of(F.col("url")).alias("host"))
    shared = pages.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("text array<double>, own array<double>")
    def text_evidence(pages: pd.Series) -> pd.DataFrame:
        logs = [shared.value[trigram_buckets(visible_text(page))].sum(axis=0) * TEXT_WEIGHT for page in pages]
        parts = [np.exp(x - x.max()) for x in logs]
        return pd.DataFrame({"text": logs, "own": [x / x.sum() for x in parts]})

    host = host_of(F.col("url"))
    scored = materialize(
        pages.select(
            "page_id",
            host.alias("host"),
            F.substring_index(host, ".", -2).alias("domain"),
            F.substring_index(host, ".", -1).alias("suffix"),
            declared_language(F.col("html")).alias("declared"),
            text_evidence("html").alias("evidence"),
        ).select("*", "evidence.*")
    )
    each = range(len(langs))

    hosts = materialize(_sums(scored, ["host", "domain", "suffix"], "own", len(langs)))
    everywhere = [x + 0.5 for x in _sums(hosts, [], "sums", len(langs)).first()["sums"]]
    overall = F.array(*[F.lit(x / sum(everywhere)) for x in everywhere])
    domains = _sums(hosts, ["domain"], "sums", len(langs)).withColumnRenamed("sums", "domain_sums")
    suffixes = _sums(hosts, ["suffix"], "sums", len(langs)).withColumnRenamed("sums", "suffix_sums")
    hosts, _ = broadcast_if_small(hosts.join(domains, "domain").join(suffixes, "suffix").drop("domain", "suffix"))
    declarations, _ = broadcast_if_small(_sums(scored, ["declared"], "own", len(langs)).withColumnRenamed("sums", "declared_sums"))

    def others(sums: str, i: int) -> Column:
        """What the other pages of the group say for language i."""
        return F.greatest(F.col(sums)[i] - F.col("own")[i], F.lit(0.0))

    def smoothed(sums: str, i: int, above: Column) -> Column:
        count = sum((others(sums, j) for j in each), F.lit(0.0))
        return (others(sums, i) + STRENGTH * above) / (count + STRENGTH)

    def given(sums: str, i: int) -> Column:
        """How much likelier pages of language i carry the mark than pages in general."""
        return F.log(smoothed(sums, i, overall[i]) / overall[i])

    fused = F.array(*[
        F.col("text")[i]
        + given("declared_sums", i)
        + given("suffix_sums", i)
        + F.log(smoothed("sums", i, smoothed("domain_sums", i, overall[i])))
        for i in each
    ])
    names = F.array(*[F.lit(x) for x in langs])
    joined = scored.join(hosts, "host").join(declarations, "declared").withColumn("fused", fused)

    def best(values: str) -> Column:
        return F.get(names, F.array_position(values, F.array_max(values)).cast("int") - 1)

    # With the largest logarithm taken off, the best language's part is 1.
    parts = F.transform(F.zip_with("fused", F.array_repeat(F.array_max("fused"), len(langs)), lambda x, top: x - top), F.exp)
    return joined.select(
        "page_id",
        best("fused").alias("lang"),
        (1 / F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)).alias("confidence"),
        F.when(F.exists("text", lambda x: x != 0), best("own")).alias("text_lang"),
        "declared",
        "host",
    )


def _sums(rows: DataFrame, keys: list[str], chances: str, width: int) -> DataFrame:
    """Per group the sum of an array column, place by place."""
    added = F.array(*[F.coalesce(F.sum(F.col(chances)[i]), F.lit(0.0)) for i in range(width)])
    return rows.groupBy(*keys).agg(added.alias("sums"))
