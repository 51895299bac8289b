"""Licence notices in documents, found by comparing stretches of words with licence templates.

Texts are compared in lower case and without punctuation by the Dice coefficient over word bigrams: twice the shared
ones over the sum of both. Wherever a notice stands, in a line of its own or within a sentence, the stretch most like a
template begins and ends with a bigram of it, so only stretches between two such places are measured. A match also needs so
many of a template's bigrams that some word of it can't be missing: texts without any of these words are passed over
before they are cut up.
"""

from __future__ import annotations

import re
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.sizing import materialize

GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_THIRD_CONDITION = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
# Notices by which works are put under a licence, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", GNU_NOTICE.format(work="program", kind="General", version="2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", GNU_NOTICE.format(work="program", kind="General", version="3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", GNU_NOTICE.format(work="library", kind="Lesser General", version="2.1")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", GNU_NOTICE.format(work="program", kind="Lesser General", version="3")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", GNU_NOTICE.format(work="program", kind="Affero General", version="3")),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_THIRD_CONDITION),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]


# English words too common to point to a licence.
COMMON_WORDS = {"a", "all", "and", "any", "are", "by", "for", "in", "is", "it", "may", "not", "of", "or", "that", "the", "this", "to", "under", "with", "work"}


def template_bigrams(text: str) -> set[str]:
    """Word bigrams of a template, by the rule that ``bigrams`` applies to texts."""
    words = re.findall(r"[^\W_]+", text.lower())
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def needed_words(templates: list[set[str]], least: float) -> list[str]:
    """Words of which any passage that reaches ``least`` for any of the templates holds at least one.

    With s of m bigrams shared, the coefficient is at most 2s / (m + s), which says how many a match can
    lack. Words that stand in more bigrams than that can't all be missing. Words that serve several templates are used
    again; else long words come first and common ones last.
    """
    chosen: list[str] = []
    for grams in templates:
        spare = len(grams) - ceil(least * len(grams) / (2 - least) - 1e-9)
        missed: set[str] = set()
        words = {w for g in grams for w in g.split()}
        for word in sorted(words, key=lambda w: (not any(c in w for c in chosen), w in COMMON_WORDS, -len(w), w)):
            if len(missed) > spare:
                break
            covered = {g for g in grams if word in g.split()}
            if covered - missed:
                missed |= covered
                if not any(c in word for c in chosen):
                    chosen.append(word)
    return chosen


def bigrams(text: Column) -> Column:
    """Word bigrams of a text column in order; words are runs of letters and digits in lower case."""
    cleaned = F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))
    words = F.split(cleaned, " ")
    # Two shifted copies side by side: inside a lambda the words would be cut anew for every pair.
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda pair: pair.isNotNull())


def template_table(spark: SparkSession, templates: list[tuple[str, set[str]]], least: float) -> DataFrame:
    """``licence, template, total, fewest, gram``: each bigram of each template, with the number of them that a match shares at least."""
    rows = [
        F.struct(
            F.lit(licence).alias("licence"),
            F.lit(n).alias("template"),
            F.lit(len(grams)).alias("total"),
            F.lit(ceil(len(grams) * least / (2 - least) - 1e-9)).alias("fewest"),
            F.array(*map(F.lit, sorted(grams))).alias("grams"),
        )
        for n, (licence, grams) in enumerate(templates)
    ]
    table = spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.*")
    return table.withColumn("gram", F.explode("grams")).drop("grams")


def _best_stretch(least: float) -> Column:
    """The stretch from a shared bigram to one of those in ``reach`` that fits the template best, null if none reaches ``least``."""

    def rated(hit: Column, n: Column) -> Column:
        shared = n + 1
        # A bigram that comes again counts once on either side.
        again = hit["nth"] - F.col("nth") - n
        dice = 2 * shared / (hit["at"] - F.col("at") + 1 - again + F.col("total"))
        # A long template that fits says more than a short one that is part of it.
        names = {"fit": dice * shared, "dice": dice, "order": -F.col("template"), "start": F.col("at"), "end": hit["at"], "licence": F.col("licence")}
        return F.struct(*[value.alias(name) for name, value in names.items()])

    return F.array_max(F.filter(F.transform("reach", rated), lambda r: r["dice"] >= least))


def _without_overlaps(fits: DataFrame) -> DataFrame:
    """What remains of the stretches ``best`` of each text ``of`` if the best one is taken, all that overlap it go, and so on.

    A stretch that is the best at each of its words is sure to be taken, and what overlaps it is sure to go. That settles
    nearly all of them; only the others are held against each other.
    """
    ranked = materialize(fits.withColumn("rank", F.row_number().over(Window.partitionBy("of").orderBy(F.desc("best")))))
    # A bigram takes two words. Two notices may share the gap between them but no word.
    words = F.explode(F.sequence("best.start", F.col("best.end") + 1)).alias("word")
    at_words = ranked.select("of", "rank", words).withColumn("top", F.min("rank").over(Window.partitionBy("of", "word")))
    tops = at_words.groupBy("of", "rank").agg(F.collect_set("top").alias("tops"))
    tops = materialize(tops.withColumn("sure", F.size(F.array_remove("tops", F.col("rank"))) == 0))
    sure = tops.where("sure").select("of", "rank")
    unsure = tops.where("not sure").select("of", "rank", F.explode("tops").alias("top"))
    gone = unsure.join(sure.withColumnRenamed("rank", "top"), ["of", "top"], "left_semi").select("of", "rank")
    rest = ranked.join(sure, ["of", "rank"], "left_anti").join(gone, ["of", "rank"], "left_anti")

    def add(kept: Column, one: Column) -> Column:
        clash = F.exists(kept, lambda k: (k["start"] <= one["end"] + 1) & (one["start"] <= k["end"] + 1))
        return F.when(clash, kept).otherwise(F.concat(kept, F.array(one)))

    rest = rest.groupBy("of").agg(F.sort_array(F.collect_list("best"), asc=False).alias("ranked"))
    rest = rest.select("of", F.explode(F.aggregate("ranked", F.slice("ranked", 1, 1), add)).alias("best"))
    return ranked.join(sure, ["of", "rank"], "left_semi").select("of", "best").union(rest)


def find_licences(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The licence notices of each document: ``doc_id, licence, dice, passage``.

    A notice is a stretch of words, anywhere in the text, that reaches ``least`` for some template; for each template and first word
    the best one is looked at. Of stretches that overlap, the one that shares most with its template counts, ties going to the earlier
    template. Words between the shared ones lower the coefficient and repeated bigrams don't, but no stretch is longer than
    twice what could match without repeats. ``passage`` is the stretch as written; equal ones of a document give one row. Texts
    that are null, empty or without a notice give no row, repeated rows give the same one once, and an empty table gives none.
    Templates of one word are passed over. Other columns aren't read. Time grows in proportion to the length of a text.
    """
    usable = [(licence, grams) for licence, text in templates if (grams := template_bigrams(text))]
    anchors = needed_words([grams for _, grams in usable], least)
    # As the only element of an array, the text is put in lower case once and not for each word.
    may_match = F.exists(F.array(F.lower(text_col)), lambda t: reduce(Column.__or__, [t.contains(w) for w in anchors], F.lit(False)))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(may_match)
    # Within a struct, null ids are equal to each other.
    texts = texts.withColumn("of", F.struct("doc_id", F.xxhash64("text").alias("mark")))

    # As many rows as the templates have bigrams, whatever the number of documents.
    table = F.broadcast(template_table(docs.sparkSession, usable, least))
    hits = texts.select("of", F.posexplode(bigrams(F.col("text"))).alias("at", "gram")).join(table, "gram").distinct()
    in_text = Window.partitionBy("of", "template")
    hits = hits.repartition("of", "template").withColumn("before", F.lag("at", 1, -1).over(Window.partitionBy("of", "template", "gram").orderBy("at")))
    hits = hits.withColumn("nth", F.row_number().over(in_text.orderBy("at")))
    # Measured in the longest matches of the template, so that one window serves templates of all sizes.
    ahead = in_text.orderBy(F.col("at") / F.floor(F.col("total") * (2 - least) / least)).rangeBetween(0, 2)
    near = hits.withColumn("reach", F.collect_list(F.struct("at", "nth", "before")).over(ahead))
    near = near.withColumn("reach", F.filter("reach", lambda hit: hit["before"] < F.col("at"))).where(F.size("reach") >= F.col("fewest"))
    chosen = _without_overlaps(near.select("of", _best_stretch(least).alias("best")).where("best is not null"))

    # Words with what follows them, so that joining some gives the text as written.
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))

    def as_written(words: Column, best: Column) -> Column:
        written = F.array_join(F.slice(words, best["start"] + 1, best["end"] - best["start"] + 2), "")
        return F.struct(best["licence"].alias("licence"), best["dice"].alias("dice"), F.regexp_replace(written, r"\s[^\p{L}\p{N}]*$", "").alias("passage"))

    found = chosen.groupBy("of").agg(F.collect_list("best").alias("notices")).join(texts.dropDuplicates(["of"]), "of")
    # Again as the only element of an array, so that a text is cut into words once and not for each notice.
    notices = F.transform(F.array(words), lambda w: F.transform("notices", lambda best: as_written(w, best)))
    rows = found.select("doc_id", F.explode(F.get(notices, F.lit(0))).alias("notice")).select("doc_id", "notice.*")
    return rows.groupBy("doc_id", "licence", "passage").agg(F.max("dice").alias("dice")).select("doc_id", "licence", "dice", "passage")
