"""Phrases whose words belong together: the best collocations of each language.

Phrases grow word by word, the most promising first. Growing never makes a phrase more frequent, so the counts of a phrase
and of its first words bound the score of everything that begins with it. Each pass over the texts counts one more word, but
only behind phrases whose bound reaches the score to settle. If too few phrases survive above that score in some
language, it is lowered there and growth goes on.

Which phrases may grow is told to all tasks by bitmaps of hashes. Their size is fixed, so they can be sent everywhere however
large the corpus; a phrase let through by chance is counted like any other, and every count is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadpulse.functions.sizing import materialize
from roadpulse.llm.arrow_text import byte_table, pieces, translated

BREAKS = byte_table({b: 10 for b in b".,;:!?\n\x0b\x0c\r"})
"""Phrases don't reach across these characters."""
BITMAP_BITS = 25
"""Bitmaps have two to this power bits."""
PIECE_BYTES = 2 << 20
"""Text that is counted at once in a task."""

def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all but their last word and of that word."""
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    return mixed ^ (mixed >> np.uint64(29))


class Bitmap:
    """A set of phrases by the lower bits of their hashes."""

    def __init__(self, phrases: DataFrame) -> None:
        place = F.col("hash").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)) + 1
        parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
        )
        self.bytes = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
        for row in parts.toLocalIterator():
            bits = np.frombuffer(row["bits"], np.uint8)
            self.bytes[(row["part"] - 1) * len(bits) :][: len(bits)] = bits

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64((1 << BITMAP_BITS) - 1)
        return (self.bytes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Phrases:
    """The words of some texts in order, with the phrases of one to four words that begin at each."""

    def __init__(self, langs: pa.Array, texts: pa.Array) -> None:
        lines = pc.split_pattern(translated(texts, BREAKS), "\n")
        line_text = pc.list_parent_indices(lines).to_numpy()
        cut = pc.ascii_split_whitespace(lines.flatten())
        words, line = cut.flatten(), pc.list_parent_indices(cut).to_numpy()
        real = pc.greater(pc.binary_length(words), 0)
        coded, self.line = words.filter(real).dictionary_encode(), line[real.to_numpy(zero_copy_only=False)]
        self.words, self.word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        spoken = pc.fill_null(langs, "und").dictionary_encode()
        self.langs, self.lang = spoken.dictionary, spoken.indices.to_numpy().astype(np.int64)[line_text[self.line]]
        self.hashes = np.array([xxh64_intdigest(w) for w in self.words.to_pylist()], np.uint64)
        self.lang_hashes = np.array([xxh64_intdigest(w) for w in self.langs.to_pylist()], np.uint64)

    def whole(self, size: int) -> np.ndarray:
        """The places where a phrase of so many words begins."""
        return np.flatnonzero(self.line[: max(len(self.line) - size + 1, 0)] == self.line[size - 1 :])

    def hash(self, at: np.ndarray, size: int) -> np.ndarray:
        mixed = self.lang_hashes[self.lang[at]]
        for i in range(size):
            mixed = _mixed(mixed, self.hashes[self.word[at + i]])
        return mixed

    def counted(self, at: np.ndarray, size: int) -> pa.RecordBatch:
        """How often each phrase of so many words begins at the given places."""
        key = self.lang[at]
        for i in range(size):
            # Numbered anew before the next word, so that keys stay small.
            key = (np.unique(key, return_inverse=True)[1] if i > 1 else key) * len(self.words) + self.word[at + i]
        _, first, times = np.unique(key, return_index=True, return_counts=True)
        first = at[first]
        words = [self.words.take(pa.array(self.word[first + i])) for i in range(size)]
        phrase = pc.binary_join_element_wise(*words, " ") if size > 1 else words[0]
        lang = self.langs.take(pa.array(self.lang[first]))
        sizes, hashes = pa.array(np.full(len(first), size, np.int32)), pa.array(self.hash(first, size).view(np.int64))
        return pa.RecordBatch.from_arrays([lang, sizes, phrase, hashes, pa.array(times)], ["lang", "size", "phrase", "hash", "f"])


def _counts(docs: DataFrame, chosen: Callable[[_Phrases], list[tuple[np.ndarray, int]]], least: int) -> DataFrame:
    """How often the phrases that ``chosen`` picks from each ``_Phrases``, as places and sizes, occur: ``lang, size, phrase, hash, f``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            phrases = _Phrases(piece["lang"], piece["text"])
            yield from (phrases.counted(at, size) for at, size in chosen(phrases) if len(at))
            # Arrow would keep freed memory for itself, and tasks share what an executor has.
            pa.default_memory_pool().release_unused()

    found = docs.mapInArrow(counted, "lang string, size int, phrase string, hash long, f long")
    summed = found.groupBy("lang", "size", "phrase").agg(F.first("hash").alias("hash"), F.sum("f").alias("f"))
    return materialize(summed.where(F.col("f") >= least))


def _begin(words: int | Column) -> Column:
    return F.call_function("substring_index", "phrase", F.lit(" "), F.lit(words))


def _end(words: int | Column) -> Column:
    return _begin(-words)


def _score(together: Column, left: Column, right: Column) -> Column:
    """``2000000 * together / (left + right)``, rounded down; exact for all counts."""
    wide = "decimal(20,0)"
    return F.call_function("div", together.cast(wide) * F.lit(2_000_000).cast("decimal(7,0)"), left.cast(wide) + right.cast(wide))


def _scored(phrases: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """``phrases`` of one size with their lowest-scoring ``cut`` and a ``bound`` on the scores of what begins with them.

    ``known`` has the counts of the parts. A phrase with a part that isn't there gets no cut: it can't reach the score to settle.
    """
    for k in range(1, size):
        for name, part, words in ((f"l{k}", _begin(k), k), (f"r{k}", _end(size - k), size - k)):
            counts = known.where(F.col("size") == words).select("lang", F.col("phrase").alias("part"), F.col("f").alias(name))
            phrases = phrases.withColumn("part", part).join(counts, ["lang", "part"], "left").drop("part")
    f, cuts, bounds, complete = F.col("f"), [], [], F.lit(True)
    for k in range(1, size):
        left, right = F.col(f"l{k}"), F.col(f"r{k}")
        cuts.append(F.struct(_score(f, left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
        bounds.append(_score(f, left, f))
        complete = complete & left.isNotNull() & right.isNotNull()
    cut = F.when(complete, F.array_min(F.array(*cuts)))
    return materialize(phrases.select(
        "lang", "size", "phrase", "hash", "f", cut.alias("cut"), F.least(*bounds, F.lit(1_000_000).cast("long")).alias("bound")
    ))


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang, text``. ``a`` is how often the phrase occurs, at least ``least`` times; ``l`` and ``r`` count its two parts
    where they belong together least, ``n`` all words of the language. Equal scores go by ``a`` and then by the phrase. A phrase is left
    out if a longer one around it occurs at least ``covered`` percent as often. A null language is ``und``; null and empty texts have no
    words, repeated rows count again, an empty table gives an empty result, and other columns are not read.
    """
    docs, share = docs.select("lang", "text"), docs.sparkSession.sparkContext.broadcast
    words = _counts(docs, lambda p: [(p.whole(1), 1)], 1)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= least)
    common = share(Bitmap(words))

    def pairs_of_common(p: _Phrases) -> list[tuple[np.ndarray, int]]:
        at = p.whole(2)
        single = common.value[p.hash(np.arange(len(p.word)), 1)]
        return [(at[single[at] & single[at + 1]], 2)]

    pairs = _counts(docs, pairs_of_common, least)
    pairs = _scored(pairs, words, 2)
    frequent = words.unionByName(pairs.select(words.columns))
    by_score = Window.partitionBy("lang").orderBy(F.desc("cut.score"))
    found, open_langs, reach = None, totals.select("lang"), 2 * top
    while found is None or not open_langs.isEmpty():
        # The score to settle: what the pairs reach at this rank, and 0 where there are fewer.
        at_rank = pairs.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == reach)
        goals = open_langs.join(at_rank.select("lang", F.col("cut.score").alias("goal")), "lang", "left").fillna(0, ["goal"])
        goals = materialize(goals)
        best = _ranked(_grow(docs, pairs.join(goals, "lang"), frequent, goals, least), covered, top)
        best = materialize(best)
        found = best if found is None else found.unionByName(best)
        full = best.where(F.col("rank") == top).select("lang")
        open_langs = materialize(goals.where("goal > 0").join(full, "lang", "left_anti").select("lang"))
        found = found.join(open_langs, "lang", "left_anti")
        reach *= 4
    return found.join(totals, "lang").select("lang", "rank", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")


def _grow(docs: DataFrame, pairs: DataFrame, frequent: DataFrame, goals: DataFrame, least: int) -> DataFrame:
    """All phrases that reach their language's ``goal``, and all that are one word longer than one of these."""
    share = docs.sparkSession.sparkContext.broadcast
    growing, reached = F.col("bound") >= F.col("goal"), F.col("cut.score") >= F.col("goal")
    common, open2, best2 = share(Bitmap(pairs)), share(Bitmap(pairs.where(growing))), share(Bitmap(pairs.where(reached)))

    def starts(p: _Phrases, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places where all pairs of a phrase of this size are frequent, and the hashes of the pairs everywhere."""
        pair = np.zeros(len(p.word), np.uint64)
        at = p.whole(2)
        pair[at] = p.hash(at, 2)
        fine = common.value[pair]
        at = p.whole(size)
        for i in range(size - 1):
            at = at[fine[at + i]]
        return at, pair

    def third(p: _Phrases) -> list[tuple[np.ndarray, int]]:
        at, pair = starts(p, 3)
        return [(at[open2.value[pair[at]] | best2.value[pair[at + 1]]], 3)]

    triples = _scored(_counts(docs, third, least), frequent, 3).join(goals, "lang")
    open3, best3 = share(Bitmap(triples.where(growing))), share(Bitmap(triples.where(reached)))
    # What follows the first word of a longer phrase need not have been counted yet.
    ends = triples.where(growing).select("lang", _end(2).alias("phrase")).distinct()
    rest = share(Bitmap(pairs.join(ends, ["lang", "phrase"], "left_semi")))

    def fourth(p: _Phrases) -> list[tuple[np.ndarray, int]]:
        at, pair = starts(p, 3)
        rests = at[rest.value[pair[at]]]
        at, _ = starts(p, 4)
        return [(rests, 3), (at[open3.value[p.hash(at, 3)] | best3.value[p.hash(at + 1, 3)]], 4)]

    longer = _counts(docs, fourth, least)
    columns = frequent.columns
    known = frequent.unionByName(triples.select(columns)).unionByName(longer.select(columns)).dropDuplicates(["lang", "size", "phrase"])
    fours = _scored(longer.where("size = 4"), known, 4).join(goals, "lang")
    return pairs.unionByName(triples).unionByName(fours)


def _ranked(phrases: DataFrame, covered: int, top: int) -> DataFrame:
    """The best phrases that reach the goal and aren't covered by a longer one."""
    longer = phrases.where("size > 2")
    inside = longer.select("lang", F.explode(F.array(_begin(F.col("size") - 1), _end(F.col("size") - 1))).alias("phrase"), "f")
    around = inside.groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = phrases.where(F.col("cut.score") >= F.col("goal")).join(around, ["lang", "phrase"], "left")
    kept = kept.where(F.coalesce(100 * F.col("around") < covered * F.col("f"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).drop("goal")
