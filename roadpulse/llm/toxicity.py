"""Severity of toxic language by cumulative-link ordinal regression.

Severity has ordered grades: 0 is harmless. One weight per word is shared by all grades, and ordered thresholds
cut the weighted sum of a document's words into them, so P(grade > k) = sigmoid(sum - threshold k) and the expected
severity is the sum of these chances. The model is fitted on a bounded sample of labelled documents; every
document is scored over its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sizing import materialize
from roadpulse.llm.common import free_name

_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The runs of letters in lower case."""
    return _LETTERS.findall((text or "").lower())


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and the ascending thresholds between the grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def chances(self, text: str | None) -> np.ndarray:
        """P(grade > k) for k = 0, 1..."""
        found = Counter(w for w in words_of(text) if w in self.weights)
        total = sum(self.weights[w] * (1 + np.log(n)) for w, n in found.items())
        return _sigmoid(total - self.thresholds)


def labelled_words(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """Word counts ``doc_id, toxic, word, n`` of about ``most_rows`` labelled documents at most, chosen by a hash of the id."""
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, most_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    # The sample's bound is the broadcast's bound.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A text without words keeps its row under the empty word.
            found = batch["text"].map(lambda text: list((Counter(words_of(text)) or {"": 0}).items()))
            pairs = batch[["doc_id", "toxic"]].assign(pair=found).explode("pair")
            yield pairs[["doc_id", "toxic"]].assign(word=pairs["pair"].str[0], n=pairs["pair"].str[1].astype(int))

    return rows.select("doc_id", "toxic", "text").mapInPandas(counted, "doc_id long, toxic int, word string, n int")


def graded(toxic: pd.Series, uses: pd.Series, grades: int = 3) -> pd.Series:
    """Severity by document where labels only say toxic (1) or not (0).

    A harmless document has grade 0. Toxic ones are ranked by how often they use words that hardly occur in harmless
    documents, ``uses``, and split evenly into grades 1 to ``grades``.
    """
    rank = uses[toxic == 1].rank(method="average", pct=True)
    return np.ceil(rank * grades).astype(int).reindex(toxic.index, fill_value=0)


def fit(words: pd.DataFrame, grade: pd.Series, steps: int = 1_000, penalty: float = 0.04) -> SeverityModel:
    """Fit weights and thresholds to the words of documents, ``doc_id, word, n``, and each document's grade.

    ``penalty`` holds the weights back as much as a fixed number of documents would, so it matters most where few are labelled.
    Without documents, or with one grade only, nothing can be told apart and every text scores that grade.
    """
    levels = int(grade.max()) if len(grade) else 0
    if grade.nunique() < 2:
        return SeverityModel({}, np.full(max(levels, 1), -30.0 if levels else 30.0))
    row = grade.index.get_indexer(words["doc_id"])
    column, names = pd.factorize(words["word"])
    value = 1 + np.log(words["n"].to_numpy(float))
    weights, thresholds = _ascend(row, column, value, grade.to_numpy(), len(names), levels, steps, penalty)
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _ascend(row, column, value, grade, width, levels, steps, penalty):
    """Adam on the penalised log likelihood. Gaps between thresholds are kept positive by their logarithm."""
    docs = len(grade)
    parts = np.zeros(width + levels)
    parts[width] = 1.0
    mean, spread = np.zeros_like(parts), np.zeros_like(parts)
    for step in range(1, steps + 1):
        weights, gaps = parts[:width], np.exp(parts[width + 1 :])
        thresholds = parts[width] + np.append(0, np.cumsum(gaps))
        total = np.bincount(row, weights=value * weights[column], minlength=docs)
        ends = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = _sigmoid(ends[grade] - total), _sigmoid(ends[grade + 1] - total)
        chance = np.maximum(high - low, 1e-9)
        by_total = low + high - 1
        slope = np.zeros(levels + 2)
        np.add.at(slope, grade + 1, high * (1 - high) / chance)
        np.add.at(slope, grade, -low * (1 - low) / chance)
        by_threshold = slope[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate(
            [
                np.bincount(column, weights=value * by_total[row], minlength=width) / docs - penalty / docs * weights,
                later[:1] / docs,
                later[1:] * gaps / docs,
            ]
        )
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        parts = parts + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return parts[:width], parts[width] + np.append(0, np.cumsum(np.exp(parts[width + 1 :])))


def severity_model(docs: DataFrame, labels: DataFrame, most_rows: int = 4_000, vocabulary: int = 2_000) -> SeverityModel:
    """Fit on about ``most_rows`` documents of ``labels`` (``doc_id, toxic``) at most.

    The ``vocabulary`` words whose presence says most about toxic or not get a weight; only their counts leave the executors.
    """
    words = materialize(labelled_words(docs, labels, most_rows))
    share = words.select("doc_id", "toxic").distinct().agg(F.avg("toxic")).first()[0] or 0.0
    seen = words.groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("toxic").alias("bad")).where("docs >= 3")
    typical = (F.col("bad") >= 3) & (F.col("bad") > 9 * (F.col("docs") - F.col("bad")))
    surprise = F.abs(F.col("bad") - F.col("docs") * share) / F.sqrt("docs")
    telling = seen.select("word", typical.alias("typical"), surprise.alias("surprise"))
    telling = materialize(telling.orderBy(F.desc("surprise"), "word").limit(vocabulary))
    # The vocabulary's bound is the broadcast's bound.
    marked = materialize(words.join(F.broadcast(telling), "word", "left"))
    uses = F.coalesce(F.sum(F.when(F.col("typical"), F.col("n"))), F.lit(0)).alias("uses")
    rows = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), uses).orderBy("doc_id").toPandas().set_index("doc_id")
    chosen = marked.where(F.col("surprise").isNotNull()).select("doc_id", "word", "n").orderBy("doc_id", "word").toPandas()
    return fit(chosen, graded(rows["toxic"], rows["uses"]))


def severity(text: Column, model: SeverityModel) -> Column:
    """A struct of ``expected_severity`` and ``toxicity``, the chance of any grade above 0."""

    @F.pandas_udf("expected_severity double, toxicity double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        chances = np.array([model.chances(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected_severity": chances.sum(axis=1), "toxicity": chances[:, 0] if len(texts) else []})

    return scored(text)


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, expected_severity, toxicity, toxic`` for each row of ``docs``.

    ``toxic`` tells whether a grade above 0 is more likely than not. Null and empty texts score as texts without any known
    word; repeated rows score alike; an empty table gives an empty result; other columns are not read.
    """
    scored = docs.select("doc_id", severity(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "s.expected_severity", "s.toxicity", (F.col("s.toxicity") >= 0.5).alias("toxic"))


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns.

    Each row is judged by its own text: repeated rows stay or go alike, null and empty texts stay unless the model was fitted on
    toxic documents alone, and an empty table stays empty.
    """
    name = free_name(docs, "_severity")
    return docs.withColumn(name, severity(F.col("text"), model)).where(F.col(name)["toxicity"] < 0.5).drop(name)
