"""Learned estimates built from grouped statistics: clearance time and categories of unknown types.

Both models are fitted with ordinary Spark aggregates, so fitting costs one or two shuffles on
low-cardinality keys regardless of table size, and applying them is a size-checked broadcast
join against a table with one row per key.

Clearance time is predicted with a back-off median in log space: the median of ln(minutes) for
the event's lower-cased type when the training rows hold enough of that type, else for its
category, else over all training rows. The median minimises absolute error, which is how the
prediction is measured.

Categories of types the taxonomy does not list come from a multinomial naive Bayes text model
over descriptions and type names, trained on events whose type the taxonomy does list.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sizing import broadcast_if_small
from roadpulse.operators.reports import minutes_between
from roadpulse.operators.taxonomy import taxonomy_resolve

CLEARANCE_SPLIT = "2018-10-01 00:00:00"
MIN_GROUP_ROWS = 5
MEDIAN_ACCURACY = 10_000


def clearance_examples(loaded: DataFrame) -> DataFrame:
    """Events with a start and a later close: the features and the minutes they stayed open."""
    ok = F.col("creation").isNotNull() & F.col("close_time").isNotNull() & (F.col("close_time") > F.col("creation"))
    minutes = minutes_between("creation", "close_time")
    return loaded.where(ok).select(
        "event_id",
        "creation",
        "event_category",
        F.lower("event_type").alias("type_key"),
        "facility",
        "from_count",
        F.hour("creation").alias("hour"),
        F.dayofweek("creation").alias("weekday"),
        minutes.alias("minutes"),
        F.ln(minutes).alias("log_minutes"),
    )


def _median(c: str) -> Column:
    return F.percentile_approx(c, 0.5, MEDIAN_ACCURACY)


def fit_clearance_model(train: DataFrame, min_rows: int = MIN_GROUP_ROWS) -> tuple[DataFrame, DataFrame, float]:
    """Per-type and per-category medians of ln(minutes) (with support counts) and the overall median."""
    by_type = train.groupBy("type_key").agg(
        _median("log_minutes").alias("type_log"), F.count(F.lit(1)).alias("type_rows")
    ).where(F.col("type_rows") >= min_rows)
    by_category = train.groupBy("event_category").agg(_median("log_minutes").alias("category_log"))
    overall = train.agg(_median("log_minutes").alias("m")).first()
    return by_type, by_category, (overall["m"] if overall and overall["m"] is not None else 0.0)


def apply_clearance_model(rows: DataFrame, model: tuple[DataFrame, DataFrame, float]) -> DataFrame:
    """(event_id, predicted_minutes) for every row; unseen types fall back to category, then overall."""
    by_type, by_category, overall = model
    types, _ = broadcast_if_small(by_type)
    cats, _ = broadcast_if_small(by_category)
    joined = rows.join(types, "type_key", "left").join(cats, "event_category", "left")
    log_pred = F.coalesce(F.col("type_log"), F.col("category_log"), F.lit(overall))
    return joined.select("event_id", F.exp(log_pred).alias("predicted_minutes"))


def clearance_time_model(loaded: DataFrame, split: str = CLEARANCE_SPLIT) -> DataFrame:
    """Predicted minutes open for every event started on or after ``split``, learned from those before."""
    examples = clearance_examples(loaded)
    cut = F.lit(split).cast("timestamp_ntz")
    model = fit_clearance_model(examples.where(F.col("creation") < cut))
    return apply_clearance_model(examples.where(F.col("creation") >= cut), model)


# Type names and descriptions are split into lower-case word tokens; the hashed vocabulary is
# large enough that collisions barely matter and small enough for one model in memory.
TEXT_FEATURES = 1 << 18


def _text(type_col: Column, description: Column) -> Column:
    return F.lower(F.concat_ws(" ", type_col, type_col, F.coalesce(description, F.lit(""))))


def type_text_rows(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """(type_key, text) from stored events and delivered records: the lower-cased type and its words."""
    from_stored = stored.select(F.col("event_type").alias("t"), F.col("description").alias("d"))
    from_raw = raw.select(
        F.when(F.col("eventType") != "", F.col("eventType")).alias("t"),
        F.col("summaryDescription").alias("d"),
    )
    rows = from_stored.unionByName(from_raw).where(F.col("t").isNotNull())
    return rows.select(F.lower("t").alias("type_key"), _text(F.col("t"), F.col("d")).alias("text"))


def split_by_taxonomy(rows: DataFrame, event_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose type the taxonomy lists (with ``label_category``) and rows whose type it does not."""
    taxonomy, _ = broadcast_if_small(
        taxonomy_resolve(event_types).select(
            F.col("event_type").alias("type_key"), F.col("event_category").alias("label_category")
        )
    )
    joined = rows.join(taxonomy, "type_key", "left")
    return joined.where(F.col("label_category").isNotNull()), joined.where(F.col("label_category").isNull()).drop(
        "label_category"
    )


def fit_type_model(labelled: DataFrame):
    """A fitted pipeline: tokenise, hash, index the label, multinomial naive Bayes."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^\\p{L}\\p{N}]+", minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=TEXT_FEATURES),
            StringIndexer(inputCol="label_category", outputCol="label", stringOrderType="alphabetAsc"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        ]
    ).fit(labelled)


def predict_type_categories(model, rows: DataFrame) -> DataFrame:
    """Per type: records scored, the category with the highest mean probability, and that probability."""
    labels = model.stages[2].labels
    scored = model.transform(rows.select("type_key", "text"))
    probs = vector_to_array("probability")
    per_type = scored.groupBy("type_key").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.avg(probs[i]).alias(f"p_{i}") for i in range(len(labels))],
    )
    best = F.greatest(*[F.struct(F.col(f"p_{i}").alias("p"), F.lit(lab).alias("c")) for i, lab in enumerate(labels)])
    return per_type.select(
        F.col("type_key").alias("event_type"),
        "records",
        best["c"].alias("predicted_category"),
        best["p"].alias("confidence"),
    )


def unknown_type_category_model(stored: DataFrame, raw: DataFrame, event_types: DataFrame) -> DataFrame:
    """Predicted category of every lower-cased type the taxonomy does not list, beside its stored history.

    ``history_category`` is the most frequent category stored events of that type carry (ties
    alphabetical), NULL when they carry none; the text model fills the gap the history leaves.
    """
    known, unknown = split_by_taxonomy(type_text_rows(stored, raw), event_types)
    model = fit_type_model(known)
    predicted = predict_type_categories(model, unknown)
    history = (
        stored.where(F.col("event_category").isNotNull() & (F.col("event_category") != "null"))
        .groupBy(F.lower("event_type").alias("event_type"), "event_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("event_type")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("event_category").alias("c"))).alias("h"))
        .select("event_type", F.col("h.c").alias("history_category"))
    )
    return predicted.join(history, "event_type", "left").select(
        "event_type", "records", "predicted_category", "confidence", "history_category"
    )
