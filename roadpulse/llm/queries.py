"""The corpus operators over the tables of a data folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    collocations,
    decontaminate,
    exact_dedup,
    language,
    licences,
    line_dedup,
    mixing,
    near_dedup,
    search,
    secrets,
    sharding,
    toxicity,
    warc,
)
from roadpulse.plans.tables import read_table
from roadpulse.session import new_work_dir

MIX_WEIGHTS = [5.0, 2.0, 1.0]
"""Given to the sources in turn, in order of their names."""
SHARDS = [f"shard-{n:04d}" for n in range(256)]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, with its fingerprint."""
    groups = near_dedup.near_groups(read_table(spark, data_dir, "documents"))
    bits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", bits.alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is expected to be."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity.severity_model(docs, read_table(spark, data_dir, "labels")))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    index = decontaminate.benchmark_index(read_table(spark, data_dir, "benchmark"))
    return decontaminate.contaminated(read_table(spark, data_dir, "documents"), index)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each page."""
    return language.page_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC and list the records that are read back."""
    folder = new_work_dir(spark, "warc")
    warc.archive_pages(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, spark.read.parquet(f"{folder}/files"))

    def page(uri: str) -> Column:
        return F.substring_index(uri, ":", -1).try_cast("long")

    response = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("http_length")).alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, each with its training shard."""
    return sharding.place(read_table(spark, data_dir, "documents"), SHARDS)


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal or almost equal lines that each line of each document belongs to."""
    return line_dedup.line_groups(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 20)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), 2000)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in each document, with counts and a hash of the spans that the three basic rules found."""
    found = secrets.scan(read_table(spark, data_dir, "documents"), new_work_dir(spark, "secrets"), path_col="doc_id")
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("path").alias("doc_id"),
        *[number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
