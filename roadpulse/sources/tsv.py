"""Headerless tab-separated text of the event table, the bulk loader's interchange form.

Values that hold a tab, a quote or a newline are quoted (quotes doubled), whitespace is never
trimmed, timestamps keep microseconds and doubles are written in round-trip form. Loading reads
columns by position with the table's types and fails on the first value that does not parse.
The empty string and NULL share one spelling (nothing), so an empty string loads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.schemas import EVENT_TABLE_SCHEMA, TSV_COLUMNS

TSV_SCHEMA = T.StructType([f for f in EVENT_TABLE_SCHEMA.fields if f.name in TSV_COLUMNS])

_COMMON = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}


def tsv_export(events: DataFrame, path: str, compression: str = "none") -> None:
    """Write the first seventeen event columns as headerless, quoted tab-separated text."""
    (
        events.select(*TSV_COLUMNS)
        .write.mode("errorifexists")
        .options(**_COMMON)
        .option("quoteAll", "false")
        .option("compression", compression)
        .csv(path)
    )


def tsv_typed_load(spark: SparkSession, path: str) -> DataFrame:
    """Load tab-separated text by position into the typed columns; any bad value fails the load."""
    opts = {k: v for k, v in _COMMON.items() if k != "lineSep"}
    return (
        spark.read.schema(TSV_SCHEMA)
        .options(**opts)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def tsv_line(events: DataFrame) -> Column:
    """The exported text of one row (without the line break), as ``tsv_export`` writes it."""
    opts = {k: v for k, v in _COMMON.items() if k not in ("header", "lineSep")}
    return F.to_csv(F.struct(*[F.col(c) for c in TSV_COLUMNS]), opts)
