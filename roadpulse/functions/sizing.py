"""Size-checked broadcasting.

A side is broadcast only after it has been materialised in the shared checkpoint folder and both
its row count and its estimated size in bytes are known to be under limits; above either limit
the join keeps its shuffle strategy (and adaptive execution may still pick a broadcast when the
runtime statistics allow it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.session import new_work_dir

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from the copy.

    This cuts lineage like ``checkpoint()`` but computes ``df`` only once (an eager checkpoint of
    an unpersisted frame runs it twice: once to count, once to write), and the columnar copy is
    read back with column pruning. The copy lives in the shared folder, so it survives the loss
    of executors.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    row_bytes: Column | None = None,
) -> tuple[DataFrame, bool]:
    """Materialise ``df`` and broadcast it when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    ``row_bytes`` estimates one row's in-memory size; by default it is worked out from the types of the
    columns and the lengths of texts and arrays. Returns the frame to join with and whether it is broadcast.
    """
    saved = materialize(df)
    small = is_small(saved, max_rows, max_bytes, row_bytes)
    return (F.broadcast(saved) if small else saved), small


def is_small(
    saved: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    row_bytes: Column | None = None,
) -> bool:
    """Whether a materialised frame has at most ``max_rows`` rows and ``max_bytes`` estimated bytes."""
    if row_bytes is None:
        row_bytes = F.lit(16)
        for field in saved.schema.fields:
            row_bytes = row_bytes + _bytes_of(F.col(f"`{field.name}`"), field.dataType)
    probe = saved.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).first()
    return probe["rows"] <= max_rows and probe["bytes"] <= max_bytes


def _bytes_of(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in a row, with all that it holds."""
    own = F.lit(8).cast("long")
    if isinstance(kind, (T.StringType, T.BinaryType)):
        inside = F.octet_length(value)
    elif isinstance(kind, T.ArrayType):
        inside = F.aggregate(value, F.lit(0).cast("long"), lambda total, item: total + _bytes_of(item, kind.elementType))
    elif isinstance(kind, T.MapType):
        entries = T.StructType([T.StructField("key", kind.keyType), T.StructField("value", kind.valueType)])
        inside = _bytes_of(F.map_entries(value), T.ArrayType(entries))
    elif isinstance(kind, T.StructType):
        inside = sum((_bytes_of(value.getField(f.name), f.dataType) for f in kind.fields), F.lit(0))
    else:
        return own
    return own + F.coalesce(inside, F.lit(0))
