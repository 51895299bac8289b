"""Placing documents in training shards through a lookup table.

Every shard has its own order of preference over the slots of a table of prime size, and the shards
take turns claiming their best free slot (Eisenbud et al., 2016). Each shard so owns the same number of
slots, give or take one, and adding or removing a shard moves few slots besides its own. A document's
slot is the hash of its key, so placing it is one lookup in a broadcast table.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import free_name

DEFAULT_SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = DEFAULT_SLOTS) -> list[int]:
    """For each slot the index of the shard that owns it. ``slots`` is a prime above the number of shards."""
    if not 0 < len(set(shards)) == len(shards) < slots:
        raise ValueError("shards need distinct names, and the table more slots than shards")
    if any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")

    def number(name: str, salt: bytes) -> int:
        return int.from_bytes(blake2b(name.encode(), digest_size=8, salt=salt).digest(), "big")

    following = [number(s, b"offset") % slots for s in shards]
    steps = [number(s, b"step") % (slots - 1) + 1 for s in shards]
    owners = [-1] * slots
    free = slots
    while free:
        for shard, step in enumerate(steps):
            while owners[following[shard]] >= 0:
                following[shard] = (following[shard] + step) % slots
            owners[following[shard]] = shard
            free -= 1
            if not free:
                break
    return owners


def place(docs: DataFrame, shards: list[str], key_col: str = "doc_id", slots: int = DEFAULT_SLOTS) -> DataFrame:
    """``docs`` with a last column ``shard``, the name of the shard that the row belongs to.

    Only the key decides: equal keys, repeated rows included, share a shard, and a null key has a fixed
    one. A column of that name in ``docs`` is replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    slot = free_name(docs, "_slot")
    owners = ",".join(map(str, slot_owners(shards, slots)))
    names = F.array(*[F.lit(s) for s in shards])
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias(slot, "owner"))
    table = table.select(slot, F.get(names, F.col("owner").cast("int")).alias("shard"))
    keyed = docs.drop("shard").withColumn(slot, F.pmod(F.xxhash64(key_col), F.lit(slots)).cast("int"))
    # The table has as many rows as there are slots, whatever the number of documents.
    return keyed.join(F.broadcast(table), slot).drop(slot)
