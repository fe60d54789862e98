"""Sharding: a constant place for every document, through a filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own, a
permutation given by an offset and a stride.  The shards take turns claiming
their next free slot until the table is full, so every shard holds the same
number of slots, give or take one.  A document's slot is the hash of its key
modulo the table size.  When a shard is added or removed, few other slots
change hands, so few documents move.

The table has a fixed number of rows (``SLOTS``), whatever the number of
documents; it is broadcast, and placing a document is one lookup without a
shuffle.  Rows with equal keys, null included, share a shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537             # prime; at least 100 slots a shard keep shards within 1 % of each other
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots or not _is_prime(slots):
        raise ValueError("needs distinct shards and a prime number of slots, as many at least")
    place, stride = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        stride.append(int.from_bytes(digest[8:], "big") % (slots - 1) + 1)
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[place[shard]] >= 0:
            place[shard] = (place[shard] + stride[shard]) % slots
        table[place[shard]] = shard
    return table


def assign_shards(docs: DataFrame, keys: list[str], shards: list[str],
                  slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, which replace columns of these names."""
    docs = docs.drop("slot", "shard")
    owners = ",".join(str(owner) for owner in fill_slots(shards, slots))
    table = docs.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")) \
        .select("slot", F.element_at(F.array(*map(F.lit, shards)),
                                     F.col("owner").cast("int") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    return docs.withColumn("slot", slot).join(F.broadcast(table), "slot") \
               .select(*docs.columns, "slot", "shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every stored document, by its id."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id")
    return assign_shards(docs, ["doc_id"], SHARDS)
