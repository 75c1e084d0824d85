"""Dealing rows to shards through a lookup table that the shards fill in turns.

Every shard orders the slots of a prime-sized table by a permutation of its own. The shards take
turns, each claiming its most preferred free slot, until the table is full. So every shard holds the
same number of slots (give or take one), and adding or removing a shard moves few others' slots. A row
goes to the shard that holds the slot of its key's hash: one lookup, whatever the number of shards.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm.corpus import read_table

TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard that holds each of `size` slots; `size` must be a prime not below the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and at least one is needed")
    if size < len(shards) or size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime, and not below the number of shards")
    at = [xxhash.xxh64_intdigest(s, seed=1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, seed=2) % (size - 1) + 1 for s in shards]
    holder: list[str | None] = [None] * size
    free = size
    while free:
        for k, shard in enumerate(shards):
            while holder[at[k]] is not None:
                at[k] = (at[k] + step[k]) % size
            holder[at[k]] = shard
            free -= 1
            if not free:
                break
    return holder


def assign_shards(rows: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The `keys` of every row with its `slot` and `shard`.

    Equal keys share a shard, repeated rows are all kept, and a null key is a value like any other. Name a
    column that tells rows apart among `keys` where one value of the others may hold many rows: the hash
    covers all of them. Further columns of `rows` are left out, whatever their names.
    """
    table = rows.sparkSession.createDataFrame(
        list(enumerate(fill_table(shards, size))), "slot int, shard string"
    )
    slot = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(size)).cast("int")
    # The table has `size` short rows, however much data is dealt, so it is safe to broadcast.
    return rows.select(*keys, slot.alias("slot")).join(F.broadcast(table), "slot").select(*keys, "slot", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 256 training shards by source and id, so that large sources spread evenly."""
    shards = [f"shard-{k:05d}" for k in range(256)]
    return assign_shards(read_table(spark, folder, "documents"), ["source", "doc_id"], shards)
