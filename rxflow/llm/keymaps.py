"""Maps of fixed size that tell which 64-bit keys are frequent, whatever the size of the corpus.

A map may also hold keys that are not frequent, so use it only where that costs some work but no results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A map takes 16 MB.
MAP_BITS = 2**27


def _slot(key: str | Column) -> Column:
    return F.pmod(key, F.lit(MAP_BITS)) + 1


def _chunks(keys: DataFrame) -> DataFrame:
    """The map of all `keys` (key) in rows of a few kilobytes: `chunk` and `bits`."""
    chunks = keys.select(_slot("key").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("chunk"))
    return chunks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def map_keys(keys: DataFrame) -> np.ndarray:
    """The map of all `keys` (key)."""
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for chunk in _chunks(keys).toLocalIterator():
        own = np.frombuffer(chunk["bits"], np.uint8)
        bits[(chunk["chunk"] - 1) * len(own) :][: len(own)] = own
    return bits


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit `keys` the map holds."""
    slots = keys.view(np.int64) % MAP_BITS
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def mark_ids(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """`rows` (doc_id and others) with the boolean `name`: whether the map of `ids` (doc_id) holds their doc_id.

    The map is broadcast, so `rows` are not shuffled.
    """
    slot = _slot(F.xxhash64("doc_id"))
    held = _chunks(ids.select(F.xxhash64("doc_id").alias("key"))).withColumnsRenamed({"chunk": "_chunk", "bits": "_bits"})
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1
    joined = rows.join(F.broadcast(held), F.bitmap_bucket_number(slot) == F.col("_chunk"), "left")
    return joined.select(*rows.columns, F.coalesce(bit, F.lit(False)).alias(name))
