"""Linking documents whose sets of word shingles have a high Jaccard similarity, without losing a link.

1. Documents with equal sets form a class, of which one goes on.
2. Two similar sets differ in few elements, so if the hash range is cut into more parts than that, they agree
   in some part. Documents that share the content of a part (within a band of set sizes) form a family. Shingles
   that many documents have are left out of the parts, so that a common line doesn't join unrelated documents.
3. Each family is cut into blocks by set size, and blocks are compared in tiles. A tile first compares hashed
   bitmaps: sets that differ in k bits differ in at least k elements, which bounds their overlap from above.
   Pairs that may still be similar are decided by intersecting their sorted arrays.
4. Links are followed to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128_hexdigest, xxh64_intdigest

from rxflow.llm.components import connected_components
from rxflow.llm.corpus import keep_rows, materialise, read_table, small_side
from rxflow.llm.keymaps import in_map, map_keys
from rxflow.llm.shingles import WordHashes, mix, shingle_hashes

# Upper ends of the bands of set sizes grow by this factor.
BAND_GROWTH = 1.5
# Least number of 64-bit words in a set's bitmap.
MIN_BITMAP_WORDS = 16
# Sets per block; a tile holds two blocks.
BLOCK = 1_000
# Shingles of at least COMMON documents are common, as far as SOME of them meet among COUNTED shingles of one task.
COMMON = 20
SOME = 3
COUNTED = 1_000_000
# Ids are broadcast up to this number of rows; beyond, the texts to compare are shuffled, but no others.
MAX_BROADCAST_ROWS = 1_000_000


def shingle_set(text: str | None, length: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the shingles; all words as one shingle if there are fewer than `length`."""
    words = text.encode().lower().split() if text else []
    if 0 < len(words) < length:
        return np.array([xxh64_intdigest(b" ".join(words), seed=1)], np.uint64)
    return np.unique(shingle_hashes(hashes.of(words), length))


def band_of(size: int) -> tuple[int, int]:
    """Number and upper end of the band that holds sets of `size`."""
    band, end = 0, 8
    while end < size:
        band, end = band + 1, int(end * BAND_GROWTH)
    return band, end


def part_keys(own: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """Keys of which any two different sets with the wanted similarity share at least one.

    Sets up to size u that are similar differ in at most d = 2u(100 - percent) / (100 + percent) elements, and so do
    their elements that are not `common`. The hash range is cut into d + 1 + s parts; only filled ones give keys.
    Two sets can then miss each other only if more than s parts are empty in both. A set with so many empty parts
    also gives its first elements, as many as similar sets need to share one; common ones come last. A pair meets in
    the band of its larger set, so a set also gives the keys of all bands that larger partners may lie in.
    """
    n, keys = len(own), []
    rare = own if common is None else own[~common]
    ordered = own if common is None else np.concatenate([rare, own[common]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(rare), dtype=np.uint64)])
    (band, end), last = band_of(n), band_of(n * 100 // percent)[0]
    while band <= last:
        differ = 2 * end * (100 - percent) // (100 + percent)
        spare = differ // 8 + 1
        parts = differ + 1 + spare
        edges = (np.arange(1, parts, dtype=np.uint64)) * np.uint64(2**64 // parts)
        stops = np.concatenate([[0], np.searchsorted(rare, edges), [len(rare)]])
        filled = np.flatnonzero(np.diff(stops))
        held = sums[stops[filled + 1]] - sums[stops[filled]]
        keys.append(mix(held + mix(filled.astype(np.uint64) + np.uint64(band << 32))))
        if parts - len(filled) > spare:
            keys.append(mix(ordered[: n - -(-n * percent // 100) + 1] + np.uint64(band + 1)))
        band, end = band + 1, int(end * BAND_GROWTH)
    return np.unique(np.concatenate(keys))


def bitmap(own: np.ndarray, words: int) -> np.ndarray:
    """`words` 64-bit words with one bit per hashed place, flipped by each element there."""
    bits = words * 64
    return np.packbits(np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).view(np.uint64)


def links_in_tile(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that join what is not yet joined in the tile; with `side`, only those between different sides.

    The tile is taken by bands of set sizes: each larger set of a pair meets the sets from its own band and
    those just below that are large enough for it, by bitmaps of about twice as many bits as they have elements.
    """
    sizes = np.array([len(s) for s in sets])
    bands = np.array([band_of(n)[1] for n in sizes])
    root = list(range(len(ids)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    links = []
    for end in np.unique(bands):
        larger = np.flatnonzero(bands == end)
        near = np.flatnonzero((sizes <= end) & (100 * sizes >= percent * sizes[larger].min()))
        near = near[np.argsort(sizes[near], kind="stable")]
        place = {k: n for n, k in enumerate(near.tolist())}
        bits = np.stack([bitmap(sets[k], max(MIN_BITMAP_WORDS, int(end) // 32 + 1)) for k in near])
        for i in larger.tolist():
            first = np.searchsorted(sizes[near], -(-percent * sizes[i] // 100))
            at = np.arange(first, place[i])
            if side is not None:
                at = at[side[near[at]] != side[i]]
            total = sizes[i] + sizes[near[at]]
            apart = np.bitwise_count(bits[at] ^ bits[place[i]]).sum(1, dtype=np.int64)
            for j in near[at[100 * (total - apart) >= percent * (total + apart)]].tolist():
                if (a := find(i)) == (b := find(j)):
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    root[b] = a
                    links.append((int(ids[i]), int(ids[j])))
    return links


def band_column(size: Column) -> Column:
    """Number of the band that holds sets of `size`, as band_of() gives it."""
    ends = [8]
    while ends[-1] < 2**40:
        ends.append(int(ends[-1] * BAND_GROWTH))
    return F.size(F.filter(F.array(*[F.lit(end) for end in ends]), lambda end: end < size))


def deal_families(families: DataFrame, percent: int) -> DataFrame:
    """Where to compare each node of `families` (family, node, n): once per tile (`i`, `j`) of blocks that it is in.

    Families of one block share groups of about a block's size. Larger ones are first cut into bands of set
    sizes, where a node also joins the next bands as far as they may hold sets similar to its own, and each band is
    cut into tiles of two blocks.
    """
    groups = F.lit(max(1, families.count() // BLOCK))
    sized = families.join(families.groupBy("family").agg(F.count("*").alias("rows")), "family")
    bands = F.sequence(band_column(F.col("n")), band_column(F.floor(F.col("n") * 100 / percent)))
    banded = sized.withColumn("band", F.explode(F.when(F.col("rows") > BLOCK, bands).otherwise(F.array(F.lit(-1)))))
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    counted = banded.join(banded.groupBy("family", "band").agg(blocks.alias("blocks")), ["family", "band"])
    placed = counted.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    tiles = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    whole = F.xxhash64("family", "band")
    return tiles.select(
        whole.alias("family"),
        "node",
        "block",
        F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"),
        F.when(F.col("blocks") == 1, F.pmod(whole, groups)).otherwise(whole).alias("deal"),
    )


def link_members(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each tile of `members`, which have the columns of deal_families() and `shingles`."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["family", "node"])
        found = []
        for start, stop in _runs(rows["family"].to_numpy()):
            own = rows.iloc[start:stop]
            sets = [np.asarray(s, np.int64).view(np.uint64) for s in own["shingles"]]
            side = None if own["i"].iloc[0] == own["j"].iloc[0] else own["block"].to_numpy()
            found += links_in_tile(own["node"].to_numpy(), sets, side, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return members.groupBy("deal", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])).tolist()
    return zip(starts, [*starts[1:], len(values)], strict=True)


def map_common_shingles(documents: DataFrame, length: int) -> np.ndarray:
    """Map of the shingles that many `documents` (text) have; any map gives the same links, at other costs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(shingle_set(text.as_py(), length, hashes))
                size += len(held[-1])
                if size >= COUNTED:
                    yield counts(held)
                    held, size = [], 0
        if held:
            yield counts(held)
        pa.default_memory_pool().release_unused()

    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        every = np.sort(np.concatenate(held))
        firsts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.empty(0, np.int64)
        n = np.diff(firsts, append=len(every))
        some = n >= SOME
        return pa.RecordBatch.from_arrays([pa.array(every[firsts[some]].view(np.int64)), pa.array(n[some])], ["key", "n"])

    counted = documents.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return map_keys(counted.where(F.col("n") >= COMMON))


def link_documents(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every row of `documents` (doc_id, text).

    Words are runs without ASCII white space, with A-Z in lower case. Documents are linked if the Jaccard
    similarity of their sets of `length`-word shingles is at least `percent` / 100; a component's id is its
    least doc_id. Documents without words have no shingles and stay alone. Repeated rows are all kept, further
    columns left out.
    """

    @arrow_udf("struct<n: bigint, class: string, keys: array<bigint>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            n, names, keys = [], [], []
            for text in texts:
                own = shingle_set(text.as_py(), length, hashes)
                n.append(len(own))
                names.append(xxh3_128_hexdigest(own.tobytes()))
                keys.append(part_keys(own, percent, in_map(common.value, own)).view(np.int64) if len(own) else np.empty(0, np.int64))
            stops = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            values = np.concatenate([*keys, np.empty(0, np.int64)])
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(names, pa.string()), pa.ListArray.from_arrays(stops, values)],
                ["n", "class", "keys"],
            )
        pa.default_memory_pool().release_unused()

    @arrow_udf("array<bigint>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            yield pa.array([shingle_set(t.as_py(), length, hashes).view(np.int64) for t in texts], pa.list_(pa.int64()))
        # Workers live on between stages, and so would what their memory pool keeps.
        pa.default_memory_pool().release_unused()

    documents = documents.select("doc_id", "text")
    common = documents.sparkSession.sparkContext.broadcast(map_common_shingles(documents, length))
    described = materialise(documents.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*"))
    filled = described.where("n > 0")
    classes = filled.groupBy("class").agg(F.min("doc_id").alias("node"))
    leaders = keep_rows(filled, classes.select(F.col("node").alias("doc_id")), MAX_BROADCAST_ROWS)

    # Dealt by key once: both uses below read the same shuffle.
    keys = leaders.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key")).where("key is not null").repartition("key")
    shared = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    meetings = keys.join(shared.select("key", "a"), "key").select("a", F.col("node").alias("b")).distinct()
    families = connected_components(meetings).withColumnRenamed("component", "family")

    sizes = described.select(F.col("doc_id").alias("node"), "n").dropDuplicates(["node"])
    dealt = materialise(deal_families(families.join(sizes, "node"), percent))
    compared = keep_rows(documents, dealt.select(F.col("node").alias("doc_id")), MAX_BROADCAST_ROWS)
    texts = compared.join(small_side(dealt, MAX_BROADCAST_ROWS), F.col("doc_id") == F.col("node"))
    members = texts.select(*dealt.columns, shingles("text").alias("shingles"))
    components = connected_components(link_members(members, percent))

    named = described.join(classes, "class", "left").join(components, "node", "left")
    alone = F.when(F.col("n") > 0, F.col("node"))
    return named.select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", alone, "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 90% of their three-word shingles."""
    return link_documents(read_table(spark, folder, "documents"), length=3, percent=90)


def one_of_each(documents: DataFrame) -> DataFrame:
    """The document with the least id of each component, with all columns; near copies by the default measure."""
    return keep_rows(documents, link_documents(documents).where("doc_id = component_id"))
