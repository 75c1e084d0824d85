"""Near copies among embedding vectors, by iterative quantisation and multi-index Hamming tables.

1. Rotations are learnt on a bounded sample, so that the signs of the rotated components are balanced bits that
   keep neighbours together. All vectors are encoded; each table holds the vectors by another stretch of bits.
   There are as many tables as it takes to find most pairs that are just similar enough.
2. Vectors that share a place in a table are compared by their original components. A pair that several tables
   find counts in the first of them only, so links are counted where they are found and never listed.
3. A place that holds very many vectors is cut into blocks that are compared in tiles. Very large groups of near
   copies get a core first: vectors within half the angle of one direction are all linked to each other, so
   tiles within a core are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rxflow.llm.components import connected_components
from rxflow.llm.corpus import materialise, read_table, small_side

# Vectors that the rotations are learnt from, at most.
SAMPLE = 20_000
# Vectors per place of a table, on average; and places with more than BLOCK are cut into blocks of this size.
PLACE = 8
BLOCK = 4_096
# Least share of all vectors at one place for which a core is sought, which bounds the number of cores.
CORE_SHARE = 0.01
# Share of the pairs right at the threshold that the tables are to find; they find more of the closer ones.
RECALL = 0.95
MAX_TABLES = 256
MAX_BROADCAST_ROWS = 500_000
# Similarities computed at once.
CELLS = 2**20


def learn_rotation(unit: np.ndarray, draw: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """A rotation of the centred rows of `unit` that brings them close to the corners of a cube."""
    rotation = np.linalg.qr(draw.normal(size=(unit.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(unit.T @ np.where(unit @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def place_codes(unit: np.ndarray, mean: np.ndarray, rotations: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of `unit` in every table: consecutive stretches of `bits` signs."""
    signs = ((unit - mean) @ rotations > 0).astype(np.int64)
    tables = signs.shape[1] // bits
    return signs[:, : tables * bits].reshape(len(unit), tables, bits) @ (1 << np.arange(bits))


def learn_tables(unit: np.ndarray, bits: int, cosine: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotations whose tables find RECALL of the pairs with a similarity of exactly `cosine`.

    Such pairs are made from the rows of `unit` by turning each in a random direction.
    """
    draw = np.random.default_rng(seed)
    mean, width = unit.mean(0), unit.shape[1]
    aside = draw.normal(size=unit.shape)
    aside -= (aside * unit).sum(1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    turned = cosine * unit + np.sqrt(1 - cosine**2) * aside
    rotations = np.empty((width, 0))
    while True:
        rotations = np.hstack([rotations, learn_rotation(unit - mean, draw)])
        if rotations.shape[1] < bits:
            continue
        same = place_codes(unit, mean, rotations, bits) == place_codes(turned, mean, rotations, bits)
        found = np.logical_or.accumulate(same, axis=1).mean(0)
        if found[-1] >= RECALL or same.shape[1] >= MAX_TABLES:
            tables = min(int(np.argmax(found >= RECALL)) + 1 if found[-1] >= RECALL else MAX_TABLES, same.shape[1])
            return mean, rotations[:, : tables * bits]


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def keep_first_centres(centres: np.ndarray, cosine: float) -> np.ndarray:
    """Of `centres`, the most popular first, those that no earlier one covers."""
    kept: list[np.ndarray] = []
    for centre in centres:
        if not any(centre @ other >= cosine for other in kept):
            kept.append(centre)
    return np.array(kept).reshape(len(kept), centres.shape[1])


def least_labels(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Label each of `n` points with the least point that the pairs `x`, `y` connect it to."""
    labels = np.arange(n)
    while True:
        least, before = np.minimum(labels[x], labels[y]), labels.copy()
        np.minimum.at(labels, x, least)
        np.minimum.at(labels, y, least)
        labels = labels[labels]
        if np.array_equal(labels, before):
            return labels


def links_at_place(rows: dict[str, np.ndarray], cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the vectors of one tile: which are linked, how many links each has, and one point each is connected to.

    Left out are pairs of one core, pairs that an earlier table finds, and pairs within a block where two meet.
    """
    unit, codes, core, block, copies = (rows[k] for k in ("unit", "codes", "core", "block", "copies"))
    n, table = len(unit), int(rows["table"][0])
    two_blocks = bool((block != block[0]).any())
    step = max(1, CELLS // n)
    for start in range(0, n, step):
        x, y = np.nonzero(unit[start : start + step] @ unit[start:].T >= cosine)
        x, y = x[x < y] + start, y[x < y] + start
        keep = (core[x] < 0) | (core[x] != core[y])
        if two_blocks:
            keep &= block[x] != block[y]
        for earlier in range(table):
            keep &= codes[x, earlier] != codes[y, earlier]
        x, y = x[keep], y[keep]
        if len(x):
            count = np.bincount(x, copies[y], n) + np.bincount(y, copies[x], n)
            at = np.flatnonzero(count)
            yield at, count[at].astype(np.int64), least_labels(n, x, y)[at]


def comparer(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare vectors in batches sorted by tile; a tile may go on in the next batch."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_none(batches):
            if batch is not None:
                if not batch.num_rows:
                    continue
                held = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            elif rest is None:
                return
            else:
                held = rest
            tiles = np.stack([held[c].to_numpy() for c in ("place", "i", "j")])
            edges = np.flatnonzero((tiles[:, 1:] != tiles[:, :-1]).any(0)) + 1
            last = held.num_rows if batch is None else int(edges[-1]) if len(edges) else 0
            rest = held.slice(last)
            if last:
                yield from _compare_tiles(held.slice(0, last), [0, *edges[edges < last].tolist(), last], cosine)

    return compare


def _and_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _compare_tiles(held: pa.Table, edges: list[int], cosine: float) -> Iterator[pa.RecordBatch]:
    held = held.combine_chunks()
    columns = {c: held[c].to_numpy() for c in ("core", "block", "copies", "node")}
    columns["table"] = held["place"].to_numpy() >> 32
    columns["unit"] = unit_rows(held["vector"].combine_chunks())
    columns["codes"] = held["codes"].combine_chunks().flatten().to_numpy().reshape(held.num_rows, -1)
    found = []
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        if stop - start > 1:
            rows = {k: v[start:stop] for k, v in columns.items()}
            found += [(rows["node"][at], count, rows["node"][to]) for at, count, to in links_at_place(rows, cosine)]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["node", "links", "near"])


def usable(vector: Column, width: int) -> Column:
    """Whether a vector has `width` finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == width) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def deal_places(slim: DataFrame, block: int) -> DataFrame:
    """For places of `slim` (place, core) with more than `block` rows: `blocks`, the number of blocks of each core."""
    cores = slim.groupBy("place", "core").agg(F.count("*").alias("rows"))
    parts = F.struct("core", F.ceil(F.col("rows") / block).cast("long").alias("n"))
    placed = cores.groupBy("place").agg(F.sum("rows").alias("rows"), F.collect_list(parts).alias("blocks"))
    return placed.where(F.col("rows") > block).select("place", "blocks")


def link_vectors(
    vectors: DataFrame, cosine: float = 0.9, place: int = PLACE, block: int = BLOCK, sample: int = SAMPLE
) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` of every row of `vectors` (vec_id, embedding; others are left out).

    Two vectors are linked if their cosine is at least `cosine`; the tables miss few such pairs, and never link
    others. `n_links` counts the other rows linked, and a component's id is its least vec_id. Vectors that are
    null, zero, hold null or non-finite components, or have another length than most, stay alone, as do rows
    without vec_id. Repeated rows count as copies. Rotations are learnt from `sample` vectors at most.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", vector.alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("width")).count().where("width > 0")
    common = lengths.orderBy(F.desc("count"), "width").first()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    if common is None:
        return alone
    valid = F.col("vec_id").isNotNull() & usable(F.col("vector"), common["width"])

    # Equal vectors are told by two hashes; one of them goes on.
    keys = ["key", "other_key"]
    keyed = rows.select("vec_id", valid.alias("valid"), F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("other_key"))
    keyed = materialise(keyed)
    classes = keyed.where("valid").groupBy(keys).agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"))
    classes = materialise(classes)
    n = classes.count()
    if not n:
        return alone
    hashed = rows.where(valid).withColumns({"key": F.xxhash64("vector"), "other_key": F.xxhash64(F.lit(1), "vector")})
    led = hashed.join(small_side(classes, MAX_BROADCAST_ROWS), keys).where("vec_id = node")
    leaders = led.select("node", "copies", "vector")

    drawn = leaders.where(F.pmod(F.xxhash64("node"), F.lit(max(1, n // sample))) == 0).limit(sample)
    learnt = unit_rows(drawn.select("vector").toArrow()["vector"].combine_chunks())
    bits = max(4, int(np.ceil(np.log2(max(1, n / place)))))
    mean, rotations = learn_tables(learnt, bits, cosine)

    @arrow_udf("array<int>")
    def codes(batch: pa.Array) -> pa.Array:
        found = place_codes(unit_rows(batch), mean, rotations, bits).astype(np.int32) if len(batch) else np.empty((0, 1), np.int32)
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    coded = materialise(leaders.withColumn("codes", codes("vector")))

    def by_place(df: DataFrame, *columns: str) -> DataFrame:
        spread = df.select("*", F.posexplode("codes").alias("table", "code"))
        return spread.select(*columns, F.shiftleft(F.col("table").cast("long"), 32).bitwiseOR(F.col("code")).alias("place"))

    popular = by_place(coded).groupBy("place").count().where(F.col("count") > max(block, CORE_SHARE * n))
    popular = materialise(popular)
    centres = np.empty((0, common["width"]))
    half = float(np.cos(np.arccos(cosine) / 2)) + 1e-9
    if popular.limit(1).count():
        held = by_place(coded, "vector").join(F.broadcast(popular), "place")
        means = held.groupBy("place").agg(F.first("count").alias("count"), Summarizer.mean(array_to_vector("vector")).alias("mean"))
        found = means.orderBy(F.desc("count"), "place").select(vector_to_array("mean").alias("mean")).toArrow()
        centres = keep_first_centres(unit_rows(found["mean"].combine_chunks()), half)

    @arrow_udf("long")
    def core_of(batch: pa.Array) -> pa.Array:
        if not len(batch) or not len(centres):
            return pa.array(np.full(len(batch), -1))
        near = unit_rows(batch) @ centres.T >= half
        return pa.array(np.where(near.any(1), near.argmax(1), -1))

    cored = coded.withColumn("core", core_of("vector")) if len(centres) else coded.withColumn("core", F.lit(-1).cast("long"))
    cored = materialise(cored) if len(centres) else cored

    spread = by_place(cored, "node", "copies", "vector", "codes", "core")
    crowded = small_side(materialise(deal_places(by_place(cored, "core"), block)), MAX_BROADCAST_ROWS)
    own = F.expr("core * 4294967296 + pmod(xxhash64(node), filter(blocks, b -> b.core = core)[0].n)")
    others = F.expr(
        "flatten(transform(filter(blocks, b -> b.core != core or core = -1),"
        " b -> transform(sequence(0L, b.n - 1), i -> b.core * 4294967296 + i)))"
    )
    alone_there = F.array(F.lit(0).cast("long"))
    dealt = spread.join(crowded, "place", "left").withColumn("block", F.when(F.col("blocks").isNull(), F.lit(0)).otherwise(own))
    dealt = dealt.withColumn("with", F.explode(F.when(F.col("blocks").isNull(), alone_there).otherwise(others)))
    tiles = dealt.select(
        "place", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
        "node", "copies", "vector", "codes", "core", "block",
    )
    sorted_tiles = tiles.repartition("place", "i", "j").sortWithinPartitions("place", "i", "j")
    linked = materialise(sorted_tiles.mapInArrow(comparer(cosine), "node bigint, links bigint, near bigint"))

    whole = cored.where("core >= 0").groupBy("core").agg(F.min("node").alias("first"), F.sum("copies").alias("members"))
    inner = cored.where("core >= 0").join(F.broadcast(whole), "core")
    inner = inner.select("node", (F.col("members") - F.col("copies")).alias("links"), F.col("first").alias("near"))
    every = linked.unionByName(inner)
    components = connected_components(every.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counts = every.groupBy("node").agg(F.sum("links").alias("links"))
    results = classes.join(counts, "node", "left").join(components, "node", "left")
    results = results.select(
        *keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")
    )
    named = keyed.join(results.withColumn("valid", F.lit(True)), ["valid", *keys], "left")
    return named.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", F.col("vec_id").cast("long")).alias("component_id"),
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors with a cosine of at least 0.9, and which vector of each group to keep."""
    linked = link_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
