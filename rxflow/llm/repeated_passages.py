"""Removing passages that an earlier document already has.

A passage is a window of WINDOW consecutive words. Of the shorter phrases in a window, the one with the least
hash is its anchor, so equal windows have equal anchors, and neighbouring windows mostly share theirs. Spark
counts the documents of every anchor; only windows whose anchor recurs can recur. Their pieces of text are
dealt to shards by the anchor's first document, where all documents with a window meet. Each shard confirms
which windows recur, compiles them into an Aho-Corasick automaton of word numbers, and streams its pieces
through it to locate every occurrence.

What very many documents share never meets in one shard. Of equal texts only the first is searched, as the others
repeat it whole. Pieces with an anchor that many texts hold, or from a document that is quoted very often, are dealt
evenly. Each deal then reports its distinct windows, Spark finds the first document of each, and the deal's automaton
is compiled from those that recur anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rxflow.llm.corpus import materialise, read_table, small_side, split_words
from rxflow.llm.keymaps import mark_ids
from rxflow.llm.shingles import WordHashes, shingle_hashes

WINDOW = 13
PHRASE = 5
SPACE = r"[\x20\x09-\x0D]+"

# Documents per shard, on average.
SHARD = 1_000
# Anchors of more texts than this are common.
COMMON = 1_000
# So are all anchors that first occur in one document if texts hold them more often than this.
QUOTED = 100_000
WHOLE_TEXT = 2**31 - 1
MAX_BROADCAST_ROWS = 500_000


def window_anchors(words: np.ndarray) -> np.ndarray:
    """Anchor of the window that starts at each word."""
    least, width = shingle_hashes(words, PHRASE), 1
    wanted = WINDOW - PHRASE + 1
    while width < wanted and len(least):
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least.view(np.int64)


def recurring_pieces(words: list[bytes], anchors: np.ndarray, known: np.ndarray, shards: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Runs of windows whose anchors are `known`, all for one shard: (shard, start, words)."""
    at = np.minimum(np.searchsorted(known, anchors), len(known) - 1)
    shard = np.where(known[at] == anchors, shards[at], -1)
    changes = np.flatnonzero(np.diff(shard)) + 1
    for start, stop in zip([0, *changes.tolist()], [*changes.tolist(), len(anchors)], strict=True):
        if stop > start and shard[start] >= 0:
            yield int(shard[start]), start, b" ".join(words[start : stop + WINDOW - 1])


class Windows:
    """Distinct windows of some pieces: `hashes` in order, the `least` and `greatest` id, and a place of each."""

    def __init__(self, pieces: list[list[bytes]], ids: np.ndarray) -> None:
        known = WordHashes()
        found = [shingle_hashes(known.of(piece), WINDOW) for piece in pieces]
        counts = [len(f) for f in found]
        every, owner = np.concatenate(found), np.repeat(np.arange(len(pieces)), counts)
        offset = np.arange(len(every)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.lexsort((ids[owner], every))
        every, owner, offset = every[order], owner[order], offset[order]
        starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        self.hashes = every[starts].view(np.int64)
        self.piece, self.offset = owner[starts], offset[starts]
        self.least, self.greatest = ids[self.piece], ids[owner[np.append(starts[1:], len(every)) - 1]]


def mark_windows(pieces: list[list[bytes]], ids: np.ndarray, places: Iterable[tuple[int, int, int]]) -> list[list[int]]:
    """For each piece, the starts of windows that a smaller id has; `places` are (piece, offset, least id) of windows."""
    numbers: dict[bytes, int] = {}
    rows = [tuple(numbers.setdefault(w, len(numbers)) for w in piece) for piece in pieces]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for k, at, least in places:
        automaton.add_word(rows[k][at : at + WINDOW], least)
    if not len(automaton):
        return [[] for _ in rows]
    automaton.make_automaton()
    return [[end - WINDOW + 1 for end, first in automaton.iter(row) if first < own] for row, own in zip(rows, ids.tolist(), strict=True)]


def locate(pieces: list[bytes], ids: np.ndarray) -> list[list[int]]:
    """For each piece, the starts of windows that also occur in a piece of a smaller id."""
    split = [piece.split() for piece in pieces]
    windows = Windows(split, ids)
    recur = windows.least < windows.greatest
    return mark_windows(split, ids, zip(*(x[recur].tolist() for x in (windows.piece, windows.offset, windows.least)), strict=True))


def locate_known(pieces: list[bytes], ids: np.ndarray, known: np.ndarray, firsts: np.ndarray) -> list[list[int]]:
    """For each piece, the starts of windows whose hash is `known` to occur first in a document of a smaller id."""
    split = [piece.split() for piece in pieces]
    windows, order = Windows(split, ids), np.argsort(known)
    at = np.minimum(np.searchsorted(known, windows.hashes, sorter=order), len(known) - 1)
    recur = known[order[at]] == windows.hashes
    first = firsts[order[at[recur]]]
    return mark_windows(split, ids, zip(windows.piece[recur].tolist(), windows.offset[recur].tolist(), first.tolist(), strict=True))


def merge_starts(starts: list[int]) -> list[tuple[int, int]]:
    """Spans (start, stop) that the windows at `starts`, in order, cover."""
    spans: list[tuple[int, int]] = []
    for start in starts:
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], start + WINDOW)
        else:
            spans.append((start, start + WINDOW))
    return spans


def cut_words(text: str, spans: list[dict[str, int]]) -> tuple[str, int]:
    """`text` without the words in `spans`, and how many these are; the white space between others stays."""
    words = text.encode().split()
    gone = np.zeros(len(words) + 1, np.int8)
    for span in spans:
        gone[span["start"] : min(span["stop"], len(words))] = 1
    kept, at, raw = [], 0, text.encode()
    edges = np.flatnonzero(np.diff(gone, prepend=0)).tolist()
    place, word = 0, 0
    for edge in [*edges, len(words)]:
        for w in words[word:edge]:
            at = raw.index(w, at) + len(w)
        if not (edge > word and gone[word]):
            kept.append(raw[place:at])
        place, word = at, edge
    return b"".join(kept).decode(), int(gone.sum())


def find_repeats(documents: DataFrame) -> DataFrame:
    """`doc_id`, `text_key` and `spans` of words that an earlier document of `documents` (doc_id, text_key, text) has."""

    @arrow_udf("array<bigint>")
    def anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            found = (np.unique(window_anchors(hashes.of(t.as_py().encode().split()))) if t.is_valid else None for t in texts)
            yield pa.array(found, pa.list_(pa.int64()))

    @arrow_udf("array<struct<shard: bigint, start: int, piece: binary>>")
    def pieces(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        kind = pa.list_(pa.struct([("shard", pa.int64()), ("start", pa.int32()), ("piece", pa.binary())]))
        for texts, known in batches:
            found = []
            for text, own in zip(texts, known, strict=True):
                pairs = own.values.flatten()
                order = np.argsort(pairs[0].to_numpy())
                words = text.as_py().encode().split()
                runs = recurring_pieces(words, window_anchors(hashes.of(words)), pairs[0].to_numpy()[order], pairs[1].to_numpy()[order])
                found.append([{"shard": r, "start": s, "piece": p} for r, s, p in runs])
            yield pa.array(found, kind)

    def spans_of(shard: pa.Table, starts: list[list[int]]) -> pa.Table:
        rows = [
            (k, at + start, at + stop)
            for k, (at, own) in enumerate(zip(shard["start"].to_pylist(), starts, strict=True))
            for start, stop in merge_starts(own)
        ]
        which, start, stop = (np.array(x, np.int64) for x in zip(*rows, strict=True)) if rows else [np.empty(0, np.int64)] * 3
        return pa.table(
            {"doc_id": ids_of(shard)[which], "text_key": shard["text_key"].to_numpy()[which], "start": start.astype(np.int32), "stop": stop.astype(np.int32)}
        )

    def ids_of(shard: pa.Table) -> np.ndarray:
        return shard["doc_id"].to_numpy()

    def search(shard: pa.Table) -> pa.Table:
        return spans_of(shard, locate(shard["piece"].to_pylist(), ids_of(shard)))

    def report_windows(deal: pa.Table) -> pa.Table:
        windows = Windows([piece.split() for piece in deal["piece"].to_pylist()], ids_of(deal))
        number = np.full(len(windows.hashes), deal["deal"][0].as_py(), np.int64)
        return pa.table({"deal": number, "window": windows.hashes, "least": windows.least, "greatest": windows.greatest})

    def search_known(deal: pa.Table, known: pa.Table) -> pa.Table:
        if not len(deal) or not len(known):
            return spans_of(deal, [[]] * len(deal))
        return spans_of(deal, locate_known(deal["piece"].to_pylist(), ids_of(deal), known["window"].to_numpy(), known["first"].to_numpy()))

    # Equal texts are told by two hashes, since a false match would empty a document.
    keys = ["text_key", "other_key"]
    held = materialise(documents.select("doc_id", "text_key", F.xxhash64(F.lit(1), "text").alias("other_key"), anchors("text").alias("anchors")))
    shards = held.count() // SHARD + 1
    copied = held.groupBy(keys).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last")).where("least < last")
    marked = held.join(small_side(materialise(copied.drop("last")), MAX_BROADCAST_ROWS), keys, "left")
    copies = marked.where("doc_id > least and size(anchors) > 0")
    whole = copies.select("doc_id", "text_key", F.lit(0).alias("start"), F.lit(WHOLE_TEXT).alias("stop"))

    each = marked.where("least is null or doc_id = least").select("doc_id", "text_key", F.explode("anchors").alias("anchor"))
    counts = each.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("texts"))
    recurring = materialise(counts.where("first < last").select("anchor", "first", "texts"))
    quoted = recurring.groupBy("first").agg(F.sum("texts").alias("quotes")).where(F.col("quotes") > QUOTED).select("first")
    often = recurring.where(F.col("texts") > COMMON).select("anchor")
    often = often.unionByName(recurring.join(small_side(materialise(quoted), MAX_BROADCAST_ROWS), "first").select("anchor")).distinct()
    common = small_side(materialise(often), MAX_BROADCAST_ROWS)
    rare = recurring.join(common, "anchor", "left_anti")

    def cut_pieces(anchors_of: DataFrame) -> DataFrame:
        found = documents.join(anchors_of, ["doc_id", "text_key"]).select("doc_id", "text_key", F.explode(pieces("text", "known")).alias("p"))
        return found.select("doc_id", "text_key", "p.shard", "p.start", "p.piece")

    dealt = rare.select("anchor", F.pmod(F.xxhash64("first"), F.lit(shards)).alias("shard"))
    known_of = F.collect_set(F.struct("anchor", "shard")).alias("known")
    known = each.join(dealt, "anchor").groupBy("doc_id", "text_key").agg(known_of)
    located = cut_pieces(known).groupBy("shard").applyInArrow(search, "doc_id bigint, text_key bigint, start int, stop int")

    # Common anchors are few, so neither they nor, mostly, the texts that hold them are shuffled whole.
    holders = each.join(common.withColumn("shard", F.lit(0).cast("long")), "anchor").groupBy("doc_id", "text_key").agg(known_of)
    holders = small_side(materialise(holders), MAX_BROADCAST_ROWS, F.size("known"))
    deals = F.lit(holders.count() // SHARD + 1)
    shared = materialise(cut_pieces(holders).withColumn("deal", F.pmod(F.xxhash64("doc_id", "text_key"), deals)))
    windows = materialise(shared.groupBy("deal").applyInArrow(report_windows, "deal bigint, window bigint, least bigint, greatest bigint"))
    firsts = windows.groupBy("window").agg(F.min("least").alias("first"), F.max("greatest").alias("last")).where("first < last")
    again = windows.join(firsts, "window").where("first < greatest").select("deal", "window", "first")
    shared = shared.groupBy("deal").cogroup(again.groupBy("deal")).applyInArrow(search_known, "doc_id bigint, text_key bigint, start int, stop int")

    spans = located.unionByName(shared).unionByName(whole)
    return spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """`documents` (doc_id, text and any others) without repeated passages, and `n_removed` words.

    A word goes if a window of WINDOW words around it also occurs in a document with a smaller doc_id; words are
    runs without ASCII white space, compared as they are. Null texts stay null, and texts of fewer words than a
    window stay as they are. So do documents without a doc_id, which have no place in the order. Repeated rows are all
    kept and treated alike.
    """

    @arrow_udf("struct<text: string, n_removed: bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = [
            (t, 0) if t is None or not own else cut_words(t, own) for t, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        ]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())], ["text", "n_removed"]
        )

    key = F.xxhash64("text")
    repeats = materialise(find_repeats(documents.select("doc_id", key.alias("text_key"), "text").where("doc_id is not null")))
    named = repeats.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    spans = small_side(named, MAX_BROADCAST_ROWS, F.size("_spans"))
    # Texts without repeats are not shuffled, however many spans there are.
    marked = mark_ids(documents, repeats, "_repeats")
    found = marked.where("_repeats").join(spans, (F.col("doc_id") == F.col("_id")) & (key == F.col("_key")), "left")
    joined = found.withColumn("_cut", cut("text", "_spans"))
    columns = [F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in documents.columns]
    whole = marked.where("not _repeats").select(*documents.columns, F.lit(0).cast("long").alias("n_removed"))
    return whole.unionByName(joined.select(*columns, F.col("_cut.n_removed").alias("n_removed")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents and give a digest of the words that are left."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = left.select("doc_id", "n_removed", split_words(F.col("text"), SPACE).alias("words"))
    return words.select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).cast("long").alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )
