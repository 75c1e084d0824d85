"""Byte-level BPE encoding with a rank queue, and decoding.

The ranks of a vocabulary say which pair of neighbouring tokens merges first. Per pre-token, a queue holds
one bucket of positions for each rank that waits, and a two-level bitmap of the ranks with a filled bucket:
the lowest set bit is the next rank to merge. Tokens form a linked list, so a merge changes two neighbours
only; entries that a merge has outdated are skipped when they come up. A pre-token of n bytes thus costs
O(n log n) instead of the O(n^2) of scanning for the best pair, which matters for very long ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rxflow.llm.corpus import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Ranks per word of the lower bitmap level.
WORD_BITS = 256
# Pre-tokens up to this many bytes are merged together, so many at once.
SHORT = 128
MERGED_AT_ONCE = 100_000
# A worker forgets the chunks it knows beyond this number, and takes texts of so many bytes at once.
MAX_KNOWN = 150_000
BYTES_AT_ONCE = 8_000_000


class RankSet:
    """A set of ranks as a two-level bitmap: the lowest one is found by two find-first-set steps."""

    def __init__(self) -> None:
        self.words: dict[int, int] = {}
        self.filled = 0

    def add(self, rank: int) -> None:
        word, bit = divmod(rank, WORD_BITS)
        self.words[word] = self.words.get(word, 0) | 1 << bit
        self.filled |= 1 << word

    def discard(self, rank: int) -> None:
        word, bit = divmod(rank, WORD_BITS)
        self.words[word] &= ~(1 << bit)
        if not self.words[word]:
            self.filled &= ~(1 << word)

    def lowest(self) -> int:
        """The lowest rank, or -1."""
        if not self.filled:
            return -1
        word = (self.filled & -self.filled).bit_length() - 1
        bits = self.words[word]
        return word * WORD_BITS + (bits & -bits).bit_length() - 1


class Encoder:
    """Encodes text to token ids by `ranks` (bytes of a token -> id) and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.pieces = regex.compile(pattern)
        self.tokens = dict(zip(ranks.values(), ranks.keys(), strict=True))
        self.known: dict[str, bytes] = {}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Every pair of tokens that merges, as left * base + right, with the rank of what it makes.
        self.base = max(self.tokens) + 2
        pairs = {
            ranks[token[:i]] * self.base + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one long pre-token, merge by merge."""
        n, rank_of, waiting = len(piece), self.ranks.get, RankSet()
        buckets: dict[int, list[int]] = {}
        after = list(range(1, n + 1))  # where the token that starts here ends
        before = list(range(-1, n))
        pair = [-1] * (n + 1)  # rank at which the token merges with the next one; -1: never

        def push(i: int) -> None:
            middle = after[i]
            rank = rank_of(piece[i : after[middle]]) if middle < n else None
            pair[i] = -1 if rank is None else rank
            if rank is None:
                return
            if rank not in buckets:
                buckets[rank] = []
                waiting.add(rank)
            heappush(buckets[rank], i)

        for i in range(n):
            push(i)
        while (rank := waiting.lowest()) >= 0:
            i = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                waiting.discard(rank)
            if pair[i] != rank:
                continue  # outdated by an earlier merge
            gone = after[i]
            after[i] = after[gone]
            before[after[gone]] = i
            pair[gone] = -1
            push(i)
            if before[i] >= 0:
                push(before[i])
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return np.array(ids, "<u4").tobytes()

    def rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank at which each pair of ids merges, or -1."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.made[at], -1)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many short pre-tokens at once: a bucket's merges are done together.

        The pre-tokens lie in one row of tokens, each followed by a border that merges with nothing. Of each
        pre-token only the leftmost merge of a rank is done at a time, so that each sees the order it would
        have alone.
        """
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths + 1)
        row = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        n = len(row)
        ids = self.of_byte[row]
        ids[ends - 1] = self.base - 1
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths + 1)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        alive = np.ones(n, bool)
        alive[ends - 1] = False
        pair = np.full(n, -1, np.int32)
        pair[:-1] = self.rank_of_pairs(ids[:-1], ids[1:])
        buckets: dict[int, list[np.ndarray]] = {}
        waiting = RankSet()

        def push(positions: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, own in zip(ranks[starts].tolist(), np.split(positions, starts[1:]), strict=True):
                if rank in buckets:
                    buckets[rank].append(own)
                else:
                    buckets[rank] = [own]
                    waiting.add(rank)

        if len(first := np.flatnonzero(pair >= 0)):
            push(first, pair[first])
        while (rank := waiting.lowest()) >= 0:
            waiting.discard(rank)
            found = buckets.pop(rank)
            i = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            i = i[pair[i] == rank]  # the others are outdated by earlier merges
            if not len(i):
                continue
            again = np.diff(owner[i], prepend=-1) == 0
            if again.any():
                buckets[rank] = [i[again]]
                waiting.add(rank)
                i = i[~again]
            gone = after[i]
            end = after[gone]
            ids[i] = rank
            after[i] = end
            before[end] = i
            alive[gone] = False
            pair[gone] = -1
            changed = np.concatenate([i, before[i]])
            changed = changed[changed >= 0]
            new = self.rank_of_pairs(ids[changed], ids[after[changed]])
            pair[changed] = new
            if len(live := np.flatnonzero(new >= 0)):
                push(changed[live], new[live])
        packed = ids[alive].astype("<u4").tobytes()
        stops = (4 * np.cumsum(np.bincount(owner[alive], minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def learn(self, chunks: list[str]) -> None:
        """Add the ids of `chunks` to those known."""
        split = {chunk: [p.encode() for p in self.pieces.findall(chunk)] for chunk in chunks}
        ids = {p: np.array([self.ranks[p]], "<u4").tobytes() if p in self.ranks else b"" for own in split.values() for p in own}
        short = [p for p, found in ids.items() if not found and len(p) <= SHORT]
        for at in range(0, len(short), MERGED_AT_ONCE):
            part = short[at : at + MERGED_AT_ONCE]
            ids.update(zip(part, self.merge_short(part), strict=True))
        for chunk, own in split.items():
            self.known[chunk] = b"".join([ids[p] or self.merge_long(p) for p in own])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        new: set[str] = set()
        for text in texts:
            new.update([chunk for chunk in set(CHUNKS.findall(text)) if chunk not in self.known])
        if new:
            self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, CHUNKS.findall(text))) for text in texts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


# Runs without white space, each with the one space before it. No pre-token crosses their borders, so a
# chunk's ids can be remembered.
CHUNKS = regex.compile(r" ?\S+|\s+(?!\S)|\s+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, so that what it knows serves all of its tasks."""
    return Encoder(read_ranks(path))


def encoded_parts(texts: pa.Array, own: Encoder) -> Iterator[list[bytes]]:
    """Packed ids of a batch of texts, some million characters at a time."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // BYTES_AT_ONCE, prepend=0)).tolist()
    for start, stop in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        yield own.encode([t or "" for t in texts.slice(start, stop - start).to_pylist()])


def encode_column(text: Column, path: str) -> Column:
    """Token ids of whole texts by the rank file at `path`, which every worker can read.

    The ids are packed as little-endian unsigned 32-bit integers. Null and empty texts give no ids.
    """

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([ids for part in encoded_parts(texts, encoder(path)) for ids in part], pa.binary())

    return encode(text)


def decode_column(ids: Column, path: str) -> Column:
    """The bytes that packed token ids stand for; null ids give null."""

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield pa.array([None if x is None else encoder(path).decode(x) for x in packed.to_pylist()], pa.binary())

    return decode(ids)


def digest_column(text: Column, path: str) -> Column:
    """Encode and decode whole texts, and return only the ids' number and digest and the decoded bytes' digest.

    This is for checks of a whole corpus: the ids themselves never leave the worker.
    """

    @arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(path)
        for texts in batches:
            found = [
                (len(ids) // 4, sha256(ids).hexdigest(), sha256(own.decode(ids)).hexdigest())
                for part in encoded_parts(texts, own)
                for ids in part
            ]
            columns = zip(*found, strict=True) if found else ([], [], [])
            kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    return digest(text)


def token_digests(documents: DataFrame, path: str) -> DataFrame:
    """`doc_id` with the length and digests of every document's encoding; repeated rows are all kept."""
    return documents.select("doc_id", digest_column(F.col("text"), path).alias("d")).select("doc_id", "d.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary in TOKENIZER_DIR and decode it again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return token_digests(read_table(spark, folder, "documents"), path)
