"""Mining collocations: phrases whose words occur together more often than their parts let expect.

Each task indexes its texts in shards, by word numbers: a Burrows-Wheeler transform of the shard and one of the
shard read backwards. A phrase is an interval in each, and both are extended together by one more word on either
side, for all phrases at once and up to the wanted number of words. Spark sums the shards' counts.

Most phrases are rare, so a first pass over the texts only counts hashes of the shorter phrases. Those that are
frequent enough set bits in a map of fixed size, and the second pass leaves out phrases with a part that isn't
there. The map only saves work: an extra bit costs a row, and counts are summed by the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxflow.llm.corpus import materialise, read_table
from rxflow.llm.keymaps import in_map, map_keys
from rxflow.llm.shingles import mix

ENDS = b".,;:!?\n\x0b\x0c\r"
# An end of a piece becomes a word of its own, which no piece can hold.
END = b"."
TO_NEWLINE = bytes.maketrans(ENDS, b"\n" * len(ENDS))

# Words that a task holds before it indexes the language with most of them.
SHARD_WORDS = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Numbers(dict):
    """Number of each word, from 0 for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class Shard:
    """Texts of one language as word numbers."""

    numbers: Numbers = field(default_factory=lambda: Numbers({END: 0}))
    texts: list[np.ndarray] = field(default_factory=list)
    size: int = 0

    def add(self, text: str) -> int:
        pieces = text.encode().lower().translate(TO_NEWLINE).replace(b"\n", b" . ")
        words = [*pieces.split(), END]
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)
        return len(words)


class Transform:
    """Burrows-Wheeler transform of `words`, sorted by `depth` words, which is as far as phrases reach."""

    def __init__(self, words: np.ndarray, depth: int) -> None:
        base = int(words.max()) + 1
        key = words
        for step in range(1, depth):
            if int(key.max()) >= 2**62 // base:
                key = np.unique(key, return_inverse=True)[1]
            key = key * base + np.concatenate([words[step:], words[:step]])
        self.before = words[np.argsort(key, kind="stable") - 1]
        self.places = np.sort(self.before * len(words) + np.arange(len(words)))

    def row(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of phrases that put `word` before the phrases from `row` on."""
        return np.searchsorted(self.places, word * len(self.before) + row)


@dataclass
class Phrases:
    """Phrases as rows of word numbers, their counts, and their intervals' starts in both transforms."""

    words: np.ndarray
    counts: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]

    def keep(self, rows: np.ndarray) -> Phrases:
        return Phrases(self.words[rows], self.counts[rows], (self.starts[0][rows], self.starts[1][rows]))


def single_words(words: np.ndarray) -> Phrases:
    counts = np.bincount(words)
    starts = np.cumsum(counts) - counts
    return Phrases(np.arange(len(counts))[:, None], counts, (starts, starts)).keep(np.arange(len(counts)) > 0)


def extend(phrases: Phrases, transform: Transform, right: bool) -> Phrases:
    """All phrases of one word more on the left, or on the `right` with the transform of the backward text."""
    own, other = phrases.starts[right], phrases.starts[not right]
    size, base = phrases.counts, int(transform.before.max()) + 1
    owner = np.repeat(np.arange(len(size)), size)
    rows = np.arange(len(owner)) + np.repeat(own - (np.cumsum(size) - size), size)
    found = np.sort(owner * base + transform.before[rows])
    firsts = np.flatnonzero(np.diff(found, prepend=-1))
    counts = np.diff(firsts, append=len(found))
    owner, word = np.divmod(found[firsts], base)
    # Within a phrase's interval in the other text, its extensions follow each other in the order of their words.
    starts = other[owner] + firsts - (np.cumsum(size) - size)[owner]
    pair = (transform.row(word, own[owner]), starts)
    parts = [phrases.words[owner], word[:, None]]
    longer = Phrases(np.hstack(parts if right else parts[::-1]), counts, pair[::-1] if right else pair)
    return longer.keep(word > 0)


def phrase_levels(words: np.ndarray, longest: int, wanted: Callable[[np.ndarray], np.ndarray]) -> Iterator[Phrases]:
    """The phrases of 1 to `longest` words in `words`, as far as all their parts are `wanted`."""
    phrases = single_words(words)
    phrases = phrases.keep(wanted(phrases.words))
    yield phrases
    transforms = (Transform(words, longest), Transform(words[::-1], longest))
    for length in range(2, longest + 1):
        if not len(phrases.counts):
            return
        right = length % 2 == 0
        phrases = extend(phrases, transforms[right], right)
        parts = wanted(phrases.words[:, 1:]) & wanted(phrases.words[:, :-1])
        phrases = phrases.keep(parts & wanted(phrases.words) if length < longest else parts)
        yield phrases


def hash_phrases(phrases: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hash of each row of word numbers from the words' `hashes`."""
    out = np.zeros(len(phrases), np.uint64)
    for column in phrases.T:
        out = out * _STEP + hashes[column]
    return mix(out)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """Cut batches of (lang, text) into shards of one language each."""
    held: dict[str, Shard] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            size += held.setdefault(lang, Shard()).add(text.as_py())
            if size >= SHARD_WORDS:
                lang = max(held, key=lambda k: held[k].size)
                size -= held[lang].size
                yield lang, held.pop(lang)
    yield from held.items()


def word_hashes(lang: str, shard: Shard) -> np.ndarray:
    seed = xxh64_intdigest(lang) % 2**32
    return np.fromiter((xxh64_intdigest(w, seed) for w in shard.numbers), np.uint64, len(shard.numbers))


def map_frequent(texts: DataFrame, longest: int, min_count: int) -> np.ndarray:
    """Map of the phrases of up to `longest` words that occur at least `min_count` times, by their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in shards(batches):
            hashes = word_hashes(lang, shard)
            for phrases in phrase_levels(np.concatenate(shard.texts), longest, lambda rows: np.ones(len(rows), bool)):
                keys = hash_phrases(phrases.words, hashes).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(phrases.counts)], ["key", "n"])

    counted = texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return map_keys(counted.where(F.col("n") >= min_count).select("key"))


def count_phrases(documents: DataFrame, longest: int = 3, min_count: int = 10) -> DataFrame:
    """`lang`, `phrase`, `n` of all phrases of up to `longest` words that occur at least `min_count` times.

    The empty phrase counts all words of a language. See find_collocations() for words and pieces.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    spark = documents.sparkSession
    frequent = spark.sparkContext.broadcast(map_frequent(texts, longest - 1, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in shards(batches):
            hashes = word_hashes(lang, shard)
            bits = frequent.value

            def wanted(rows: np.ndarray, hashes: np.ndarray = hashes) -> np.ndarray:
                return in_map(bits, hash_phrases(rows, hashes))

            words = np.concatenate(shard.texts)
            names = pa.array(list(shard.numbers), pa.binary()).cast(pa.string())
            yield _counts(lang, pa.array([""]), np.array([np.count_nonzero(words)]))
            for phrases in phrase_levels(words, longest, wanted):
                for start in range(0, len(phrases.counts), 100_000):
                    part = slice(start, start + 100_000)
                    parts = [names.take(pa.array(column[part])) for column in phrases.words.T]
                    yield _counts(lang, pc.binary_join_element_wise(*parts, " ") if len(parts) > 1 else parts[0], phrases.counts[part])

    counted = texts.mapInArrow(count, "lang string, phrase string, n bigint")
    summed = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return summed.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _counts(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def find_collocations(documents: DataFrame, longest: int = 3, min_count: int = 10, inside: int = 50) -> DataFrame:
    """`lang`, `phrase`, `a`, `l`, `r`, `n`, `score` of the collocations in `documents` (lang, text).

    Texts are split at .,;:!? and line ends into pieces, and those at blanks and tabs into words, with A-Z in lower
    case; null texts have none, and a null lang is `und`. Phrases of 2 to `longest` words of one piece count that
    occur at least `min_count` times. `a` is a phrase's count, `l` and `r` those of its two parts where it is cut,
    and `n` the number of words of the language. The score floor(1,000,000 a a / (l r)) is that of the cut with the
    lowest one, at the first of several. Phrases are left out if a longer one that holds them has at least `inside`
    percent of their count. Repeated rows count each time, further columns are ignored.
    """
    frequent = materialise(count_phrases(documents, longest, min_count))
    every = frequent.where("phrase != ''")
    candidates = every.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")

    parts = every.select("lang", "phrase", F.col("n").cast("decimal(15,0)").alias("n"))
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(words, k + 1, size(words) - k), ' ')").alias("right"),
    )
    scored = cuts.join(parts.withColumnsRenamed({"phrase": "left", "n": "l"}), ["lang", "left"]).join(
        parts.withColumnsRenamed({"phrase": "right", "n": "r"}), ["lang", "right"]
    )
    a = "cast(a as decimal(15,0))"
    scored = scored.withColumn("score", F.expr(f"({a} * {a} * cast(1000000 as decimal(7,0))) div (l * r)"))
    lowest = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    held = F.expr(
        "flatten(transform(sequence(2, size(words) - 1),"
        " m -> transform(sequence(1, size(words) - m + 1), s -> array_join(slice(words, s, m), ' '))))"
    )
    longer = candidates.where("size(words) > 2").select("lang", "a", F.explode(held).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    totals = frequent.where("phrase = ''").select("lang", "n")
    return kept.join(totals, "lang").select(
        "lang", "phrase", "a", F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"), "n", F.col("cut.score").alias("score")
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    found = find_collocations(read_table(spark, folder, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where("rank <= 2000")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
