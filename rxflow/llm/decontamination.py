"""Finding benchmark passages in documents by an exact, prefix-filtered join.

Each benchmark item is cut into windows of a few words. A document that holds a window holds all of its
words, so it is enough to join on the window's rarest word in the corpus; the word's place in the window
gives the only start that the window can have, which must lie inside the document, and the words there are
compared with the window's. Only Spark's own functions run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm.corpus import ascii_lower, keep_rows, materialise, read_table, small_side, split_words

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Windows that are broadcast at once; more of them are searched for in slices.
MAX_WINDOWS = 100_000
MAX_BROADCAST_WORDS = 500_000


def passage_words(text: Column) -> Column:
    """Lower-case words: runs of 0-9, a-z and all characters beyond ASCII."""
    return split_words(ascii_lower(text), SEPARATORS)


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows (`window`, `items`) of `items`; an item of fewer words is one window."""
    words = items.select("item_id", passage_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - length + 1))
    windows = words.select(
        F.col("item_id").cast("string").alias("item_id"), "words", F.explode(starts).alias("start")
    ).select("item_id", F.slice("words", F.col("start"), F.lit(length)).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def index_windows(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """`windows` with the `word` that is rarest in `documents` (id, key, words), and its place `at` (from 0)."""
    tokens = windows.select("window", "items", F.posexplode("window").alias("at", "word"))
    wanted = small_side(tokens.select("word").distinct(), MAX_BROADCAST_WORDS)
    counts = documents.select(F.explode("words").alias("word")).join(wanted, "word").groupBy("word").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")
    rarest = tokens.join(counts, "word", "left").groupBy("window").agg(F.min(rarity).alias("r"), F.first("items").alias("items"))
    return rarest.where("r.count > 0").select("window", "items", "r.word", "r.at")


def find_passages(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Every place where a window of `items` (item_id, text) occurs in `documents` (doc_id, text).

    Gives doc_id, `text_key` (a hash of the text, which tells repeated ids apart), `start` and `stop` in words
    from 0, and `items`, the ids that have the window.
    """
    documents = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), passage_words(F.col("text")).alias("words")
    )
    index = materialise(index_windows(item_windows(items, length), documents))
    slices = index.count() // MAX_WINDOWS + 1
    tokens = documents.select("doc_id", "text_key", "words", F.posexplode("words").alias("place", "word"))
    start, size = F.col("place") - F.col("at"), F.size("window")

    def search(own: DataFrame) -> DataFrame:
        fits = (start >= 0) & (start + size <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window")
        # A slice holds about MAX_WINDOWS short rows, whatever the number of documents.
        found = tokens.join(F.broadcast(own), "word").where(fits & same)
        return found.select("doc_id", "text_key", start.alias("start"), (start + size).alias("stop"), "items")

    parts = [index.where(F.pmod(F.xxhash64("window"), F.lit(slices)) == k) for k in range(slices)]
    return reduce(DataFrame.unionByName, map(search, parts))


def covered_words(spans: Column) -> Column:
    """Number of places that an array of (start, stop) covers."""
    zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    merged = F.aggregate(
        F.array_sort(spans),
        zero,
        lambda acc, s: F.struct(
            (acc["total"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], acc["end"]))).alias("total"),
            F.greatest(acc["end"], s["stop"]).alias("end"),
        ),
    )
    return merged["total"].cast("long")


def report_contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Per row of `documents`: `n_words`, `n_hit` words inside a benchmark passage, and the `items` they are from.

    Null texts and texts without words have no hit; so have all if `items` is empty. Repeated rows are all
    reported, and further columns left out.
    """
    hits = (
        find_passages(documents, items, length)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            F.col("doc_id").alias("hit_id"),
            F.col("text_key").alias("hit_key"),
            covered_words(F.col("spans")).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.size(passage_words(F.col("text"))).cast("long").alias("n_words")
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return rows.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in all documents, with a digest of the items found."""
    found = report_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmarks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The `documents` without any benchmark passage, with all columns."""
    return keep_rows(documents, report_contamination(documents, items).where("n_hit = 0"))
