"""Quality rules: features of each text, and lines that recur across a host's documents.

Lines are normalised and hashed, and the distinct documents that hold each are counted per host. Lines above
the limit (menus, notices, signatures) do not count as content, and a document that has too little left
without them is rejected. Only Spark's own functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm.corpus import materialise, read_table, small_side, split_words

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# A text fails with fewer words, or with more than this percentage of words in repeated passages.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PASSAGE = 5

# A line recurs if at least so many distinct texts of its host hold it, however large the host is.
MIN_LINE_TEXTS = 20
# Share of its words that a document must keep without recurring lines.
MIN_WORDS_LEFT = 0.2
MAX_BROADCAST_LINES = 500_000


def repeated_words(documents: DataFrame) -> DataFrame:
    """Replace `words` by `n_repeat_words`: how many lie in a passage of PASSAGE words that occurs twice or more."""
    starts = F.when(F.size("words") >= PASSAGE, F.sequence(F.lit(1), F.size("words") - PASSAGE + 1))
    hashes = F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice("words", i, PASSAGE)))
    hashed = documents.withColumn("hashes", hashes).drop("words")
    # Sorted with their places, equal passages are neighbours; texts without a repeat skip the sorting.
    placed = F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    sorted_ = hashed.withColumn("placed", F.when(repeats, F.array_sort(placed))).drop("hashes")
    like = lambda x, k: F.coalesce(F.get("placed", k)["h"] == x["h"], F.lit(False))
    again = F.filter("placed", lambda x, k: like(x, k - 1) | like(x, k + 1))
    at = F.array_sort(F.transform(again, lambda x: x["i"]))
    covered = F.aggregate(
        at,
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["total"] + i + PASSAGE - F.greatest(i, acc["end"])).alias("total"), (i + PASSAGE).alias("end")
        ),
    )["total"]
    return sorted_.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed")


def text_features(documents: DataFrame) -> DataFrame:
    """Features of every row of `documents` (doc_id, source, text); null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"), text.alias("text"), split_words(text, SPACE).alias("words"), lines.alias("lines")
    )
    features = parts.select(
        "doc_id",
        "source",
        "text_key",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    return repeated_words(features)


def normalised_line(line: Column) -> Column:
    """Lower case, with each run of digits as one 0 and each run of white space as one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), SPACE, " "))


def host_lines(documents: DataFrame) -> DataFrame:
    """`source`, `doc_id`, `text_key`, and each line that has a word: its hash `line` and number of `words`."""
    line = F.explode(F.split("text", "\n"))
    lines = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.xxhash64("text").alias("text_key"), line.alias("l"))
    lines = lines.select("doc_id", "source", "text_key", normalised_line(F.col("l")).alias("l")).where("l <> ''")
    return lines.select("doc_id", "source", "text_key", F.xxhash64("l").alias("line"), F.size(F.split("l", " ")).alias("words"))


def recurring_lines(documents: DataFrame) -> DataFrame:
    """Lines (`source`, `line`) above the limit. Exact copies of a text count once, as they are one document."""
    held = host_lines(documents).groupBy("source", "line").agg(F.countDistinct("text_key").alias("texts"))
    return held.where(F.col("texts") >= MIN_LINE_TEXTS).select("source", "line")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Features of every row of `documents` (doc_id, source, text), `base_failed`, `n_recurring_words` and `kept`.

    A document is kept if it passes the rules on its own text and keeps enough words without its host's
    recurring lines. Rows without a source form one host. Repeated rows are all judged, and further columns
    left out.
    """
    documents = documents.select("doc_id", "source", "text")
    recurring = small_side(materialise(recurring_lines(documents)), MAX_BROADCAST_LINES)
    removed = (
        host_lines(documents)
        .join(recurring, ["source", "line"])
        .groupBy(F.col("doc_id").alias("line_id"), F.col("text_key").alias("line_key"))
        .agg(F.sum("words").alias("removed"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("line_id")) & (F.col("text_key") == F.col("line_key"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = text_features(documents).join(removed, same, "left").withColumn("base_failed", failed)
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.coalesce("removed", F.lit(0)).alias("n_recurring_words"),
        (~F.col("base_failed") & (left >= MIN_WORDS_LEFT * F.col("n_words"))).alias("kept"),
    )


def remove_recurring_lines(documents: DataFrame) -> DataFrame:
    """`documents` (source, text and any others), where `text` has lost the lines that recur on its host.

    The other lines stay as they are and in order, so a text of recurring lines alone becomes empty. Null texts
    stay null, rows without a source form one host, and repeated rows are all kept and treated alike.
    """
    keyed = documents.select(F.lit(None).alias("doc_id"), "source", "text")
    recurring = small_side(materialise(recurring_lines(keyed)), MAX_BROADCAST_LINES)
    found = host_lines(keyed).join(recurring, ["source", "line"])
    lines = found.groupBy(F.col("source").alias("_host"), F.col("text_key").alias("_key")).agg(F.collect_set("line").alias("_lines"))
    lines = small_side(materialise(lines), MAX_BROADCAST_LINES, F.size("_lines"))
    same = (F.coalesce(documents["source"], F.lit("")) == F.col("_host")) & (F.xxhash64(documents["text"]) == F.col("_key"))
    stays = lambda line: ~F.array_contains("_lines", F.xxhash64(normalised_line(line)))
    left = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(left).alias("text")
    return documents.join(lines, same, "left").select(*[text if c == "text" else F.col(c) for c in documents.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the quality rules, with their source as host."""
    return judge_documents(read_table(spark, folder, "documents"))
