"""Reading corpus tables and the helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm.keymaps import mark_ids
from rxflow.plans.checkpoints import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table `name`, stored as Parquet in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. All-ASCII text takes the faster built-in, which then does the same."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column, separators: str) -> Column:
    """Words of `text` between runs of `separators` (a Java pattern); null has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def small_side(df: DataFrame, max_rows: int, items: Column | None = None) -> DataFrame:
    """Mark `df` for broadcasting if it holds at most `max_rows` narrow rows; else joins shuffle it.

    Where rows hold arrays, `items` is the number of elements in a row, and these are counted too. `df` is
    counted, so pass one that is materialised or cheap to compute.
    """
    if items is None:
        return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
    return F.broadcast(df) if (df.agg(F.sum(items + 1)).first()[0] or 0) <= max_rows else df


def keep_rows(documents: DataFrame, kept: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """The `documents` whose doc_id is in `kept`, so none without a doc_id.

    Up to `max_rows` ids are broadcast. Of more, maps of fixed size are: one of the ids to keep and one of those to
    drop. Only the few rows whose id seems to be in both are shuffled, to be decided by the ids themselves.
    """
    ids = materialise(kept.select("doc_id").distinct())
    if ids.limit(max_rows + 1).count() <= max_rows:
        return documents.join(F.broadcast(ids), "doc_id", "left_semi")
    others = documents.select("doc_id").join(ids, "doc_id", "left_anti")
    marked = mark_ids(mark_ids(documents.where("doc_id is not null"), ids, "_kept"), others, "_dropped").where("_kept")
    sure, unsure = marked.where("not _dropped"), marked.where("_dropped").join(ids, "doc_id", "left_semi")
    return sure.unionByName(unsure).select(documents.columns)


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage of `df` with a reliable checkpoint in the session's shared folder."""
    return cut_lineage(df.sparkSession, df)
