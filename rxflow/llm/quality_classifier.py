"""Quality grades from text: ordinal regression on graded ratings.

A cumulative-link model has one weight per hashed word, shared by all grades, and ordered thresholds between
neighbouring grades: P(grade > k) = sigmoid(score - threshold[k]). It gives an expected grade and the
probability of reaching a grade, by which documents are selected. The model is fitted in numpy on a bounded
sample of rated documents and then applied to every whole text in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rxflow.llm.corpus import read_table

# What a white-space word is made of: letters, digits and single symbols are features of their own.
FEATURES = regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]")
SYMBOLS = "#*$%&|<>!"
BUCKETS = 1 << 18
# A feature gets a weight if so many texts have it and its mean grade stands out by so many standard errors.
MIN_TEXTS = 5
MIN_ERRORS = 4.0
MAX_KNOWN_WORDS = 150_000

# At most about this many rated documents are fitted, so that the driver's memory is bounded.
MAX_RATED = 10_000


def word_buckets(word: str) -> list[int]:
    """Hash buckets of the features in one word."""
    return [crc32(f.encode()) % BUCKETS for f in FEATURES.findall(word)]


def shape_buckets(text: str, words: list[str], distinct: int) -> list[int]:
    """Buckets of two binned shares: of symbols per word, and of repeats among words."""
    n = max(1, len(words))
    symbols = sum(map(text.count, SYMBOLS)) / n
    shape = (f" symbols {min(9, int(10 * symbols))}", f" repeats {int(10 * (1 - distinct / n)) if n >= 20 else 'few'}")
    return [crc32(x.encode()) % BUCKETS for x in shape]


def text_buckets(text: str) -> list[int]:
    """All distinct buckets of a text."""
    words = text.lower().split()
    distinct = set(words)
    return sorted({b for w in distinct for b in word_buckets(w)}.union(shape_buckets(text, words, len(distinct))))


@dataclass
class OrdinalModel:
    """`weights` per bucket and increasing `thresholds`; grades run from 0 to len(thresholds)."""

    weights: np.ndarray
    thresholds: np.ndarray

    @cached_property
    def known(self) -> dict[str, tuple[int, ...]]:
        """Buckets with a weight, by white-space word; most words have none."""
        return {}

    def score(self, text: str) -> float:
        """Sum of the weights of the distinct features in the whole text; 0 without any."""
        every, known = text.lower().split(), self.known
        words = set(every)
        if len(known) > MAX_KNOWN_WORDS:
            known.clear()
        found = set(shape_buckets(text, every, len(words)))
        for word in words:
            own = known.get(word)
            if own is None:
                own = known[word] = tuple(b for b in word_buckets(word) if self.weights[b])
            if own:
                found.update(own)
        return float(self.weights[sorted(found)].sum())

    def tails(self, text: str) -> np.ndarray:
        """P(grade > k) for each k; 0 for a text without words."""
        if not text or text.isspace():
            return np.zeros(len(self.thresholds))
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.score(text), -50, 50)))


def fit(
    texts: list[np.ndarray], grades: np.ndarray, top: int, epochs: int = 200, rate: float = 0.05, decay: float = 1e-4
) -> OrdinalModel:
    """Fit by Adam on the whole sample. Only telling features get a weight.

    Without a sample nothing speaks against any text, so all of them reach the top grade.
    """
    if not texts:
        return OrdinalModel(np.zeros(BUCKETS), np.full(top, -50.0))
    row, column = np.repeat(np.arange(len(texts)), [len(x) for x in texts]), np.concatenate(texts)
    # How far the mean grade of a feature's texts lies from the overall mean, in standard errors.
    texts_with = np.bincount(column, minlength=BUCKETS)
    shift = np.bincount(column, weights=(grades - grades.mean())[row], minlength=BUCKETS)
    telling = (texts_with >= MIN_TEXTS) & (np.abs(shift) > MIN_ERRORS * np.sqrt(texts_with) * max(grades.std(), 1e-9))
    row, column = row[telling[column]], column[telling[column]]
    used, column = np.unique(column, return_inverse=True)
    above = grades[:, None] > np.arange(top)
    counts = np.bincount(grades, minlength=top + 1)
    weight = (1 / np.maximum(1, counts) ** 0.5)[grades][:, None]
    weight /= weight.sum()
    # Thresholds are the first one plus positive steps, so they stay in order.
    w, t = np.zeros(len(used)), np.zeros(top)
    state = [np.zeros_like(x) for x in (w, w, t, t)]
    for step in range(1, epochs + 1):
        gaps = np.concatenate([t[:1], np.exp(t[1:])])
        score = np.bincount(row, weights=w[column], minlength=len(texts))
        error = weight * (1 / (1 + np.exp(np.clip(np.cumsum(gaps) - score[:, None], -50, 50))) - above)
        slope_w = np.bincount(column, weights=error.sum(1)[row], minlength=len(used)) + decay * w
        slope_t = -np.cumsum(error.sum(0)[::-1])[::-1] * np.concatenate([[1.0], gaps[1:]])
        for k, (x, slope) in enumerate(((w, slope_w), (t, slope_t))):
            m, v = state[2 * k], state[2 * k + 1]
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = w
    return OrdinalModel(weights, np.cumsum(np.concatenate([t[:1], np.exp(t[1:])])))


def rated_sample(documents: DataFrame, ratings: DataFrame, max_rated: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets and grades of about `max_rated` rated documents, chosen by the hash of their ids."""
    ratings = ratings.select("doc_id", "grade").dropna()
    share = min(1.0, max_rated / max(1, ratings.count()))
    chosen = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([text_buckets(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    # The chosen ids are bounded by `max_rated`, so the documents need not be shuffled.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = sample.select("grade", buckets("text").alias("buckets")).toPandas()
    return [np.asarray(x, np.int64) for x in found["buckets"]], found["grade"].to_numpy(np.int64)


def grade_documents(documents: DataFrame, ratings: DataFrame, top: int, max_rated: int = MAX_RATED) -> DataFrame:
    """`doc_id`, `expected_grade` and `reaches` (P(grade >= k) for k = 1..top) of every document.

    `documents` has doc_id and text, `ratings` doc_id and an integer grade from 0 to `top`; rows with a null
    in either column of `ratings` are ignored. Texts without words expect grade 0. Repeated rows are all
    graded, and further columns are left out. The model is fitted on about `max_rated` ratings; without any, all
    texts with words get the top grade.
    """
    model = fit(*rated_sample(documents, ratings, max_rated), top)

    @arrow_udf("array<double>")
    def reaches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.tails(t.as_py() or "").tolist() for t in texts], pa.list_(pa.float64()))

    expected: Column = F.aggregate("reaches", F.lit(0.0), lambda total, p: total + p)
    return documents.select("doc_id", reaches("text").alias("reaches")).select(
        "doc_id", expected.alias("expected_grade"), "reaches"
    )


def document_ratings(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 for toxic text, 1 for other text of low quality, 2 for good text."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality").isNotNull(), F.col("quality").cast("int") + 1)
    return labels.select("doc_id", grade.alias("grade"))


def select_documents(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """Grades of `documents`, and `kept`: whether the top grade is the likelier outcome."""
    graded = grade_documents(documents, document_ratings(read_table(spark, folder, "labels")), top=2)
    return graded.withColumn("kept", F.element_at("reaches", -1) >= 0.5)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents and say which are good enough for training."""
    return select_documents(spark, folder, read_table(spark, folder, "documents"))
