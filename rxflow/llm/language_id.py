"""Language identification by a convolutional network over bytes.

A text is cut into windows of WINDOW bytes. Filters of several widths slide over each window, every filter
keeps its highest response, and a softmax layer turns these into language probabilities; a text's windows are
averaged. Filters work on one-hot bytes, so sliding one is a sum of table look-ups. The network is trained in
numpy on a bounded sample of labelled text and applied to whole texts in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rxflow.llm.corpus import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOWS_AT_ONCE = 512
UNKNOWN = "und"

# Training texts over all languages, and windows taken from each.
MAX_TEXTS = 4_000
WINDOWS_PER_TEXT = 3


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each padded with zero bytes, and the text each belongs to."""
    counts = [max(1, -(-len(t) // WINDOW)) for t in texts]
    row = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True))
    return np.frombuffer(row, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


@dataclass
class ByteNetwork:
    """`filters`: per width an array (width, 256 bytes, filter); `weights` and `bias` of the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        filters = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        weights = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, filters, weights, np.zeros(len(languages), np.float32))

    def respond(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Responses of the filters of one width at every position: (window, position, filter)."""
        last = WINDOW - len(table) + 1
        out = np.take(table[0], windows[:, :last], axis=0)
        for j in range(1, len(table)):
            out += np.take(table[j], windows[:, j : j + last], axis=0)
        return out

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language (columns) for each whole text (rows)."""
        windows, owner = to_windows(texts)
        parts = []
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            own = windows[at : at + WINDOWS_AT_ONCE]
            pooled = np.concatenate([self.respond(own, table).max(1) for table in self.filters], 1)
            parts.append(self.probabilities(np.maximum(pooled, 0)))
        each = np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))
        size = np.count_nonzero(windows, axis=1) + 1e-6
        total = [np.bincount(owner, weights=p * size, minlength=len(texts)) for p in each.T]
        return np.stack(total, 1) / np.bincount(owner, weights=size, minlength=len(texts))[:, None]

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.01) -> None:
        """Fit all layers by Adam on the cross-entropy."""
        draw = np.random.default_rng(1)
        layers = [*self.filters, self.weights, self.bias]
        means, squares = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for own in np.split(order, range(batch, len(order), batch)):
                x, n = windows[own], len(own)
                at, pooled = [], []
                for table in self.filters:
                    out = self.respond(x, table)
                    at.append(out.argmax(1))
                    pooled.append(np.take_along_axis(out, at[-1][:, None], 1)[:, 0])
                hidden = np.maximum(np.concatenate(pooled, 1), 0)
                error = self.probabilities(hidden)
                error[np.arange(n), labels[own]] -= 1
                error /= n
                back = (error @ self.weights.T) * (hidden > 0)
                slopes = []
                for k, table in enumerate(self.filters):
                    slope = np.zeros_like(table)
                    for j in range(len(table)):  # only the byte under each filter's best position has a slope
                        seen = np.take_along_axis(x, at[k] + j, 1)
                        np.add.at(slope[j], (seen, np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
                    slopes.append(slope)
                step += 1
                for layer, slope, m, v in zip(layers, [*slopes, hidden.T @ error, error.sum(0)], means, squares, strict=True):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    layer -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def training_windows(labelled: DataFrame, max_texts: int) -> tuple[np.ndarray, list[str]]:
    """Windows from about `max_texts` labelled texts, with as many texts of each language where there are."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    parts = 1_000_000
    share = F.coalesce(
        *[F.when(F.col("lang") == k, int(min(1.0, max_texts / len(counts) / n) * parts)) for k, n in counts.items()],
        F.lit(0),
    )
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share)
    # Evenly spaced cuts, as characters: a window of bytes is filled by at most as many.
    room = F.greatest(F.lit(0), F.length("text") - WINDOW)
    cuts = [F.substring("text", F.floor(room * k / max(1, WINDOWS_PER_TEXT - 1)).cast("int") + 1, F.lit(WINDOW)) for k in range(WINDOWS_PER_TEXT)]
    found = chosen.select("lang", F.explode(F.array_distinct(F.array(*cuts))).alias("cut")).toPandas()
    cut = [t.encode()[:WINDOW] for t in found["cut"]]
    return to_windows(cut)[0], found["lang"].tolist()


def train_network(labelled: DataFrame, max_texts: int = MAX_TEXTS) -> ByteNetwork:
    """Train on `labelled` (doc_id, text, lang); rows with a null are ignored."""
    windows, labels = training_windows(labelled.select("doc_id", "text", "lang").dropna(), max_texts)
    languages = sorted(set(labels))
    network = ByteNetwork.untrained(languages or [UNKNOWN])
    if labels:
        network.train(windows, np.array([languages.index(x) for x in labels]))
    return network


def identify(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """`doc_id`, `lang_pred` and its probability `score` for every whole text of `documents`.

    Texts that are null or have no letter are UNKNOWN with score 0. Repeated rows are all kept; further
    columns are left out.
    """

    @pandas_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = network.predict([t.encode() for t in texts.fillna("")])
            best = found.argmax(1)
            yield pd.DataFrame(
                {"lang_pred": [network.languages[k] for k in best], "score": np.clip(found[np.arange(len(best)), best], 0, 1)}
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", lettered.alias("lettered"), predict("text").alias("p")).select(
        "doc_id",
        F.when(F.col("lettered"), F.col("p.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("p.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; a fifth of them, by id, is held out of the training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = train_network(documents.where(~held_out))
    return identify(documents, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
