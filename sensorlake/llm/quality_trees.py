"""Text quality from gradient-boosted trees over document statistics.

The trees are grown on histograms: each statistic is cut into at most ``BINS`` bins once, and a
split is chosen from sums per bin.  All trees are complete and lie flat in three arrays, so a
batch of documents walks all of them at once, one numpy step per level.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import add_columns, read_columns

#: Most labelled documents used for training.
MAX_TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, SHRINK = 150, 4, 64, 0.1, 2.0
ACCEPT = 0.7
STATISTICS = (
    "log_words", "word_bytes", "distinct_words", "distinct_triples", "repeated_next", "compressed", "letters", "upper",
    "digits", "not_ascii", "symbols", "pipes", "stops", "exclaims", "commas", "words_per_line", "distinct_lines",
    "short_words", "longest_word",
)


def statistics(text: str) -> list[float]:
    """The numbers that the trees look at, in the order of ``STATISTICS``; all are defined for empty texts."""
    data = text.encode()
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = int(count[65:91].sum()), int(count[97:123].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    lengths = list(map(len, words))
    return [
        math.log1p(len(words)), sum(lengths) / n, len(set(words)) / n, len(set(zip(words, words[1:], words[2:]))) / n,
        sum(map(eq, words, words[1:])) / n, len(zlib.compress(data, 1)) / size, (upper + lower) / size,
        upper / max(1, upper + lower), int(count[48:58].sum()) / size, int(count[128:].sum()) / size,
        int(count[[35, 36, 37, 38, 42, 60, 62]].sum()) / n, int(count[124]) / n, int(count[46]) / n, int(count[33]) / n,
        int(count[44]) / n, len(words) / max(1, len(lines)), len(set(lines)) / max(1, len(lines)),
        sum(k <= 3 for k in lengths) / n, float(max(lengths, default=0)),
    ]


@dataclass
class Trees:
    """``feature`` and ``border`` of each inner node and ``value`` of each leaf, one row per tree.

    Node i has the children 2i+1 and 2i+2; a document goes right if its statistic exceeds the border.
    """

    base: float
    feature: np.ndarray
    border: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of ``x``."""
        trees = np.arange(len(self.feature))
        rows = np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        inner = self.feature.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.border[trees, node])
        return 1 / (1 + np.exp(-self.base - self.value[trees, node - inner].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for labels ``y`` (0 or 1).  Without rows every score is 0.5; with one class only,
    it is near that class."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = math.log(share / (1 - share))
    inner, n_features = 2**DEPTH - 1, x.shape[1]
    out = Trees(base, np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
    if len(np.unique(y)) < 2:
        return out
    borders = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    cell = np.stack([np.searchsorted(b, x[:, f], "left") for f, b in enumerate(borders)], 1)  # > border k: cell > k
    cell += np.arange(n_features) * BINS
    score = np.full(len(y), base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * BINS) + cell).ravel()
            sums = [
                np.bincount(at, np.repeat(v, n_features), width * n_features * BINS).reshape(width, n_features, BINS).cumsum(2)
                for v in (gradient, weight)
            ]
            (g, h), (g_all, h_all) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + SHRINK) + (g_all - g) ** 2 / (h_all - h + SHRINK) - g_all**2 / (h_all + SHRINK)
            gain = np.where((h > 1) & (h_all - h > 1), gain, 0)[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            feature, k = best // (BINS - 1), best % (BINS - 1)
            useful = gain[np.arange(width), best] > 1e-6
            out.feature[tree, first : first + width] = feature
            out.border[tree, first : first + width] = np.where(useful, borders[feature, k], np.inf)
            own = node - first
            right = useful[own] & (cell[np.arange(len(y)), feature[own]] - feature[own] * BINS > k[own])
            node = 2 * node + 1 + right
        leaf = node - inner
        value = RATE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + SHRINK)
        out.value[tree] = value
        score += value[leaf]
    return out


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Trees for ``labels(doc_id, quality)`` over the texts of ``docs(doc_id, text)``.

    Uses at most ``max_rows`` labelled documents, picked by a hash of their ids, outside the held-out
    quarter.  Null or contradictory labels and labels without a document are left out.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null").where(~held_out())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "quality")
    )
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).select("statistics", "quality")
    table = rows.toArrow()  # max_rows short rows
    x = np.array(table["statistics"].to_pylist(), float).reshape(-1, len(STATISTICS))
    return fit_trees(x, table["quality"].to_numpy().astype(float))


def with_statistics(docs: DataFrame) -> DataFrame:
    return add_columns(
        docs, lambda batch: {"statistics": [statistics(t.as_py() or "") for t in batch["text"]]}, "statistics array<double>"
    )


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) from the whole ``text`` of each row.

    Null and empty texts are scored like any other.  A column named ``score`` is replaced.
    """

    def score(batch: pa.RecordBatch) -> dict:
        return {"score": trees.score(np.array([statistics(t.as_py() or "") for t in batch["text"]]))}

    return add_columns(docs, score, "score double")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document as its text statistics tell it, and whether it is good enough."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    trees = train(docs, read_columns(spark, folder, "labels", "doc_id", "quality"))
    return score_quality(docs, trees).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
