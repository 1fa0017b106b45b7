"""Quality scores by regularised quadratic discriminant analysis of text statistics.

Every document becomes a short vector of transformed statistics.  Each class gets a mean
and a covariance, shrunk towards the pooled diagonal; the score compares the two normal
densities by Mahalanobis distance, with Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tokens import chunks

STATISTICS = ("words", "word length", "word length spread", "capitals", "symbols", "digits", "distinct words",
              "words like the one before", "lines", "short words", "sentence ends")


def statistics(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id and ``stats``, one number for each of ``STATISTICS``, of every row."""
    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(_measure, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, stats array<double>")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.empty((0, len(STATISTICS)))]
        for part in chunks(batch.column(1)):
            parts.append(_vectors(part))
        stats = np.concatenate(parts)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1]),
                                         pa.array(stats.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=[batch.schema.names[0], "stats"])


_CLASS = np.zeros(256, np.uint8)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[list(b"#$%&*+/<=>@\\^_`{|}~!")] = 3
_CLASS[10] = 4
_CLASS[list(b".?")] = 5


def _vectors(part) -> np.ndarray:
    n = part.high - part.low
    words = part.words("space")
    counts = words.counts
    n_words = np.maximum(counts, 1)
    doc = np.repeat(np.arange(n), counts)
    length = (words.ends - words.starts).astype(float)
    mean = np.bincount(doc, length, n) / n_words
    spread = np.sqrt(np.maximum(0, np.bincount(doc, length ** 2, n) / n_words - mean ** 2))
    kinds = _CLASS[part.data]
    byte_doc = np.repeat(np.arange(n), np.diff(part.bounds))
    of_kind = np.bincount(byte_doc * 6 + kinds, minlength=6 * n).reshape(n, 6)
    size = np.maximum(np.diff(part.bounds), 1)
    distinct = np.unique((doc.astype(np.uint64) << np.uint64(54)) | (words.hashes >> np.uint64(10)))
    distinct = np.bincount((distinct >> np.uint64(54)).astype(np.int64), minlength=n)
    same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1]))
    same = np.bincount(doc[same], minlength=n)
    short = np.bincount(doc[length <= 3], minlength=n)
    return np.stack([np.log1p(counts), np.log1p(mean), np.log1p(spread), np.sqrt(of_kind[:, 1] / size),
                     np.sqrt(of_kind[:, 3] / size), np.sqrt(of_kind[:, 2] / size),
                     np.log(np.maximum(distinct, 1) / n_words), np.sqrt(same / n_words), np.sqrt(of_kind[:, 4] / n_words),
                     short / n_words, np.sqrt(of_kind[:, 5] / n_words)], axis=1)


@dataclass
class Discriminant:
    """Prior, mean and Cholesky factor of the inverse covariance of classes 0 and 1."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        density = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors):
            distance = (((x - mean) @ factor) ** 2).sum(axis=1)
            density.append(np.log(prior) - distance / 2 + np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def train(stats: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
          shrink: float = 0.05) -> Discriminant:
    """Learn from the statistics of all labelled documents.

    Only sums reach the caller: one number for each class, statistic and pair of them.
    """
    size = len(STATISTICS)
    rows = stats.join(labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col), id_col)
    sums = (rows.select(F.col(label_col).cast("int").alias("label"), "stats").mapInArrow(_moments, "place int, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(2 * (1 + size + size * size))
    for row in sums:
        total[row["place"]] = row["value"]
    total = total.reshape(2, -1)
    n = total[:, 0] + 1e-9
    means = total[:, 1:1 + size] / n[:, None]
    spread = total[:, 1 + size:].reshape(2, size, size) / n[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.diag(np.diag((spread * n[:, None, None]).sum(axis=0) / n.sum())) + 1e-4 * np.eye(size)
    factors = [np.linalg.cholesky(np.linalg.inv((1 - shrink) * s + shrink * pooled + 1e-5 * np.eye(size))) for s in spread]
    return Discriminant((n + 1) / (n + 1).sum(), means, np.array(factors))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(STATISTICS)
    total = np.zeros((2, 1 + size + size * size))
    for batch in batches:
        x = np.asarray(batch.column(1).flatten()).reshape(-1, size)
        y = np.asarray(batch.column(0))
        for label in (0, 1):
            own = x[y == label]
            total[label] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                     names=["place", "value"])


def score(stats: DataFrame, model: Discriminant, id_col: str = "doc_id") -> DataFrame:
    """The id and ``score`` (0 to 1) of every row; texts without words are scored by their statistics too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))],
                                             names=[batch.schema.names[0], "score"])
    return stats.mapInArrow(run, f"`{id_col}` {stats.schema[id_col].dataType.simpleString()}, score double")
