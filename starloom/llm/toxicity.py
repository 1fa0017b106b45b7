"""Toxicity scores by a factorization machine over hashed terms.

Each document is the set of its lower-cased words and of their beginnings, so that all forms
of a word count together, hashed into ``2**BITS`` terms.  The model adds a weight for each term and, for each pair of terms, the product of their factor
vectors; so an insult can count for more beside a group's name than either does alone.
Both are trained by proximal gradient steps that keep uninformative terms at exactly zero.
So the words of a long clean text add nothing to its score, whatever its length.

What a term needs to count is a number of documents, not a share of them: the more labels
there are, the rarer the terms that are learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.labelled import sample
from starloom.llm.tokens import Words, chunks

BITS = 18
FACTORS = 4
BEGINNINGS = (3, 4, 5, 6, 7, 8)


@dataclass
class FactorizationMachine:
    """Weights and factors of all terms; most are zero."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def __post_init__(self):
        self.active = (self.weights != 0) | self.factors.any(axis=1)

    def logits(self, docs: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """``docs`` and ``terms`` list each distinct term of each document once."""
        total = self.bias + np.bincount(docs, self.weights[terms], n)
        for v in self.factors.T:
            x = v[terms]
            total += (np.bincount(docs, x, n) ** 2 - np.bincount(docs, x * x, n)) / 2
        return total


def _terms(words: Words, active: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text, of the active ones if given."""
    of_word = np.repeat(np.arange(len(words.counts)), words.counts)
    pairs = []
    for hashes, docs in [(words.hashes, of_word), *((h, of_word[own]) for h, own in words.beginnings)]:
        terms = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
        if active is not None:
            used = active[terms]
            terms, docs = terms[used], docs[used]
        pairs.append((docs << BITS) | terms)
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", text_col: str = "text",
          id_col: str = "doc_id", most_rows: int = 10_000) -> FactorizationMachine:
    """Learn from at most ``most_rows`` labelled documents, taken by a hash of their id.

    ``labels`` has the id and a 0/1 label; rows with a null label are left out.  A quarter of
    the rows decides how strict to be with rare terms; then all of them are learned from.
    """
    chosen = sample(labels.where(F.col(label_col).isNotNull()).select(id_col, label_col), id_col, most_rows)
    aside = F.pmod(F.xxhash64(F.lit("aside"), id_col), F.lit(4)) == 0
    rows = (docs.select(id_col, text_col).join(chosen, id_col).select(F.col(label_col).cast("int"), text_col, aside)
            .mapInArrow(_term_sets, "label int, terms binary, aside boolean").collect())
    y = np.array([r["label"] for r in rows], float)
    sets = [np.frombuffer(r["terms"], np.int32) for r in rows]
    if not len(y):
        return FactorizationMachine(0.0, np.zeros(1 << BITS), np.zeros((1 << BITS, FACTORS)))
    return _fit_best(np.repeat(np.arange(len(y)), [len(s) for s in sets]), np.concatenate(sets), y,
                     np.array([r["aside"] for r in rows]))


def _term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for part in chunks(batch.column(1)):
            docs, terms = _terms(part.words("letters", True, BEGINNINGS))
            cuts = np.searchsorted(docs, np.arange(1, part.high - part.low))
            sets += [x.tobytes() for x in np.split(terms.astype(np.int32), cuts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary()), batch.column(2)],
                                         names=["label", "terms", "aside"])


def _fit_best(docs: np.ndarray, terms: np.ndarray, y: np.ndarray, aside: np.ndarray) -> FactorizationMachine:
    """Fit all rows, as strictly as suits the rows ``aside`` best when only the others are learned from."""
    number = np.where(aside, np.cumsum(aside), np.cumsum(~aside)) - 1
    own = aside[docs]
    test, learn = (number[docs[own]], terms[own]), (number[docs[~own]], terms[~own])
    loss = {}
    if len(set(y[aside])) == len(set(y[~aside])) == 2:
        evidence = _evidence(*learn, y[~aside])
        for least in (1.0, 0.7, 0.5):
            known = evidence >= least
            left, right = known[learn[1]], known[test[1]]
            for penalty in (5.0, 2.0, 1.0, 0.5, 0.2):
                model = _fit(learn[0][left], learn[1][left], y[~aside], penalty)
                wrong = model.logits(test[0][right], test[1][right], int(aside.sum())) * (1 - 2 * y[aside])
                loss[least, penalty] = np.logaddexp(0, wrong).mean()
    least, penalty = min(loss, key=loss.get, default=(1.0, 2.0))
    left = (_evidence(docs, terms, y) >= least)[terms]
    return _fit(docs[left], terms[left], y, penalty)


def _evidence(docs: np.ndarray, terms: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How far the labels of each term's documents are from chance; chance alone takes about one term to 1."""
    often, toxic = np.bincount(terms, minlength=1 << BITS), np.bincount(terms, y[docs], 1 << BITS)
    total = np.zeros(1 << BITS)
    for part, share in ((toxic, y.mean()), (often - toxic, 1 - y.mean())):
        some = part > 0
        total[some] += part[some] * np.log(part[some] / often[some] / share)
    return total / np.log(max(3, np.count_nonzero(often > 2)))


def _fit(docs: np.ndarray, terms: np.ndarray, y: np.ndarray, penalty: float, steps: int = 200,
         rate: float = 0.3) -> FactorizationMachine:
    """``penalty`` is the number of documents by which a term must be off to get a weight."""
    n = len(y)
    sparse = penalty / max(1, n)
    kept = np.unique(terms)
    number = np.full(1 << BITS, -1)
    number[kept] = np.arange(len(kept))
    docs, x = docs[number[terms] >= 0], number[terms][number[terms] >= 0]
    size = len(kept)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias, w = float(np.log(share / (1 - share))), np.zeros(size)
    v = np.random.default_rng(1).normal(0, 0.02, (size, FACTORS))
    seen_w, seen_v = np.full(size, 1e-8), np.full((size, FACTORS), 1e-8)
    for turn in range(steps):
        if turn % 20 == 19:  # go on with the terms that have not dropped out
            left = (w != 0) | v.any(axis=1)
            number, size = np.cumsum(left) - 1, int(left.sum())
            docs, x = docs[left[x]], number[x[left[x]]]
            kept, w, v, seen_w, seen_v = (a[left] for a in (kept, w, v, seen_w, seen_v))
        sums = np.stack([np.bincount(docs, f[x], n) for f in v.T], axis=1)
        squares = np.bincount(docs, (v * v).sum(axis=1)[x], n)
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(docs, w[x], n) + ((sums ** 2).sum(axis=1) - squares) / 2,
                                         -30, 30))) - y
        bias -= rate * error.mean()
        own = np.bincount(x, error[docs], size)
        slope = own / n
        slope_v = np.stack([np.bincount(x, (error * s)[docs], size) for s in sums.T], axis=1) / n - v * slope[:, None]
        seen_w += slope ** 2
        seen_v += slope_v ** 2
        step = rate / np.sqrt(seen_w)
        w -= step * slope
        w = np.sign(w) * np.maximum(0, np.abs(w) - step * sparse)
        step = rate / 3 / np.sqrt(seen_v.mean(axis=1, keepdims=True))
        v -= step * slope_v
        v *= np.maximum(0, 1 - step * 2 * sparse / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12))
    weights, factors = np.zeros(1 << BITS), np.zeros((1 << BITS, FACTORS))
    weights[kept], factors[kept] = w, v
    return FactorizationMachine(bias, weights, factors)


def score(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id and ``score`` (0 to 1) of every row; a null or empty text gets the score of no terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0)]
            for part in chunks(batch.column(1)):
                found = _terms(part.words("letters", True, BEGINNINGS), model.active)
                scores.append(1 / (1 + np.exp(-np.clip(model.logits(*found, part.high - part.low), -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))],
                                             names=[batch.schema.names[0], "score"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")
