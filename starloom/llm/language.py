"""Language of documents by a bidirectional gated recurrent network over bytes.

Texts are read in segments of ``SEGMENT`` bytes, by one network from the left and one from
the right.  Every position gets a probability for each language, and a document takes the
mean over all its positions.  The network is trained here with numpy, by backpropagation
through time, on a bounded sample of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starloom.llm.labelled import sample_evenly
from starloom.llm.tokens import chunks, lean

SEGMENT = 32
UNITS = 8
UNKNOWN = "und"


class Network:
    """Gates ``z`` (keep), ``r`` (reset) and a candidate state, in each direction."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        h, self.languages = UNITS, languages
        self.weights = {"out": np.zeros((2 * h, len(languages)), np.float32), "base": np.zeros(len(languages), np.float32)}
        for way in ("right", "left"):
            self.weights[way + " in"] = rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32)
            self.weights[way + " gates"] = rng.normal(0, 0.3, (h, 2 * h)).astype(np.float32)
            self.weights[way + " state"] = rng.normal(0, 0.3, (h, h)).astype(np.float32)

    def _read(self, way: str, data: np.ndarray, record: list | None = None) -> np.ndarray:
        """States after each byte; ``data`` has a row for each step and a column for each segment."""
        h, w = UNITS, self.weights
        state = np.zeros((data.shape[1], h), np.float32)
        states = np.empty((*data.shape, h), np.float32)
        for t in range(len(data)) if way == "right" else range(len(data) - 1, -1, -1):
            given = w[way + " in"][data[t]]
            gates = given[:, :2 * h] + state @ w[way + " gates"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * gates)
            z, r = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + (r * state) @ w[way + " state"])
            if record is not None:
                record.append((t, state, z, r, new))
            state = new + z * (state - new)
            states[t] = state
        return states

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read("right", data), self._read("left", data)], axis=2)
        return _softmax(states @ self.weights["out"] + self.weights["base"])

    def slopes(self, data: np.ndarray, inside: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean log loss over all positions, by backpropagation through time."""
        h, w, out = UNITS, self.weights, {}
        records = {"right": [], "left": []}
        states = np.concatenate([self._read(way, data, records[way]) for way in records], axis=2)
        error = _softmax(states @ w["out"] + w["base"])
        error[:, np.arange(len(y)), y] -= 1
        error *= (inside / inside.sum())[:, :, None]
        out["out"] = np.tensordot(states, error, ([0, 1], [0, 1]))
        out["base"] = error.sum(axis=(0, 1))
        back = error @ w["out"].T
        for k, (way, record) in enumerate(records.items()):
            for name in (" in", " gates", " state"):
                out[way + name] = np.zeros_like(w[way + name])
            carry = np.zeros((data.shape[1], h), np.float32)
            for t, before, z, r, new in reversed(record):
                total = carry + back[t, :, k * h:(k + 1) * h]
                d_new = total * (1 - z) * (1 - new ** 2)
                d_kept = d_new @ w[way + " state"].T
                d_gates = np.concatenate([total * (before - new) * z * (1 - z), d_kept * before * r * (1 - r)], axis=1)
                np.add.at(out[way + " in"], data[t], np.concatenate([d_gates, d_new], axis=1))
                out[way + " gates"] += before.T @ d_gates
                out[way + " state"] += (r * before).T @ d_new
                carry = total * z + d_kept * r + d_gates @ w[way + " gates"].T
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(np.clip(x, -60, 60))
    return x / (x @ np.ones((x.shape[-1], 1), x.dtype))


def _segments(part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes by step and segment, which of them belong to a text, and each segment's text."""
    sizes = np.diff(part.bounds)
    counts = -(-sizes // SEGMENT)
    doc = np.repeat(np.arange(len(sizes)), counts)
    begin = part.bounds[doc] + SEGMENT * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = begin + np.arange(SEGMENT)[:, None]
    inside = at < part.bounds[doc + 1]
    return np.where(inside, part.data[np.minimum(at, len(part.data) - 1)] if len(doc) else 0, 32), inside, doc


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          most_rows: int = 4_000, steps: int = 250) -> Network:
    """Learn from at most ``most_rows`` documents with a language, taken by a hash of their id.

    Every language gives as many as far as it has them, so that rare ones are learned too.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = sample_evenly(known.select(id_col, lang_col), id_col, lang_col, most_rows)
    rows = (known.join(chosen, id_col, "left_semi").select(lang_col, text_col)
            .mapInArrow(_some_segments, "lang string, segments binary").collect())
    network = Network(sorted({r["lang"] for r in rows}))
    pieces = [np.frombuffer(r["segments"], np.uint8).reshape(-1, SEGMENT) for r in rows]
    if not sum(map(len, pieces)):
        return network
    y = np.repeat([network.languages.index(r["lang"]) for r in rows], [len(p) for p in pieces])
    data = np.concatenate(pieces)
    share = 1 / np.bincount(y)[y]  # every language counts the same
    rng, first, second = np.random.default_rng(2), {}, {}
    for step in range(1, steps + 1):
        batch = rng.choice(len(y), 256, p=share / share.sum())
        slopes = network.slopes(data[batch].T, np.ones((SEGMENT, 256), np.float32), y[batch])
        for name, slope in slopes.items():
            first[name] = 0.9 * first.get(name, 0) + 0.1 * slope
            second[name] = 0.99 * second.get(name, 0) + 0.01 * slope ** 2
            change = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
            network.weights[name] -= (0.02 * (1 - step / (steps + 1)) * change).astype(np.float32)
    return network


def _some_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to 16 segments, evenly spread over the text, to learn from."""
    for batch in lean(batches):
        out = []
        for part in chunks(batch.column(1)):
            data, _, doc = _segments(part)
            cuts = np.searchsorted(doc, np.arange(part.high - part.low + 1))
            for low, high in zip(cuts[:-1], cuts[1:]):
                out.append(data[:, low:high][:, ::max(1, -(-(high - low) // 16))].T.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["lang", "segments"])


def identify(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (its probability) to every row, replacing such columns.

    A text that is null, empty or without any letter gets ``und`` and a score of 0, and so
    does every text if the network knows no language.
    """
    docs = docs.drop("lang_pred", "lang_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            names, scores = [], []
            for part in chunks(batch.column(text_col)):
                n = part.high - part.low
                mean = np.zeros((n, max(1, len(network.languages))))
                if network.languages and len(part.data):
                    data, inside, doc = _segments(part)
                    for low in range(0, len(doc), 2048):
                        own = slice(low, low + 2048)
                        p = (network.probabilities(data[:, own]) * inside[:, own, None]).sum(axis=0)
                        np.add.at(mean, doc[own], p)
                    mean /= np.maximum(1, np.diff(part.bounds))[:, None]
                best = mean.argmax(axis=1)
                letters = _lettered(part)
                for i in range(n):
                    good = letters[i] and network.languages
                    names.append(network.languages[best[i]] if good else UNKNOWN)
                    scores.append(min(1.0, float(mean[i, best[i]])) if good else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])

    added = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


_LETTER = np.zeros(256, np.int64)
_LETTER[65:91] = _LETTER[97:123] = 1


def _lettered(part) -> np.ndarray:
    """Which texts have a letter of any script."""
    total = np.concatenate([[0], np.cumsum(_LETTER[part.data])])
    found = total[part.bounds[1:]] > total[part.bounds[:-1]]
    for i in np.flatnonzero(~found):
        text = part.data[part.bounds[i]:part.bounds[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found
