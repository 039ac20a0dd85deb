"""Language identification by a bidirectional gated recurrent network over bytes.

Two gated recurrent layers read a text's lower-case UTF-8 bytes, one forwards
and one backwards, and label every byte with probabilities of the languages. A
document's probabilities are the means over all its bytes. Texts are read whole,
in windows that start from an empty state, so that many windows run at once.

The network is trained here in numpy by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.common import is_held_out
from eventmarts.storage import read_table

WINDOW = 64
UNKNOWN = "und"


def windows(texts: list[str | None], width: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in rows of `width`, padded with zeros; how many are real; and each row's text."""
    data = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    counts = -(-sizes // width)
    padded = b"".join(d.ljust(int(n) * width, b"\0") for d, n in zip(data, counts))
    owner = np.repeat(np.arange(len(data)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.frombuffer(padded, np.uint8).reshape(-1, width), np.minimum(sizes[owner] - place * width, width), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class Layer:
    """Gated recurrent units that read one byte at a time: update gate, reset gate and candidate."""

    read: np.ndarray  # by byte: 256 x 3 units
    keep: np.ndarray  # from the state: units x 3 units
    label: np.ndarray  # to the languages: units x languages

    def step(self, state: np.ndarray, codes: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what backpropagation needs. Padding leaves the state as it is."""
        units = state.shape[1]
        seen = self.read.take(codes, 0)
        kept = state @ self.keep
        gates = _sigmoid(seen[:, : 2 * units] + kept[:, : 2 * units])
        update, reset = gates[:, :units], gates[:, units:]
        if not real.all():
            update[~real] = 1
        candidate = reset * kept[:, 2 * units :]
        candidate += seen[:, 2 * units :]
        np.tanh(candidate, out=candidate)
        after = state - candidate
        after *= update
        after += candidate
        return after, update, reset, candidate, kept[:, 2 * units :]


@dataclass
class Network:
    """Both layers, the languages they tell apart, and the languages' biases."""

    languages: list[str]
    forward: Layer
    backward: Layer
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], units: int = 16, seed: int = 0) -> Network:
        random = np.random.default_rng(seed)

        def layer():
            return Layer(*(random.normal(0, scale, shape).astype(np.float32) for scale, shape in (
                (0.3, (256, 3 * units)), (units**-0.5, (units, 3 * units)), (units**-0.5, (units, len(languages))))))

        return cls(languages, layer(), layer(), np.zeros(len(languages), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [getattr(x, n) for x in (self.forward, self.backward) for n in ("read", "keep", "label")] + [self.bias]

    def label_bytes(self, codes: np.ndarray, lengths: np.ndarray, traces: list | None = None) -> np.ndarray:
        """Probabilities of the languages at each byte: width x windows x languages."""
        width = codes.shape[1]
        real = np.arange(width)[:, None] < lengths
        columns = np.ascontiguousarray(codes.T).astype(np.intp)
        scores = np.empty((width, len(codes), len(self.languages)), np.float32)
        scores[:] = self.bias
        for layer, order in ((self.forward, range(width)), (self.backward, range(width - 1, -1, -1))):
            state = np.zeros((len(codes), len(layer.keep)), np.float32)
            trace = []
            for t in order:
                before = state
                state, *rest = layer.step(before, columns[t], real[t])
                scores[t] += state @ layer.label
                if traces is not None:
                    trace.append((t, before, state, *rest))
            if traces is not None:
                traces.append((layer, trace))
        scores -= scores.max(2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(2, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all bytes, and its gradients by backpropagation through time."""
        traces: list = []
        found = self.label_bytes(codes, lengths, traces)
        real = np.arange(codes.shape[1])[:, None] < lengths
        windows_ = np.arange(len(codes))
        loss = -float(np.log(found[:, windows_, labels] + 1e-9)[real].mean())
        found[:, windows_, labels] -= 1
        found *= real[:, :, None] / np.float32(real.sum())
        results = []
        for layer, trace in traces:
            units = len(layer.keep)
            d_keep, d_label = np.zeros_like(layer.keep), np.zeros_like(layer.label)
            d_seen = np.empty((*codes.T.shape, 3 * units), np.float32)
            later = np.zeros((len(codes), units), np.float32)
            for t, before, state, update, reset, candidate, kept in reversed(trace):
                d_label += state.T @ found[t]
                later = later + found[t] @ layer.label.T
                d_candidate = later * (1 - update) * (1 - candidate**2)
                d_update = later * (before - candidate) * update * (1 - update)
                d_reset = d_candidate * kept * reset * (1 - reset)
                from_state = np.concatenate([d_update, d_reset, d_candidate * reset], 1)
                d_seen[t] = np.concatenate([d_update, d_reset, d_candidate], 1)
                d_keep += before.T @ from_state
                later = later * update + from_state @ layer.keep.T
            cells = codes.T[:, :, None].astype(np.int64) * (3 * units) + np.arange(3 * units)
            d_read = np.bincount(cells.ravel(), d_seen.ravel(), layer.read.size).reshape(layer.read.shape)
            results += [d_read.astype(layer.read.dtype), d_keep, d_label]
        return loss, [*results, found.sum((0, 1))]


def fit(network: Network, codes: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 200,
        batch: int = 128, rate: float = 0.01, seed: int = 0) -> Network:
    """Train a network on labelled windows by Adam, with a falling rate."""
    random = np.random.default_rng(seed)
    parameters = network.parameters()
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, steps + 1):
        rows = random.integers(0, len(codes), batch)
        _, found = network.gradients(codes[rows], lengths[rows], labels[rows])
        norm = np.sqrt(sum(float((g**2).sum()) for g in found))
        for p, g, m, s in zip(parameters, found, means, squares):
            g = g * min(1.0, 1.0 / (norm + 1e-9))
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            p -= (rate * (1 - 0.9 * step / steps) * (m / (1 - 0.9**step))
                  / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return network


def train(docs: DataFrame, max_docs: int = 4000, per_doc: int = 5) -> Network | None:
    """Learn the languages of labelled documents (text, lang, doc_id) from a bounded sample.

    The sample is `max_docs` documents with the smallest hashes, and of each up to
    `per_doc` windows spread over its text. Rows without doc_id, text or lang are
    left out, and of rows that repeat a doc_id one is taken. Returns None if no row is left.
    """

    def cut(batches):
        for batch in batches:
            codes, lengths, owner = windows(batch.column("text").to_pylist())
            counts = np.bincount(owner, minlength=len(batch))
            first = np.cumsum(counts) - counts
            rows = np.concatenate([np.zeros(0, int), *(
                np.unique(np.linspace(a, a + n - 1, min(n, per_doc)).astype(int)) for a, n in zip(first, counts) if n)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owner[rows])), pa.array([codes[r].tobytes() for r in rows], pa.binary()),
                 pa.array(lengths[rows])], ["lang", "codes", "length"])

    known = docs.where("doc_id is not null and text is not null and lang is not null")
    keys = known.select(F.xxhash64("doc_id").alias("key")).distinct()
    chosen = keys.orderBy("key").limit(max_docs).agg(F.max("key")).first()[0]
    if chosen is None:
        return None
    rows = (
        known.where(F.xxhash64("doc_id") <= chosen).groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("one"))
        .select("one.lang", "one.text")
        .mapInArrow(cut, "lang string, codes binary, length long").toPandas().sort_values(["lang", "codes"])
    )
    languages = sorted(set(rows["lang"]))
    labels = np.searchsorted(languages, rows["lang"])
    codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(-1, WINDOW)
    if not len(codes):
        return None
    return fit(Network.untrained(languages), codes, rows["length"].to_numpy(), labels)


def label_texts(network: Network, texts: list[str | None], block: int = 512) -> np.ndarray:
    """Probabilities of the languages for each text, pooled over all its bytes."""
    codes, lengths, owner = windows(texts)
    sums = np.zeros((len(codes), len(network.languages)))
    for i in range(0, len(codes), block):
        rows = slice(i, i + block)
        found = network.label_bytes(codes[rows], lengths[rows])
        found *= (np.arange(codes.shape[1])[:, None] < lengths[rows])[:, :, None]
        sums[rows] = found.sum(0)
    total = np.zeros((len(texts), len(network.languages)))
    np.add.at(total, owner, sums)
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """The language of each text: doc_id, lang_pred and score, its probability.

    Null texts and those without a letter are `und` with score 0; so is every
    text if there is no network. Other columns are ignored.
    """

    def predict(batches):
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.slice(i, 200)
                texts = part.column("text").to_pylist()
                clear = np.array([network is not None and any(map(str.isalpha, t or "")) for t in texts])
                languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if clear.any():
                    found = label_texts(network, [t for t, c in zip(texts, clear) if c])
                    languages[clear] = np.array(network.languages, object)[found.argmax(1)]
                    scores[clear] = found.max(1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def identify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, train(docs.where(~is_held_out(F.col("doc_id")))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
