"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

A paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, each entry modulo a power of two. So the order of
paragraphs does not matter, and a paragraph can be added to or taken from a
fingerprint without the rest of the text.

The vector has two parts. Four 64-bit entries come from a digest of the whole
paragraph and tell texts apart. 128 entries of 16 bits count the paragraph's
word pairs with random signs; the distance of two such sums estimates how much
of the texts differs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.hashing import run_hashes, word_hashes

DIGEST_ENTRIES, COUNT_ENTRIES = 4, 128
SIZE = 8 * DIGEST_ENTRIES + 4 * COUNT_ENTRIES


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of a text; null counts as empty, which is one empty paragraph."""
    data = (text or "").encode("utf-8", "replace")
    digests = np.frombuffer(b"".join(
        xxhash.xxh3_128_digest(p, seed) for p in data.split(b"\n") for seed in (1, 2)), np.uint64)
    words, starts, _ = word_hashes(data)
    counts = np.zeros(COUNT_ENTRIES, np.int64)
    if len(words):
        breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        paragraph = np.searchsorted(breaks, starts)
        joined = paragraph[1:] == paragraph[:-1]
        alone = ~(np.append(joined, False) | np.insert(joined, 0, False))
        pairs = run_hashes(words, 2)[joined] if len(words) > 1 else words[:0]
        features = np.concatenate([pairs, words[alone]])
        signs = ((features >> np.uint64(20)) & np.uint64(1)).astype(np.float64) * 2 - 1
        entries = (features >> np.uint64(40)) & np.uint64(COUNT_ENTRIES - 1)
        counts = np.bincount(entries.astype(np.int64), signs, COUNT_ENTRIES).astype(np.int64)
    return digests.reshape(-1, DIGEST_ENTRIES).sum(0, dtype=np.uint64).tobytes() + counts.astype("<i4").tobytes()


def _entries(value: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(value[: 8 * DIGEST_ENTRIES], "<u8"), np.frombuffer(value[8 * DIGEST_ENTRIES :], "<i4")


def combined(value: bytes, other: bytes, sign: int = 1) -> bytes:
    """The fingerprint after inserting the paragraphs of another one, or deleting them with sign -1."""
    (a, b), (c, d) = _entries(value), _entries(other)
    return (a + c if sign > 0 else a - c).tobytes() + (b + d if sign > 0 else b - d).tobytes()


def likeness(value: bytes, other: bytes) -> float:
    """How much two texts have in common, from 0 to 1; 1 only for equal fingerprints."""
    if value == other:
        return 1.0
    a, b = (_entries(x)[1] for x in (value, other))
    total = float((a.astype(np.int64) ** 2).sum() + (b.astype(np.int64) ** 2).sum())
    apart = float(((a - b).astype(np.int64) ** 2).sum())
    return min(max(1 - apart / total, 0.0), 1 - 1e-9) if total else 0.0


def with_fingerprints(texts: DataFrame, columns: dict[str, str], near: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by their fingerprints, in hexadecimal, and compare some of them.

    `columns` maps each text column to the name of its fingerprint; `near` names
    columns of likeness between two text columns. Other columns stay. Equal
    texts have equal fingerprints, and null texts that of an empty one.
    """
    kept = [c for c in texts.columns if c not in columns]

    def add(batches):
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                found = {c: [fingerprint(t.as_py()) for t in part.column(c)] for c in columns}
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *(pa.array([v.hex() for v in f], pa.string()) for f in found.values()),
                     *(pa.array(list(map(likeness, found[a], found[b])), pa.float64()) for a, b in near.values())],
                    [*kept, *columns.values(), *near])

    kinds = dict(texts.dtypes)
    schema = [(c, kinds[c]) for c in kept] + [(c, "string") for c in columns.values()] + [(c, "double") for c in near]
    return texts.mapInArrow(add, ", ".join(f"`{name}` {kind}" for name, kind in schema))


def add_up(fingerprints: Column) -> Column:
    """The fingerprint of several texts' paragraphs together, from an array of hexadecimal fingerprints."""

    @F.pandas_udf("string")
    def total(values):
        def one(parts):
            whole = bytes(SIZE)
            for part in [] if parts is None else parts:
                whole = combined(whole, bytes.fromhex(part))
            return whole.hex()

        return values.map(one, na_action=None)

    return total(fingerprints)
