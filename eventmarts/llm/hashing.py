"""Word hashes of a text, computed on whole byte arrays at a time."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
#: A random number for each byte value.
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that are part of words: all but the six ASCII white-space characters.
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_ORDER = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9FB21C651E98DF25], np.uint64)
_powers = np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 64), _BASE, np.uint64)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, with the words' start and end bytes; words end at ASCII white space."""
    raw = np.frombuffer(data, np.uint8)
    solid = _SOLID[raw]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    letters = raw[solid]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    sums = np.add.reduceat(_BYTE[letters] * _powers_to(int(lengths.max()))[place], first)
    return mixed(sums + lengths.astype(np.uint64)), starts, ends


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of `n` consecutive words (n up to 8); of the whole sequence if it is shorter."""
    n = min(n, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, np.uint64(n))
    for i in range(n):
        total = total + words[i : len(words) - n + 1 + i] * _ORDER[i]
    return mixed(total)


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's `n`-word runs, with A to Z in lower case."""
    words, _, _ = word_hashes((text or "").encode("utf-8", "replace").lower())
    return np.unique(run_hashes(words, n))


def range_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of items from a start to an end (exclusive), whatever its length."""
    powers = _powers_to(len(items) + 1)
    inverse = np.full(len(items) + 1, pow(int(_BASE), -1, 2**64), np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(items * powers[: len(items)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
