"""Benchmark decontamination: find training passages that copy test items, edited copies included.

All word n-grams of the test items are seeds. A passage around the seeds found in
a document is joined to every item that has one of them and aligned with it by
Smith-Waterman, word by word, so that replaced, added and missing words only
lower the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.common import stored
from eventmarts.llm.hashing import run_hashes, word_hashes
from eventmarts.storage import read_table

#: Bits of the filter that holds the items' n-grams; its size does not grow with the items.
FILTER_BITS = 1 << 23
MATCH, MISMATCH, GAP = 2, -1, -1
#: ASCII punctuation separates words, so quoting or punctuating a copy does not hide it.
_PLAIN = bytes(ord(" ") if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the lower-case words of a text, without ASCII punctuation."""
    return word_hashes((text or "").lower().encode("utf-8", "replace").translate(_PLAIN))[0]


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(FILTER_BITS - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)


class SeedFilter:
    """A bit array that tells most n-grams of other texts from those of the items."""

    def __init__(self, seeds: DataFrame):
        bits = np.zeros(FILTER_BITS, bool)
        mask = F.lit(FILTER_BITS - 1).cast("long")
        slots = seeds.select(F.explode(F.array(
            F.col("seed").bitwiseAND(mask), F.shiftright("seed", 32).bitwiseAND(mask))).alias("slot"))
        bits[slots.distinct().toPandas()["slot"].to_numpy(np.int64)] = True
        self.bits = np.packbits(bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for slot in _slots(hashes):
            found &= (self.bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
        return found


def item_seeds(items: DataFrame, n: int) -> DataFrame:
    """Every word n-gram of the test items: item_id, seed, length (of the item, in words)."""

    def explode(batches):
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = plain_words(text)
                seeds = np.unique(run_hashes(words, n)).view(np.int64)
                if len(seeds):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(seeds), pa.int64()), pa.array(seeds),
                         pa.array([len(words)] * len(seeds), pa.int64())], ["item_id", "seed", "length"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(explode, "item_id long, seed long, length long")


def _item_words(batches):
    """Each item's words as hashes: item_id, item_words."""
    for batch in batches:
        words = [plain_words(text).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(words, pa.binary())], ["item_id", "item_words"])


def rare_pairs(held: DataFrame, seeds: DataFrame) -> DataFrame:
    """passage, item_id of each pair that shares enough rare n-grams to be aligned.

    `held` has the n-grams of each passage. An item leaves out those n-grams that
    stand in far more passages than nearly all of its others, since they are
    common phrases. Where every few words of a copy were changed, what is left of
    the item is more than an eighth of its n-grams and so is never left out. One
    shared n-gram is enough only if the item has no other.
    """
    counted = seeds.select("item_id", "seed").distinct().join(held.groupBy("seed").agg(F.count("*").alias("passages")), "seed")
    usual = counted.groupBy("item_id").agg(F.percentile_approx("passages", 0.875).alias("usual"), F.count("*").alias("n_seeds"))
    rare = counted.join(usual, "item_id").where("passages <= 4 * usual").select("seed", "item_id", "n_seeds")
    return held.join(rare, "seed").groupBy("passage", "item_id").agg(
        F.count("*").alias("shared"), F.max("n_seeds").alias("n_seeds")
    ).where("shared >= least(2, n_seeds)").select("passage", "item_id")


def passages(docs: DataFrame, known: SeedFilter, n: int, margin: int) -> DataFrame:
    """Word windows around the seeds in each document: doc_id, text_key, first_word, words, seeds.

    Windows reach `margin` words beyond their seeds; those that would overlap are one.
    """

    def find(batches):
        for batch in batches:
            rows = []
            for doc, key, text in zip(*(batch.column(c) for c in ("doc_id", "text_key", "text"))):
                words = plain_words(text.as_py())
                runs = run_hashes(words, n)
                hits = np.flatnonzero(known.holds(runs))
                for group in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * margin) + 1) if len(hits) else []:
                    first = max(0, int(group[0]) - margin)
                    window = words[first : int(group[-1]) + n + margin]
                    rows.append((doc.as_py(), key.as_py(), first, window.tobytes(),
                                 np.unique(runs[group]).view(np.int64).tolist()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                    ["doc_id", "text_key", "first_word", "words", "seeds"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        find, "doc_id long, text_key long, first_word long, words binary, seeds array<long>")


def best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Score of the best local alignment of two word sequences, and the passage word that it ends before.

    Of equally good alignments, the one that ends first counts.
    """
    slope = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        above = row + GAP
        above[1:] = np.maximum(above[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        above = np.maximum(above, 0)
        row = np.maximum.accumulate(above - GAP * slope) + GAP * slope
        top = int(row.argmax())
        if row[top] > best or (row[top] == best and top < end):
            best, end = int(row[top]), top
    return best, end


def copies(item: np.ndarray, passage: np.ndarray, least_score: float) -> list[tuple[float, int, int]]:
    """Score, start and end (exclusive) of each place in a passage that copies an item."""
    found, parts = [], [(0, len(passage))]
    while parts:
        first, last = parts.pop()
        part = passage[first:last]
        if np.isin(item, part).mean() < least_score:  # no alignment can score more than this share
            continue
        score, end = best_alignment(item, part)
        share = score / (MATCH * len(item))
        if not score or share < least_score:
            continue
        _, back = best_alignment(item[::-1], part[:end][::-1])
        found.append((share, first + end - back, first + end))
        parts += [(first, first + end - back), (first + end, last)]
    return found


def _align(least_score: float):
    def align(batches):
        for batch in batches:
            rows = []
            for doc, key, item_id, item, passage, first in zip(*(batch.column(c).to_pylist() for c in (
                    "doc_id", "text_key", "item_id", "item_words", "words", "first_word"))):
                for score, start, end in copies(*(np.frombuffer(x, np.uint64) for x in (item, passage)), least_score):
                    rows.append((doc, key, item_id, score, first + start, first + end))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                    ["doc_id", "text_key", "item_id", "score", "start_word", "end_word"])

    return align


def find_leaks(docs: DataFrame, items: DataFrame, n: int = 3, least_score: float = 0.5) -> DataFrame:
    """Passages of `docs` that copy a test item, one row each.

    Returns doc_id, text_key (xxhash64 of the text), item_id, score (1 for an
    exact copy) and the passage's start_word and end_word (exclusive). `docs`
    has doc_id and text, `items` item_id and text; other columns are ignored,
    ids are integers or null. Items shorter than `n` words are one seed as a
    whole. Null and empty texts match nothing. Rows that repeat a document are
    each searched; equal passages of equal rows are reported once. A copy is found
    if at least two different runs of `n` words of the item are left in it.
    """
    seeds = stored(item_seeds(items, n), "item_seeds")
    longest = seeds.agg(F.max("length")).first()[0] or 1
    found = stored(
        passages(docs, SeedFilter(seeds), n, longest).withColumn("passage", F.xxhash64("text_key", "doc_id", "first_word"))
        .dropDuplicates(["passage"]), "passages")
    pairs = rare_pairs(found.select("passage", F.explode("seeds").alias("seed")), seeds)
    item_words = items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _item_words, "item_id long, item_words binary").distinct()
    return (
        found.drop("seeds").join(pairs, "passage").join(item_words, "item_id")
        .select("doc_id", "text_key", "first_word", "words", "item_id", "item_words")
        .mapInArrow(_align(least_score),
                    "doc_id long, text_key long, item_id long, score double, start_word long, end_word long")
    )


def without_leaks(docs: DataFrame, items: DataFrame, n: int = 3, least_score: float = 0.5) -> DataFrame:
    """Documents that copy no test item, with all their columns."""
    leaked = find_leaks(docs, items, n, least_score).select(F.col("text_key").alias("_leaked")).distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["_leaked"], "left_anti")


def find_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of all documents that copy an item of the benchmark table."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
