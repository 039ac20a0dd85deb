"""Removes every byte that lies in a string of 200 bytes which occurs more than once.

The texts are indexed in batches by suffix arrays:

1. Of the suffixes of a text only some are kept: in every string of 200 bytes,
   the one whose first 64 bytes have the smallest hash. Equal strings keep equal
   suffixes, so a repeat always shows as two suffixes that begin alike. Suffixes
   whose first 64 bytes no other text holds are left out.
2. Each batch gets a suffix array: its suffixes in sorted order, in shards by
   their first 64 bytes, each with the bytes just before it.
3. The array is merged with those of earlier batches. Where suffixes begin
   alike, all strings of 200 bytes around that place are compared.
4. Arrays of equal size are merged into one of twice the size, so few remain.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.common import discard, group_bounds, key_runs, stored
from eventmarts.llm.hashing import mixed
from eventmarts.storage import read_table

#: Bytes of a repeated string, and those by which its suffix is chosen and dealt to a shard.
LENGTH, SEED = 200, 64
#: A suffix may begin this many bytes after the string that it stands for.
BEFORE = LENGTH - SEED
#: Suffixes that begin like more texts than this are compared string by string, spread over all tasks.
COMMON = 4000
#: Over so many tasks the copies of one text are spread.
SALTS = 32

_random = np.random.default_rng(20250611)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_PLACED = _random.integers(0, 2**64, (BEFORE + LENGTH, 256), dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 20

SUFFIX = ("key long, suffix binary, before binary, text_id long, n_bytes long, place long, first long, last long, "
          "common boolean")
SPAN = "text_id long, n_bytes long, start long, end long"


class Texts:
    """The bytes of several texts in one array, and which suffixes stand for their strings.

    `text`, `place`, `first`, `last` and `key` have an entry per kept suffix: the
    text's number, where the suffix begins, the first and last string that it
    stands for, and the hash of its first bytes. `own` has the spans of strings
    that occur more than once in the same text. Of such strings, suffixes are
    kept for the first only.
    """

    def __init__(self, column: pa.BinaryArray):
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.bounds = offsets.astype(np.int64) - offsets[0]
        self.raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self._choose()
        self._find_own_repeats()

    def _choose(self) -> None:
        """For each string, the leftmost suffix with the smallest hash."""
        parts = [np.zeros((5, 0), np.int64)]
        for begin in range(0, len(self.raw) - LENGTH + 1, _BLOCK):
            seeds = _BYTE[self.raw[begin : begin + _BLOCK + LENGTH - 1]]
            width = 1
            while width < SEED:
                right = seeds[width:]
                seeds = seeds[:-width] * _STEP + (right ^ (right >> np.uint64(32)))
                width *= 2
            seeds = mixed(seeds)
            least = seeds & ~np.uint64(2 * _BLOCK - 1) | np.arange(len(seeds), dtype=np.uint64)
            width = 1
            while 2 * width <= BEFORE + 1:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            rest = BEFORE + 1 - width
            least = np.minimum(least[: len(least) - rest], least[rest:])
            chosen = (least & np.uint64(2 * _BLOCK - 1)).astype(np.int64)
            starts = np.arange(begin, begin + len(chosen))
            text = np.searchsorted(self.bounds, starts, "right") - 1
            whole = starts + LENGTH <= self.bounds[text + 1]
            starts, text, chosen = starts[whole], text[whole], chosen[whole]
            cuts = group_bounds(chosen)
            one = cuts[:-1]
            parts.append(np.stack([
                text[one], chosen[one] + begin, starts[one], starts[cuts[1:] - 1], seeds[chosen[one]].view(np.int64)]))
        self.text, self.place, self.first, self.last, self.key = np.concatenate(parts, axis=1)

    def _find_own_repeats(self) -> None:
        own = mixed(self.key.view(np.uint64) + self.text.astype(np.uint64) * _STEP)
        _, group, count = np.unique(own, return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[group] > 1)
        self.own = np.zeros((2, 0), np.int64)
        if not len(again):
            return
        strings = [string_hashes(self.around(part), self.place[part], self.first[part], self.last[part], own[part])
                   for part in np.array_split(again, len(again) // 4096 + 1)]
        sizes = np.cumsum([0, *[len(part) for part in np.array_split(again, len(strings))]])
        hashes = np.concatenate([s[0] for s in strings])
        row = again[np.concatenate([s[1] + size for s, size in zip(strings, sizes)])]
        start = np.concatenate([s[2] for s in strings])
        _, leading, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        repeated = start[count[group] > 1]
        self.own = np.stack([repeated, repeated + LENGTH])
        needed = np.ones(len(self.key), bool)
        needed[again] = False
        needed[row[leading]] = True
        for name in ("text", "place", "first", "last", "key"):
            setattr(self, name, getattr(self, name)[needed])

    def around(self, rows: np.ndarray) -> np.ndarray:
        """For some suffixes, the bytes from BEFORE before each to LENGTH after its beginning; 0 outside the text."""
        at = self.place[rows][:, None] + np.arange(-BEFORE, LENGTH)
        text = self.text[rows]
        inside = (at >= self.bounds[text][:, None]) & (at < self.bounds[text + 1][:, None])
        return np.where(inside, self.raw[np.where(inside, at, 0)], np.uint8(0))


def text_slices(batches, size: int = 4 << 20):
    """Record batches cut so that the texts of each have about `size` bytes, or are one text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(batch):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def string_hashes(around, place, first, last, salt) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and start of every string for which the given suffixes stand."""
    sums = np.zeros((len(around), BEFORE + LENGTH + 1), np.uint64)
    np.cumsum(_PLACED[np.arange(BEFORE + LENGTH), around], axis=1, out=sums[:, 1:])
    start = place[:, None] - BEFORE + np.arange(BEFORE + 1)
    row, column = np.nonzero((start >= first[:, None]) & (start <= last[:, None]))
    found = sums[row, column + LENGTH] - sums[row, column]
    return mixed(found + mixed(salt[row] + column.astype(np.uint64))), row, start[row, column]


def _seeds(batches):
    """The different keys of each text: key, text_id."""
    for batch in text_slices(batches):
        texts = Texts(batch.column("text"))
        ids = batch.column("text_id").to_numpy()[texts.text]
        rows = np.unique(np.stack([texts.key, ids]), axis=1) if len(ids) else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1])], ["key", "text_id"])


def _suffixes(batches):
    """The suffixes of each text whose keys are among its `keys`."""
    for batch in text_slices(batches):
        texts = Texts(batch.column("text"))
        keys = batch.column("keys")
        owner = np.repeat(np.arange(len(batch)), keys.value_lengths().to_numpy(zero_copy_only=False))
        shared = mixed(keys.flatten().field(0).to_numpy().view(np.uint64) + owner.astype(np.uint64) * _STEP)
        order = np.argsort(shared)
        own = mixed(texts.key.view(np.uint64) + texts.text.astype(np.uint64) * _STEP)
        at = order[np.minimum(np.searchsorted(shared, own, sorter=order), len(order) - 1)]
        rows = np.flatnonzero(shared[at] == own)
        common = keys.flatten().field(1).to_numpy(zero_copy_only=False)[at[rows]]
        for part in np.array_split(np.arange(len(rows)), len(rows) // 4096 + 1):
            chosen, around = rows[part], texts.around(rows[part])
            text, begin = texts.text[chosen], texts.bounds[texts.text[chosen]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts.key[chosen]), _binary(around[:, BEFORE:]), _binary(around[:, :BEFORE]),
                 batch.column("text_id").take(pa.array(text)), batch.column("n_bytes").take(pa.array(text)),
                 pa.array(texts.place[chosen] - begin), pa.array(texts.first[chosen] - begin),
                 pa.array(texts.last[chosen] - begin), pa.array(common[part])],
                [field.split()[0] for field in SUFFIX.split(", ")])


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _strings_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and start of all strings that a table of suffixes stands for."""
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for begin in range(0, len(table), 4096):
        part = table.slice(begin, 4096)
        around = np.concatenate([
            np.frombuffer(b"".join(part.column(name).to_pylist()), np.uint8).reshape(len(part), -1)
            for name in ("before", "suffix")], axis=1)
        hashes, row, start = string_hashes(
            around, *[part.column(name).to_numpy() for name in ("place", "first", "last")],
            part.column("key").to_numpy().view(np.uint64))
        parts.append((hashes, row + begin, start))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _scan(batches):
    """Spans of strings that suffixes sorted by key share, if at least one of them is new."""
    for table in key_runs(batches, ["key"]):
        hashes, row, start = _strings_of(table)
        order = np.argsort(hashes)
        hashes, row, start = hashes[order], row[order], start[order]
        text, new = table.column("text_id").to_numpy()[row], table.column("new").to_numpy()[row]
        cuts = group_bounds(hashes)
        where = mixed(text.view(np.uint64) + start.astype(np.uint64) * _STEP)
        size = np.diff(cuts)
        if not len(size):
            continue
        differ = np.minimum.reduceat(where, cuts[:-1]) != np.maximum.reduceat(where, cuts[:-1])
        found = np.repeat(differ & np.logical_or.reduceat(new, cuts[:-1]), size)
        # The strings of one suffix overlap, so what they cover is one span.
        rows, at = np.unique(row[found], return_inverse=True)
        low, high = np.full(len(rows), 2**62), np.zeros(len(rows), np.int64)
        np.minimum.at(low, at, start[found])
        np.maximum.at(high, at, start[found])
        took = table.select(["text_id", "n_bytes"]).take(pa.array(rows)).combine_chunks()
        yield from pa.table([*took.columns, pa.array(low), pa.array(high + LENGTH)],
                            ["text_id", "n_bytes", "start", "end"]).to_batches()


def _strings(batches):
    """Each string for which suffixes stand, on a row of its own."""
    for batch in batches:
        hashes, row, start = _strings_of(pa.Table.from_batches([batch]))
        took = batch.select(["text_id", "n_bytes", "new"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *took.columns, pa.array(start)],
                                         ["string", "text_id", "n_bytes", "new", "start"])


class SuffixLevels:
    """Suffix arrays of all batches so far, each level at least twice as large as the next."""

    def __init__(self):
        self._levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch; returns the spans of repeated strings that it adds, in new and in earlier texts."""
        while len(self._levels) > 1 and self._levels[-1][0] == self._levels[-2][0]:
            (size, last), (_, other) = self._levels.pop(), self._levels.pop()
            self._levels.append((2 * size, self._sorted(other.union(last))))
            discard(last)
            discard(other)
        batch = self._sorted(suffixes)
        rows = batch.withColumn("new", F.lit(True))
        for _, level in self._levels:
            rows = rows.union(level.withColumn("new", F.lit(False)))
        self._levels.append((1, batch))
        few = rows.where("not common").repartition("key").sortWithinPartitions("key", "suffix").mapInArrow(_scan, SPAN)
        strings = rows.where("common").mapInArrow(
            _strings, "string long, text_id long, n_bytes long, new boolean, start long")
        where = F.xxhash64("text_id", "start")
        repeated = strings.groupBy("string").agg(
            F.min(where).alias("low"), F.max(where).alias("high"), F.max("new").alias("any_new")
        ).where("low <> high and any_new").select("string")
        many = strings.join(repeated, "string", "left_semi").select(
            "text_id", "n_bytes", "start", (F.col("start") + LENGTH).alias("end"))
        return stored(few.union(many), "repeated_strings")

    @staticmethod
    def _sorted(suffixes: DataFrame) -> DataFrame:
        shard = F.when(F.col("common"), F.col("text_id")).otherwise(F.col("key"))  # a common key would fill one task
        return stored(suffixes.repartition(shard).sortWithinPartitions("key", "suffix"), "suffix_array")


def _finish(batches):
    """Cut the spans out of each text."""
    for batch in text_slices(batches):
        texts = Texts(batch.column("text"))
        raw, bounds, spans = texts.raw, texts.bounds, batch.column("spans")
        begin = np.repeat(bounds[:-1], spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        change = np.zeros(len(raw) + 1, np.int32)
        np.add.at(change, np.concatenate([spans.flatten().field(0).to_numpy() + begin, texts.own[0]]), 1)
        np.add.at(change, np.concatenate([spans.flatten().field(1).to_numpy() + begin, texts.own[1]]), -1)
        for i in np.flatnonzero(batch.column("whole").to_numpy(zero_copy_only=False)):
            change[bounds[i]] += 1
            change[bounds[i + 1]] -= 1
        removed = np.cumsum(change[:-1], dtype=np.int32) > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        first = bounds[:-1][np.diff(bounds) > 0]
        begins[first] = removed[first]
        counts = [np.concatenate([[0], np.cumsum(flag)])[bounds] for flag in (removed, begins)]
        kept, at = raw[~removed].tobytes(), bounds - counts[0]
        digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(counts[0])), pa.array(np.diff(counts[1])),
             pa.array(digests, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_strings(docs: DataFrame, batches: int = 4) -> DataFrame:
    """What is left of each text without repeated strings: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Every byte goes that lies in a string of 200 bytes which also begins
    elsewhere, in this or another row; the first occurrence goes too. Strings are
    those of the UTF-8 text as given. `docs` has doc_id (integer) and text; other
    columns are ignored. There is one row per row: null and empty texts have 0
    bytes, and rows that repeat a doc_id, or a whole text, each count as texts.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    ).select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"),
             F.xxhash64("text").alias("text_id"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    texts = texts.withColumn("text_id", F.when(F.col("n_bytes") >= LENGTH, F.col("text_id")).otherwise(
        F.xxhash64("doc_id", F.lit("short"))))  # short texts match nothing; deal them evenly
    long_texts = texts.where(F.col("n_bytes") >= LENGTH)

    seeds = stored(long_texts.select("text_id", "text").mapInArrow(_seeds, "key long, text_id long"), "seeds")
    shared = seeds.groupBy("key").agg(
        F.min("text_id").alias("low"), F.max("text_id").alias("high"), (F.count("*") > COMMON).alias("common")
    ).where("low <> high").select("key", "common")
    keys = seeds.join(shared, "key").groupBy("text_id").agg(F.collect_set(F.struct("key", "common")).alias("keys"))
    classes = stored(
        long_texts.groupBy("text_id", "n_bytes").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"))
        .withColumn("salt", F.pmod(F.xxhash64("first_doc"), F.lit(SALTS))), "text_classes")
    listed = stored(classes.join(keys, "text_id").drop("copies"), "shared_seeds")
    discard(seeds)

    index, found = SuffixLevels(), []
    for number in range(batches):
        def part(df, number=number):
            return df.where(F.pmod("text_id", F.lit(batches)) == number)

        batch = part(long_texts).join(part(listed).hint("merge"), ["text_id", "n_bytes", "salt"]).where(
            F.col("doc_id").eqNullSafe(F.col("first_doc")))
        found.append(index.add(batch.select("text_id", "n_bytes", "text", "keys").mapInArrow(_suffixes, SUFFIX)))
    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    spans = spans.groupBy("text_id", "n_bytes").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    every_salt = F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))
    verdicts = classes.join(spans, ["text_id", "n_bytes"], "left").where("copies > 1 or spans is not null").select(
        "text_id", "n_bytes", (F.col("copies") > 1).alias("whole"), F.when(F.col("copies") == 1, F.col("spans")).alias("spans"),
        F.explode(F.when(F.col("copies") > 1, every_salt).otherwise(F.array("salt"))).alias("salt"))
    return texts.join(verdicts.hint("merge"), ["text_id", "n_bytes", "salt"], "left").select(
        "doc_id", "text", F.coalesce("whole", F.lit(False)).alias("whole"),
        F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
    ).mapInArrow(_finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the strings of 200 bytes that they repeat."""
    return remove_repeated_strings(read_table(spark, tables_dir, "documents"))
