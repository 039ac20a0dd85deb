"""Exact similarity join of documents on the Jaccard index of their word shingles.

The join multiplies the sparse matrix of documents by shingles with its own
transpose, in blocks, and reads which pairs overlap enough:

1. Documents with the same shingle set become one class.
2. The shingle space is cut into parts, a few more than the shingles in which
   two sets of these sizes may differ. Sets that overlap enough are then equal
   in at least one part, so only classes that share a whole part are kept.
3. Classes that share a part are compared by short outlines of their sets, which
   differ in no more places than the sets. So documents with a passage in common
   do not chain into groups that grow with the table.
4. What this connects is cut into blocks of bounded size. Each block's product
   accumulates the true overlap counts of the pairs that set sizes allow.

A group of many similar documents is never expanded into all its pairs: every
step passes on just enough links to keep its groups connected.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmarts.llm.common import group_bounds, key_runs, stored
from eventmarts.llm.graph import connected_components
from eventmarts.llm.hashing import mixed, shingles
from eventmarts.storage import read_table


def set_key(hashes: np.ndarray) -> tuple[bytes, int]:
    """A key of a shingle set, and the number that names it in links."""
    digest = xxhash.xxh3_128_digest(hashes.tobytes())
    return digest, int.from_bytes(digest[:8], "little", signed=True)


def outline(hashes: np.ndarray) -> bytes:
    """One bit for each of about as many buckets as there are shingles: whether it holds an odd number of them.

    A shingle that only one of two sets has changes one bit, so outlines differ in
    at most as many bits as the sets in shingles. The number of buckets is a power
    of two; folding an outline in half gives that of half as many buckets.
    """
    buckets = max(64, 1 << (len(hashes) - 1).bit_length())
    counts = np.bincount((hashes & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits(counts & 1 == 1, bitorder="little").tobytes()


def shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    """Each document's shingle set in short: doc_id, text_key (the text's hash), size, set_key, node, outline."""

    def describe(batches):
        for batch in batches:
            found = [shingles(text.as_py(), n) for text in batch.column("text")]
            keys = [set_key(s) for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in found], pa.int64()),
                 pa.array([k for k, _ in keys], pa.binary()), pa.array([k for _, k in keys], pa.int64()),
                 pa.array([outline(s) for s in found], pa.binary())],
                ["doc_id", "text_key", "size", "set_key", "node", "outline"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        describe, "doc_id long, text_key long, size long, set_key binary, node long, outline binary")


class Parts:
    """Keys of the parts into which sets are cut, such that sets that overlap enough share a key.

    Set sizes fall into bands so that two sets which overlap enough lie in the
    same or in neighbouring bands. Each set is cut as for its own band and as for
    the next one. A band's number of parts exceeds the shingles in which two of
    its sets may differ by `spare`; a set with that many empty parts gives keys to
    these as well, so no pair is missed.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.bands = [1]

    def _band(self, k: int) -> tuple[int, int]:
        while len(self.bands) < k + 2:
            self.bands.append(self.bands[-1] * 100 // self.percent + 1)
        largest = self.bands[k + 1] - 1
        differ = 2 * largest * (100 - self.percent) // (100 + self.percent)
        spare = 4 + math.ceil(3 * differ * math.exp(-self.bands[k] / (differ + 1)))
        return differ + spare, spare

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        if not len(hashes):
            return np.zeros(0, np.uint64)
        while self.bands[-1] <= len(hashes):
            self._band(len(self.bands))
        own = bisect.bisect_right(self.bands, len(hashes)) - 1
        spread = mixed(hashes)
        return np.concatenate([self._cut(hashes, spread, *self._band(k)) for k in (own, own + 1)])

    @staticmethod
    def _cut(hashes: np.ndarray, spread: np.ndarray, parts: int, spare: int) -> np.ndarray:
        part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = group_bounds(part)[:-1]
        sums = np.add.reduceat(spread, starts)
        names = part[starts]
        if parts - len(names) >= spare:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), names)
            names, sums = np.concatenate([names, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
        return mixed(sums + mixed(names * np.uint64(0x10000001) + np.uint64(parts)))


def sharing_groups(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Groups of classes that share a part: shared, node.

    Near copies share many parts, and the same classes again and again. Groups
    with equal first and last members, by number and by hash, are therefore one.
    """

    def cut(batches):
        parts, seen = Parts(percent), set()
        for batch in batches:
            for i in range(0, len(batch), 500):
                keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for text in batch.column("text")[i : i + 500]:
                    found = shingles(text.as_py(), n)
                    node = set_key(found)[1]
                    if node not in seen:
                        seen.add(node)
                        keys.append(parts.keys(found))
                        nodes.append(np.full(len(keys[-1]), node))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["part", "node"])

    part = Window.partitionBy("part")
    ends = [f(c).over(part) for f in (F.min, F.max) for c in ("node", "hash")]
    return (
        docs.select("text").mapInArrow(cut, "part long, node long").withColumn("hash", F.xxhash64("node"))
        .select("node", *[end.alias(f"end{i}") for i, end in enumerate(ends)]).where("end0 <> end2")
        .select(F.xxhash64("end0", "end1", "end2", "end3").alias("shared"), "node").distinct()
    )


def alike_links(sizes: np.ndarray, outlines: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that keep those sets connected whose outlines allow enough overlap; `sizes` ascend.

    A set that has been reached is not compared again with those reached before.
    """
    starts = group_bounds(np.array([len(o) for o in outlines]))
    tables = [np.frombuffer(b"".join(outlines[i:j]), np.uint64).reshape(j - i, -1) for i, j in zip(starts[:-1], starts[1:])]
    least = np.searchsorted(sizes, -(-sizes * percent // 100))
    most = np.searchsorted(sizes, sizes * 100 // percent, "right")

    def folded(rows: np.ndarray, width: int) -> np.ndarray:
        return rows if rows.shape[1] == width else np.bitwise_xor.reduce(rows.reshape(len(rows), -1, width), axis=1)

    links: list[tuple[int, int]] = []
    unseen, reached = np.ones(len(sizes), bool), []
    for first in range(len(sizes)):
        if unseen[first]:
            unseen[first] = False
            reached.append(first)
        while reached:
            row = reached.pop()
            at = bisect.bisect_right(starts, row) - 1
            own = tables[at][row - starts[at]][None]
            for start, end, table in zip(starts[:-1], starts[1:], tables):
                low, high = max(start, least[row]), min(end, most[row])
                others = np.flatnonzero(unseen[low:high]) + low if low < high else ()
                if not len(others):
                    continue
                width = min(own.shape[1], table.shape[1])
                differ = np.bitwise_count(folded(table[others - start], width) ^ folded(own, width)).sum(axis=1, dtype=np.int64)
                found = others[(100 + percent) * differ <= (100 - percent) * (sizes[row] + sizes[others])].tolist()
                links += [(row, other) for other in found]
                reached += found
                unseen[found] = False
    return links


def possible_links(docs: DataFrame, classes: DataFrame, n: int, percent: int, block_sets: int = 10_000) -> DataFrame:
    """Links between classes that share a part and whose outlines allow enough overlap: a, b.

    A group of more than `block_sets` classes is cut into stripes, and each pair
    of stripes is compared.
    """

    def link(batches):
        for table in key_runs(batches, block):
            starts = group_bounds(*[table.column(k).to_numpy() for k in block])
            sizes, nodes = table.column("size").to_numpy(), table.column("node").to_numpy()
            outlines, pairs = table.column("outline").to_pylist(), []
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                pairs += [(start + i, start + j) for i, j in alike_links(sizes[start:end], outlines[start:end], percent)]
            if pairs:
                found = nodes[np.array(pairs)]
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    block = ["shared", "first", "second"]
    stripes = F.ceil(F.count("*").over(Window.partitionBy("shared")) / block_sets)
    rows = (
        sharing_groups(docs, n, percent).withColumn("stripes", stripes)
        .join(classes.select("node", "size", "outline").hint("merge"), "node")  # grows with docs
        .withColumn("stripe", F.pmod(F.xxhash64("node"), "stripes"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stripes") - 1)))
        .select("shared", F.least("stripe", "other").alias("first"), F.greatest("stripe", "other").alias("second"),
                "node", "size", "outline")
    )
    return rows.repartition(*block).sortWithinPartitions(*block, "size").mapInArrow(link, "a long, b long")


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that keep those sets connected which overlap enough, found without visiting all pairs.

    A set's row of the product is accumulated from its shingles' postings, and
    pairs below the overlap that their sizes demand are discarded. A set that
    has been reached leaves the postings, so a group of similar sets costs
    little more than one row.
    """
    sizes = np.array([len(s) for s in sets])
    columns, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.cumsum(sizes) - sizes

    def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())

    links: list[tuple[int, int]] = []
    reached: list[int] = []
    left = np.argsort(sizes, kind="stable")
    while len(left):
        cells = codes[ranges(begins[left], sizes[left])]
        postings = np.repeat(np.arange(len(left)), sizes[left])[np.argsort(cells, kind="stable")]
        counts = np.bincount(cells, minlength=len(columns))
        first = np.cumsum(counts) - counts
        unseen, held, remaining, after = np.ones(len(left), bool), sizes[left], len(left), 0
        while 2 * remaining > len(left) or remaining and not reached:
            if not reached:
                after += int(unseen[after:].argmax())
                unseen[after] = False
                remaining -= 1
                reached.append(int(left[after]))
            row = reached.pop()
            own = codes[begins[row] : begins[row] + sizes[row]]
            overlap = np.bincount(postings[ranges(first[own], counts[own])], minlength=len(left))
            found = np.flatnonzero(unseen & ((100 + percent) * overlap >= percent * (sizes[row] + held)))
            links += [(row, other) for other in left[found].tolist()]
            reached += left[found].tolist()
            unseen[found] = False
            remaining -= len(found)
        left = left[unseen]
    return links


def _true_links(n: int, percent: int):
    """For rows sorted by block: links that keep connected what does overlap enough, from the block's product."""

    def link(batches):
        for table in key_runs(batches, ["component", "band", "first", "second"]):
            keys = [table.column(k).to_numpy() for k in ("component", "band", "first", "second")]
            starts = group_bounds(*keys)
            nodes, texts = table.column("node").to_pylist(), table.column("text")
            pairs = []
            for start, end in zip(starts[:-1], starts[1:]):
                sets: dict[int, np.ndarray] = {}
                for node, text in zip(nodes[start:end], texts.slice(start, end - start)):
                    if node not in sets:
                        found = shingles(text.as_py(), n)
                        if set_key(found)[1] == node:  # rows that repeat a doc_id may have another text
                            sets[node] = found
                if len(sets) > 1:
                    own = list(sets)
                    pairs += [(own[i], own[j]) for i, j in spanning_links(list(sets.values()), percent)]
            if pairs:
                found = np.array(pairs)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return link


BLOCKS = "array<struct<band: long, stripes: long>>"


def _with_blocks(members: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """In which blocks of the product each member of a group takes part: component, node, doc_id, blocks.

    A group of up to `block_shingles` shingles is one block. A larger one is cut
    into bands of set size, such that sets which may overlap enough lie in the
    same or in neighbouring bands; each set goes to its own band and the next. A
    band that is still larger is cut into stripes, and each pair of stripes is a
    block.
    """
    ratio = math.log(100 / percent) + 1e-9 if percent < 100 else 1e-9
    band = F.floor(F.log("size") / ratio)
    total = members.groupBy("component").agg(F.sum("size").alias("total"))
    placed = members.join(total, "component").withColumn("band", F.explode(
        F.when(F.col("total") > block_shingles, F.array(band, band + 1)).otherwise(F.array(F.lit(0).cast("long")))))
    stripes = placed.groupBy("component", "band").agg(F.ceil(F.sum("size") / block_shingles).alias("stripes"))
    return placed.join(stripes, ["component", "band"]).groupBy("component", "node", "doc_id").agg(
        F.collect_list(F.struct("band", "stripes")).cast(BLOCKS).alias("blocks"))


def _links(docs: DataFrame, classes: DataFrame, n: int, percent: int, block_shingles: int) -> DataFrame:
    """Links between classes whose shingle sets overlap enough."""
    groups = connected_components(possible_links(docs, classes, n, percent))
    members = groups.join(classes.select("node", "size", F.col("first_doc").alias("doc_id")), "node")
    members = stored(_with_blocks(members, percent, block_shingles), "members")
    # Texts are sent, not their shingle sets, which are larger and cannot be compressed.
    rows = (
        docs.select(F.col("doc_id").cast("long"), "text").join(members.hint("merge"), "doc_id")  # grows with docs
        .select("component", "node", "text", F.inline("blocks"))
        .withColumn("stripe", F.pmod(F.xxhash64("node"), "stripes"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stripes") - 1)))
        .select("component", "band", F.least("stripe", "other").alias("first"),
                F.greatest("stripe", "other").alias("second"), "node", "text")
    )
    block = ["component", "band", "first", "second"]
    return rows.repartition(*block).sortWithinPartitions(*block).mapInArrow(_true_links(n, percent), "a long, b long")


def _grouped_rows(docs: DataFrame, n: int, percent: int, block_shingles: int = 4_000_000) -> DataFrame:
    """The group of each row: doc_id, text_key, n_shingles, component_id."""
    sets = stored(shingle_sets(docs, n), "shingle_sets")
    classes = stored(
        sets.where("size > 0").groupBy("set_key", "node", "size", "outline").agg(F.min("doc_id").alias("first_doc")), "classes")
    groups = connected_components(_links(docs, classes, n, percent, block_shingles))
    grouped = classes.select("set_key", "node", "first_doc").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = stored(grouped.join(lowest, "component").select("set_key", "component_id"), "named")
    return sets.select("doc_id", "text_key", "size", "set_key").join(named, "set_key", "left").select(
        "doc_id", "text_key", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def overlap_groups(
    docs: DataFrame, n: int = 3, percent: int = 90, block_shingles: int = 4_000_000,
) -> DataFrame:
    """Groups of documents linked by overlapping shingle sets: doc_id, n_shingles, component_id.

    Two documents link when their sets of `n`-word shingles have a Jaccard index
    of `percent` / 100 or more; `component_id` is the smallest doc_id that links
    lead to. `docs` has doc_id (integer) and text; other columns are ignored.
    The result has one row per row. Null, empty and blank texts have no
    shingles and link with nothing. Rows that repeat a doc_id each take part
    with their own text. A set that only rows without a doc_id have links with
    its copies alone.
    """
    return _grouped_rows(docs, n, percent, block_shingles).drop("text_key")


def keep_one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near copies: of each linked group, the row with the smallest doc_id stays.

    Rows that repeat both doc_id and text count as copies too. Rows that share a
    doc_id but not the text are judged each by its own text; those of a group's
    smallest doc_id all stay. All columns of `docs` are kept.
    """
    copies = _grouped_rows(docs, n, percent).where("component_id <> doc_id").select("doc_id", "text_key").distinct()
    same = Window.partitionBy("doc_id", "text_key").orderBy("text_key")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    return (
        rows.join(copies, ["doc_id", "text_key"], "left_anti")
        .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")
    )


def overlap_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, Jaccard index of 0.9 or more."""
    return overlap_groups(read_table(spark, tables_dir, "documents"))
