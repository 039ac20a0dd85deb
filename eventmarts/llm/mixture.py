"""Mix sources to target weights by weighted fair queueing.

The documents of each source stand in a shuffled queue. A document's virtual
finish time is what its source has sent up to its end, divided by the source's
target. Sorted by that time, every prefix of the global queue holds the sources
in their target shares, and the mix is the prefix that fills the budget.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.common import WORD, stored
from eventmarts.storage import read_table


def running_total(df: DataFrame, order: list[Column], value: str, total: str) -> DataFrame:
    """Add the running total of a long column over all rows in an order, this row included.

    The rows are range-partitioned and summed within partitions; the totals of
    earlier partitions, one number for each, are added afterwards.
    """
    columns = df.columns

    def add(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums = np.cumsum(batch.column(value).to_numpy()) + before
            before = int(sums[-1]) if len(sums) else before
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(sums), pa.int64()), pa.array(sums, pa.int64())],
                [*columns, "_part", total])

    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*df.dtypes, ("_part", "long"), (total, "long")])
    rows = stored(ranges.mapInArrow(add, schema), total)
    parts = sorted(rows.groupBy("_part").agg(F.max(total)).collect())
    before = np.concatenate([[0], np.cumsum([p[1] for p in parts])]).tolist()
    offsets = df.sparkSession.createDataFrame(
        [(p[0], b) for p, b in zip(parts, before)], "_part long, _before long")
    return rows.join(F.broadcast(offsets), "_part").withColumn(total, F.col(total) + F.col("_before")).select(
        *columns, total)


def share_targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Give each source its target: its share of all sizes by weight, at most `repeats` times its own size.

    `sources` has source_size and weight. What capped sources leave is shared
    among the others by weight until no target is above its cap.
    """
    level = 0.0
    while True:
        full = repeats * F.col("source_size") <= level * F.col("weight")
        row = sources.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, repeats * F.col("source_size"))).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not row["weight"]:
            break
        higher = (row["all"] - (row["used"] or 0)) / row["weight"]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn(
        "target", F.least(repeats * F.col("source_size"), F.lit(level) * F.col("weight")).cast("double"))


def _order_key(seed: int) -> Column:
    """A document's place in the shuffled queue of its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def queue_documents(docs: DataFrame, weights: list[float], repeats: int, seed: int) -> tuple[DataFrame, float]:
    """Documents with their sources' queues, and the virtual time at which the budget is full.

    The rows have doc_id, source, key, size, source_size, target and sent (what
    the source has sent in one pass, this document included). A document's n-th
    copy finishes at ((n - 1) * source_size + sent) / target.
    """
    sized = stored(docs.select(
        "doc_id", "source", _order_key(seed).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    by_name = [F.col("source").asc_nulls_last()]
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1).cast("long"))
    ranked = running_total(sums, by_name, "one", "rank")
    ranked = running_total(ranked, by_name, "source_size", "source_end")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    sources = stored(share_targets(ranked.withColumn("weight", weight), repeats), "targets")
    queued = running_total(sized, [*by_name, F.col("key"), F.col("doc_id")], "size", "sent")
    own = sources.select(F.col("source").alias("_source"), "source_size", "target", "source_end")
    queued = stored(
        queued.join(own, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("sent", F.col("sent") - F.col("source_end") + F.col("source_size"))
        .drop("_source", "source_end"), "queues")
    copies = queued.where("size > 0").select(
        "size", "key", F.explode(F.array(*[_finish(n).alias("finish") for n in range(repeats)])).alias("finish"))
    budget = sized.agg(F.sum("size")).first()[0] or 0
    line = running_total(copies, [F.col("finish"), F.col("key"), F.col("size")], "size", "line")
    return queued, line.where(F.col("line") <= budget).agg(F.max("finish")).first()[0] or 0.0


def _finish(earlier_copies: int) -> Column:
    """When a document's next copy is sent; null if its source has no words."""
    return F.try_divide(earlier_copies * F.col("source_size") + F.col("sent"), F.col("target"))


def _copies(full_at: float, repeats: int) -> Column:
    return sum((F.coalesce(_finish(n) <= full_at, F.lit(False)).cast("long") for n in range(repeats)), F.lit(0))


def mix_sizes(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, seed: int = 0,
) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken (all in words).

    Sources in code-point order, null last, have the given weights in turn. The
    mix is as large as the input. A source may be repeated up to `repeats`
    times. `docs` has doc_id, source and text. Texts without words, null ones
    included, have size 0 and nothing is taken of them. Reruns agree.
    """
    queued, full_at = queue_documents(docs, list(weights), repeats, seed)
    return queued.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(full_at, repeats)).alias("taken"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mixed documents themselves: each as often as the mix takes it, with all columns.

    In its source's queue each pass of the mix ends at one document, so a row's
    copies follow from its place in the queue; texts are not shuffled.
    """
    queued, full_at = queue_documents(docs, list(weights), repeats, seed)
    ends = queued.groupBy(F.col("source").alias("queue")).agg(F.array(*[
        F.max(F.when(_finish(n) <= full_at, F.col("key"))) for n in range(repeats)]).alias("ends"))
    times = F.aggregate("ends", F.lit(0), lambda n, end: n + F.coalesce(F.col("place") <= end, F.lit(False)).cast("int"))
    rows = docs.select(F.struct("*").alias("row"), "source", _order_key(seed).alias("place"))
    return (
        rows.join(ends, F.col("source").eqNullSafe(F.col("queue"))).withColumn("times", times).where("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
    )


def mix_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes, with sources weighted 5, 2, 1 in turn."""
    return mix_sizes(read_table(spark, tables_dir, "documents"))
