"""Publication order: a position for every event within its local year.

A window partitioned by year would put a whole year, however large, in one
task. Instead the events are range-partitioned on the full sort key, so a
large year is split across many tasks, sorted within each partition, and
numbered from a small table of per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.storage import checkpointed


def number_within_groups(df: DataFrame, group: str, order: list[Column], out: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add `out`: 1-based position of each row within `group`, in `order`.

    Rows equal in every sort key take consecutive positions in any order.
    Steps: range-partition and sort on (group, order); tag rows with an id
    that increases along each partition; cut the lineage so ids are stable
    on recomputation; count rows per (partition, group); turn the counts
    into offsets with a running sum over that small table, which has at most
    partitions + groups rows because each partition holds a contiguous run
    of groups; join the offsets back.
    """
    key = [F.col(group).asc_nulls_last(), *order]
    spread = df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key)
    tagged = checkpointed(
        spread.sortWithinPartitions(*key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    o = F.broadcast(offsets.select(
        F.col("_part").alias("_o_part"), F.col(group).alias("_o_group"), "_first", "_before",
    ))
    joined = tagged.join(o, (F.col("_part") == F.col("_o_part")) & F.col(group).eqNullSafe(F.col("_o_group")))
    return joined.withColumn(out, F.col("_row") - F.col("_first") + F.col("_before") + 1).drop(
        "_part", "_row", "_o_part", "_o_group", "_first", "_before",
    )


def total_before(df: DataFrame, group: str, order: list[Column], weight: str, out: str) -> DataFrame:
    """Add `out`: the sum of `weight` over the rows of `group` that come before each row in `order`.

    Like number_within_groups: each partition sums its own rows, and a small
    table of sums per partition says what came before.
    """
    key = [F.col(group).asc_nulls_last(), *order]
    tagged = checkpointed(
        df.repartitionByRange(*key).sortWithinPartitions(*key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    sums = tagged.groupBy(F.col("_part").alias("_o_part"), F.col(group).alias("_o_group")).agg(F.sum(weight).alias("_sum"))
    earlier_parts = Window.partitionBy("_o_group").orderBy("_o_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(sums.select("_o_part", "_o_group", F.coalesce(F.sum("_sum").over(earlier_parts), F.lit(0)).alias("_before")))
    earlier_rows = Window.partitionBy("_part", group).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_within", F.coalesce(F.sum(weight).over(earlier_rows), F.lit(0)))
    joined = within.join(offsets, (F.col("_part") == F.col("_o_part")) & F.col(group).eqNullSafe(F.col("_o_group")))
    return joined.withColumn(out, F.col("_before") + F.col("_within")).drop(
        "_part", "_row", "_o_part", "_o_group", "_before", "_within")


def order_for_publication(fact: DataFrame) -> DataFrame:
    """year, position and event_key of every event, newest UTC instant first within a year."""
    events = fact.select(F.year("occurred_at").alias("year"), "occurred_at_utc", "event_key")
    order = [F.col("occurred_at_utc").desc_nulls_last(), F.col("event_key").asc_nulls_last()]
    return number_within_groups(events, "year", order).select("year", "position", "event_key")
