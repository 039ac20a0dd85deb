"""Publication of the sound events of a fact; faulty ones are set aside with their reasons.

The gate refuses a whole fact for one bad row. Here each event is judged by
itself: all rows of an event go together, either into the published documents
or into the `set_aside` table of the same version, so both become current in one
step and no event is in both.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.operators.releases import content_hash
from eventmarts.publish.release import publish_version
from eventmarts.quality.checks import domain_rules, negative_rules, null_rules
from eventmarts.storage import new_run_folder

REQUIRED = ("event_id", "occurred_at", "occurred_at_utc", "occurred_at_utc_offset", "state")


def event_faults(fact: DataFrame) -> DataFrame:
    """(event_key, reasons, row_count) for each event with a fault.

    Reasons: 'conflict' (its rows are not all equal), 'domain' (a value that
    cannot be), 'non_negative' (casualties below zero) and 'not_null' (a required
    value is missing). Equal repeated rows are no fault.
    """
    def broken(rules: list[tuple[str, Column]]) -> Column:
        return F.bool_or(reduce(or_, [F.coalesce(predicate, F.lit(False)) for _, predicate in rules]))

    rows = fact.withColumn("_content", content_hash(fact.columns))
    judged = rows.groupBy("event_key").agg(
        F.count("*").alias("row_count"),
        (F.min("_content") != F.max("_content")).alias("conflict"),
        broken(domain_rules()).alias("domain"),
        broken(negative_rules(("injuries", "fatalities"))).alias("non_negative"),
        broken(null_rules(REQUIRED)).alias("not_null"),
    )
    reasons = F.array_compact(F.array(*[
        F.when(F.col(name), F.lit(name)) for name in ("conflict", "domain", "non_negative", "not_null")]))
    return judged.select("event_key", reasons.alias("reasons"), "row_count").where(F.size("reasons") > 0)


def publish_with_quarantine(fact: DataFrame, folder: str, max_bytes: int | None = config.MAX_SHARD_BYTES,
                            generated_at: str = config.GENERATED_AT) -> DataFrame:
    """Publish every sound event once and set the others aside; returns the latter as in event_faults.

    `fact` is read twice, so pass a stored one. When anything fails, the previous
    version stays current.
    """
    spark = fact.sparkSession
    work = new_run_folder(spark, "judged")
    faults = event_faults(fact).select(F.col("event_key").alias("_key"), "reasons")
    fact.join(faults, F.col("event_key").eqNullSafe(F.col("_key")), "left").drop("_key").write.parquet(f"{work}/events")
    judged = spark.read.parquet(f"{work}/events")
    judged.where("reasons is null").drop("reasons").dropDuplicates(["event_key"]).write.parquet(f"{work}/sound")
    release = publish_version(spark.read.parquet(f"{work}/sound"), folder, max_bytes, generated_at,
                              set_aside=judged.where("reasons is not null")).first()
    return spark.read.parquet(f"{folder}/versions/{release['version']}/set_aside").groupBy("event_key", "reasons").agg(
        F.count("*").alias("row_count"))
