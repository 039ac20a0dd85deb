"""Versioned, gated publication and its read-back audit.

Each publication is written to its own version folder. It becomes current
only when a release marker naming it is created in `<folder>/_releases`;
readers take the greatest marker. Creating one file is the single switch,
so readers see the old or the new version, never a mix, and a failure at
any earlier point leaves the last good version current.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.publish.shards import ShardBudgetExceeded, write_coverage_index, write_year_shards
from eventmarts.quality.report import CHECK_NAMES
from eventmarts.storage import FileSystem

RELEASE_SCHEMA = "status string, version string, shard_count int, event_count bigint, failed_checks array<string>"
INDEX_KEYS = ("schemaVersion", "sourceMode", "generatedAt", "sourceCoverage", "eventCoverage", "eventYearIndex")


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Folder of the current version, or None before the first release."""
    fs = FileSystem(spark, folder)
    markers = [n for n in fs.list_names(f"{folder}/_releases") if not n.startswith((".", "_"))]
    if not markers:
        return None
    return f"{folder}/versions/{max(markers).split('__', 1)[1]}"


def publish_version(fact: DataFrame, folder: str, max_bytes: int | None = config.MAX_SHARD_BYTES,
                    generated_at: str = config.GENERATED_AT, set_aside: DataFrame | None = None) -> DataFrame:
    """Write shards and index as a new version and make it current, without any check of the data.

    Events in `set_aside` are stored with the version but not published.
    """
    spark = fact.sparkSession
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"v{stamp}-{uuid.uuid4().hex[:8]}"
    target = f"{folder}/versions/{version}"
    shards = write_year_shards(fact, target, max_bytes)
    write_coverage_index(fact, target, generated_at)
    if set_aside is not None:
        set_aside.write.parquet(f"{target}/set_aside")
    totals = shards.agg(F.count(F.lit(1)).alias("n"), F.sum("event_count").alias("e")).collect()[0]
    fs = FileSystem(spark, folder)
    fs.mkdirs(f"{folder}/_releases")
    fs.write_text(f"{folder}/_releases/{stamp}__{version}", version)
    return spark.createDataFrame(
        [("published", version, int(totals["n"]), int(totals["e"] or 0), [])], RELEASE_SCHEMA,
    )


def gated_publish(fact: DataFrame, quality_report: DataFrame, folder: str,
                  max_bytes: int | None = config.MAX_SHARD_BYTES,
                  generated_at: str = config.GENERATED_AT) -> DataFrame:
    """Publish shards and index from a fully checked fact, switching versions atomically.

    The report must hold every declared check, and each must have passed; a
    missing one counts as failed. Otherwise, or when an event is over the shard
    budget, nothing becomes current and the result is 'refused'.
    """
    spark = fact.sparkSession
    passed = {r["check_name"] for r in quality_report.where("status = 'pass'").collect()}
    broken = {r["check_name"] for r in quality_report.where("not status <=> 'pass'").collect()}
    failed = sorted(broken | (set(CHECK_NAMES) - passed))
    if not failed:
        try:
            return publish_version(fact, folder, max_bytes, generated_at)
        except ShardBudgetExceeded:
            pass  # the result says that nothing was published
    return spark.createDataFrame([("refused", None, 0, 0, failed)], RELEASE_SCHEMA)


def audit_publication(spark: SparkSession, folder: str, max_bytes: int = config.MAX_SHARD_BYTES) -> DataFrame:
    """Read the current publication back and list every structural problem.

    One row per problem (rule, file, event_key); an empty result passes.
    Each document is read whole, which the shard budget keeps small;
    publications without a budget are read line by line.
    """
    schema = "rule string, file string, event_key string"
    version = current_version(spark, folder)
    if version is None:
        rules = ("index_version", "index_keys", "no_shards", "no_events")
        return spark.createDataFrame([(rule, None, None) for rule in rules], schema)
    fs = FileSystem(spark, folder)
    has_index = fs.exists(f"{version}/index.json")
    text = spark.read.text(f"{version}/index.json", wholetext=True) if has_index else spark.createDataFrame(
        [(None,)], "value string")
    index = text.select(
        F.json_object_keys("value").alias("keys"),
        F.get_json_object("value", "$.schemaVersion").alias("version"),
        F.from_json("value", "eventYearIndex array<struct<year:int,count:bigint>>").alias("doc"),
    )
    no_row = [F.lit(None).cast("string").alias("file"), F.lit(None).cast("string").alias("event_key")]
    index_rules = index.select(
        F.explode(F.array_compact(F.array(
            F.when(~F.col("version").eqNullSafe(config.SCHEMA_VERSION), F.lit("index_version")),
            F.when(F.size(F.array_except(F.array(*[F.lit(k) for k in INDEX_KEYS]),
                                         F.coalesce("keys", F.array().cast("array<string>")))) > 0,
                   F.lit("index_keys")),
        ))).alias("rule"),
        *no_row,
    )
    names = fs.list_names(f"{version}/events")
    event_schema = "eventKey string, occurredAt string"
    if any(n.endswith(".json") for n in names):
        shard_files = spark.read.text(f"{version}/events/*.json", wholetext=True).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("size"),
            F.get_json_object("value", "$.schemaVersion").alias("version"),
            F.from_json("value", f"events array<struct<{event_schema.replace(' string', ':string')}>>").alias("doc"),
        )
        events = shard_files.select("file", F.explode("doc.events").alias("e"))
        shard_rules = shard_files.select(
            F.explode(F.array_compact(F.array(
                F.when(F.col("size") > max_bytes, F.lit("shard_size")),
                F.when(~F.col("version").eqNullSafe(config.SCHEMA_VERSION), F.lit("shard_version")),
            ))).alias("rule"),
            "file", F.lit(None).cast("string").alias("event_key"),
        )
    elif any(n.startswith("year=") for n in names):  # JSON Lines: no envelopes and no budget
        events = spark.read.text(f"{version}/events").select(
            F.col("_metadata.file_path").alias("file"), F.from_json("value", event_schema).alias("e"))
        shard_rules = spark.createDataFrame([], schema)
    else:
        events = spark.createDataFrame([], f"file string, e struct<{event_schema.replace(' string', ':string')}>")
        shard_rules = spark.createDataFrame([("no_shards", None, None)], schema)
    event_rules = events.select(
        F.explode(F.array_compact(F.array(
            F.when(F.coalesce(F.col("e.eventKey"), F.lit("")) == "", F.lit("event_key")),
            F.when(~F.coalesce(F.col("e.occurredAt").rlike(r"(Z|[+-]\d{2}:\d{2})\z"), F.lit(False)), F.lit("offset")),
        ))).alias("rule"),
        "file", F.col("e.eventKey").alias("event_key"),
    )
    event_total = events.agg(F.count(F.lit(1))).scalar()
    index_total = index.select(
        F.aggregate("doc.eventYearIndex", F.lit(0).cast("long"), lambda acc, y: acc + y["count"]).alias("m"),
    ).agg(F.sum("m")).scalar()
    whole = spark.range(1).select(
        F.explode(F.array_compact(F.array(
            F.when(F.coalesce(index_total, F.lit(0)) == 0, F.lit("no_events")),
            F.when(F.lit(has_index) & ~event_total.eqNullSafe(index_total), F.lit("index_counts")),
        ))).alias("rule"),
        *no_row,
    )
    return index_rules.unionByName(shard_rules).unionByName(event_rules).unionByName(whole)
