"""Keep the raw confirmed table current as archive revisions land.

Each landed archive file is merged by data year. A large file may arrive as
several part files in different batches, so rows are stored per (data_year,
file_name, batch) with dynamic partition overwrite: replaying a batch rewrites
the same folder, and later parts add to earlier ones. A revision log records
the file and a digest of each part's rows, by which a part that is delivered
again is known and left out. The current table is the rows of the greatest logged file of each
year, so a newer revision replaces its year in one step (the log append), an
older one changes nothing, and arrival order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts import config
from eventmarts.operators.releases import content_hash
from eventmarts.schemas import RAW_CONFIRMED_SCHEMA
from eventmarts.sources.archive import data_year_of
from eventmarts.sources.confirmed import DETAIL_COLUMNS, load_raw_confirmed
from eventmarts.storage import FileSystem, checkpointed

DETAILS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DETAIL_COLUMNS])


def loaded_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """(data_year, file_name) of the newest file logged for each year."""
    log = f"{folder}/revisions"
    if not FileSystem(spark, folder).exists(log):
        return spark.createDataFrame([], "data_year int, file_name string")
    return spark.read.parquet(log).groupBy("data_year").agg(F.max("file_name").alias("file_name"))


def new_parts(batch: DataFrame, folder: str) -> DataFrame:
    """(file_name, landed_part, digest) of each part of an archive file that was not merged before.

    The digest sums up hashes of the part's rows, so it does not depend on their
    order. Of equal parts in one batch the first counts.
    """
    spark = batch.sparkSession
    rows = F.sum(content_hash(list(DETAIL_COLUMNS)).cast("decimal(38,0)")).cast("string")
    parts = batch.groupBy("file_name", "landed_part").agg(F.concat_ws(":", F.count("*"), rows).alias("digest"))
    parts = parts.groupBy("file_name", "digest").agg(F.min("landed_part").alias("landed_part"))
    if FileSystem(spark, folder).exists(f"{folder}/revisions"):
        parts = parts.join(spark.read.parquet(f"{folder}/revisions"), ["file_name", "digest"], "left_anti")
    return parts


def merge_batch(batch: DataFrame, folder: str, batch_id: int, as_of_year: int = config.AS_OF_YEAR) -> None:
    """Merge the archive files, or parts of them, in one batch into the raw table by data year.

    `landed_part` names the delivered file that a row came in.
    """
    spark = batch.sparkSession
    parts = checkpointed(new_parts(batch, folder))
    batch = batch.join(F.broadcast(parts), ["file_name", "landed_part"], "left_semi")  # a few names, many rows each
    files = parts.select("file_name").distinct().select(data_year_of("file_name").alias("data_year"), "file_name")
    newest = files.groupBy("data_year").agg(F.max("file_name").alias("file_name"))
    current = loaded_revisions(spark, folder).withColumnRenamed("file_name", "loaded")
    newer = [
        r["file_name"] for r in newest.join(current, "data_year", "left")
        .where(F.col("loaded").isNull() | (F.col("file_name") >= F.col("loaded"))).collect()
    ]  # at most one row per data year
    if not newer:
        return
    rows = load_raw_confirmed(batch.where(F.col("file_name").isin(*newer)), as_of_year,
                              newest_only=False, provenance=True).withColumn("batch", F.lit(batch_id))
    (
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("data_year", "file_name", "batch").parquet(f"{folder}/rows")
    )
    parts.where(F.col("file_name").isin(*newer)).select(
        data_year_of("file_name").alias("data_year"), "file_name", "digest",
    ).write.mode("append").parquet(f"{folder}/revisions")


def current_raw_confirmed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw confirmed rows of each year's newest merged revision."""
    if not FileSystem(spark, folder).exists(f"{folder}/rows"):
        empty = spark.createDataFrame([], DETAILS_SCHEMA)
        return load_raw_confirmed(empty, newest_only=False, provenance=True)
    rows = spark.read.schema(RAW_CONFIRMED_SCHEMA).parquet(f"{folder}/rows").select(*RAW_CONFIRMED_SCHEMA.names)
    return rows.join(F.broadcast(loaded_revisions(spark, folder)), ["data_year", "file_name"], "left_semi")


def merge_confirmed_revisions(spark: SparkSession, landing: str, folder: str,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Stream landed archive files into the raw table and return its current rows."""
    stream = spark.readStream.schema(DETAILS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        landing).select("*", F.col("_metadata.file_path").alias("landed_part"))
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, folder, batch_id))
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_raw_confirmed(spark, folder).select(
        "event_id", "state", "occurred_at", "property_damage_usd", "crop_damage_usd", "data_year", "file_name",
    )
