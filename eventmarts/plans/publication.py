"""Publication jobs: shards, index, gated release and audit over a stored build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmarts import config
from eventmarts.plans.build import build_marts, stored_fact
from eventmarts.publish.quarantine import publish_with_quarantine
from eventmarts.publish.release import gated_publish
from eventmarts.publish.shards import write_coverage_index, write_year_shards
from eventmarts.storage import new_run_folder, work_root


def write_year_shards_job(spark: SparkSession, tables_dir: str,
                          max_bytes: int | None = config.MAX_SHARD_BYTES) -> DataFrame:
    """Write one JSON document per local year of the fact; sizes and counts per year."""
    folder = new_run_folder(spark, "shards")
    *_, fact = stored_fact(spark, tables_dir, f"{folder}/build")
    return write_year_shards(fact, folder, max_bytes)


def write_coverage_index_job(spark: SparkSession, tables_dir: str,
                             generated_at: str = config.GENERATED_AT) -> DataFrame:
    """Write the publication index of the fact and return it."""
    folder = new_run_folder(spark, "index")
    *_, fact = stored_fact(spark, tables_dir, f"{folder}/build")
    return write_coverage_index(fact, folder, generated_at)


def publication_folder(spark: SparkSession) -> str:
    """The standing publication folder under the shared work folder."""
    return f"{work_root(spark)}/eventmarts/publication"


def gated_publish_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Build and check, then publish a new version only if every check passes."""
    build = build_marts(spark, tables_dir, new_run_folder(spark, "build"))
    if build.tables is None:
        return spark.createDataFrame([("refused", None, 0, 0, ["enforce_contract"])],
                                     "status string, version string, shard_count int, event_count bigint, "
                                     "failed_checks array<string>")
    return gated_publish(build.tables.fact, build.quality_report, folder or publication_folder(spark))


def publish_with_quarantine_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish every sound event of the fact; returns the events set aside, with reasons."""
    *_, fact = stored_fact(spark, tables_dir, new_run_folder(spark, "build"))
    return publish_with_quarantine(fact, folder or f"{work_root(spark)}/eventmarts/sound_publication")
