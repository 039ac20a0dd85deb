"""Every version of the confirmed events, with the archive revisions that stated it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.schemas import RAW_CONFIRMED_COLUMNS
from eventmarts.sources.archive import data_year_of, revision_of


def archive_revisions(details: DataFrame) -> DataFrame:
    """data_year, revision, its `number` within the year and the `following` revision, for every archive file.

    Files without a single kept row count too: they state that the year has no such events.
    """
    by_age = Window.partitionBy("data_year").orderBy("revision")
    return (
        details.select(data_year_of("file_name").alias("data_year"), revision_of("file_name").alias("revision")).distinct()
        .withColumns({"number": F.row_number().over(by_age), "following": F.lead("revision").over(by_age)})
    )


def event_versions(rows: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per event and unbroken run of revisions that state the same values.

    `rows` are the raw confirmed rows of all archive files, with provenance. A
    version holds from `valid_from` until `valid_to`, the first revision that
    changes or lacks the event; the current one has no `valid_to`. An event that
    vanishes and returns gets a new version. All windows share one shuffle by
    event, and an event has only as many rows as its year has revisions.
    """
    by_age = Window.partitionBy("data_year", "event_id").orderBy("number")
    values = F.struct(*RAW_CONFIRMED_COLUMNS)
    stated = (
        rows.withColumn("revision", revision_of("file_name")).join(revisions, ["data_year", "revision"])
        .withColumn("landed_again", F.lag("number").over(by_age).eqNullSafe(F.col("number"))).where("not landed_again")
    )
    begins = ~F.coalesce((F.lag("number").over(by_age) == F.col("number") - 1)
                         & F.lag(values).over(by_age).eqNullSafe(values), F.lit(False))
    ends = F.coalesce(F.lead("begins").over(by_age), F.lit(True))
    edges = stated.withColumn("begins", begins).withColumn("ends", ends).where("begins or ends")
    until = F.when(F.col("ends"), F.col("following")).otherwise(F.lead("following").over(by_age))
    return edges.withColumn("valid_to", until).where("begins").select(
        "data_year", "event_id", F.col("revision").alias("valid_from"), "valid_to",
        *[c for c in RAW_CONFIRMED_COLUMNS if c != "event_id"])
