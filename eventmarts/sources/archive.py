"""Archive file discovery: data years, revisions and coverage.

The confirmed archive holds one details file per data year and revision,
named `StormEvents_details-ftp_v1.0_dYYYY_cYYYYMMDD.csv.gz`. The newest
revision of a year is the greatest file name, because the revision is a
fixed-width date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions.text import col_of

# Four-digit years: a table keyed by data year can never exceed this many
# rows, which is what makes broadcasting it safe at any archive size.
MAX_DATA_YEARS = 10_000


def data_year_of(file_name: Column | str) -> Column:
    """The `_dYYYY` data year of an archive file name, NULL when absent."""
    year = F.regexp_extract(col_of(file_name), r"_d(\d{4})_", 1)
    return F.when(year != "", year.cast("int"))


def revision_of(file_name: Column | str) -> Column:
    """The `_cYYYYMMDD` revision of an archive file name as eight digits, NULL when absent."""
    revision = F.regexp_extract(col_of(file_name), r"_c(\d{8})", 1)
    return F.when(revision != "", revision)


def newest_files(details: DataFrame) -> DataFrame:
    """(data_year, file_name) of the newest details file of each data year.

    Only the file-name column is read and the aggregation is combined in each
    task before the shuffle, so the work is one cheap scan whatever the size
    of the archive; the result has at most one row per data year.
    """
    return (
        details.select(data_year_of("file_name").alias("data_year"), "file_name")
        .groupBy("data_year")
        .agg(F.max("file_name").alias("file_name"))
    )


def newest_revision_rows(details: DataFrame) -> DataFrame:
    """Rows of each data year's newest archive file only.

    A semi join against the newest-file table, which is broadcast: it holds
    one row per four-digit data year at most (MAX_DATA_YEARS).
    """
    newest = F.broadcast(newest_files(details).select("file_name"))
    return details.join(newest, "file_name", "left_semi")


def latest_file_revisions(listings: DataFrame, pattern: str = config.DETAILS_FILE_PATTERN) -> DataFrame:
    """Newest details file per listing snapshot and data year.

    Every substring of the index text that matches the details-file pattern
    counts; fatalities and locations files and malformed names do not match.
    Columns: listing_id, data_year, file_name, revision.
    """
    names = listings.select(
        "listing_id", F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("file_name"),
    )
    return (
        names.groupBy("listing_id", F.regexp_extract("file_name", pattern, 1).cast("int").alias("data_year"))
        .agg(F.max("file_name").alias("file_name"))
        .select(
            "listing_id", "data_year", "file_name",
            F.regexp_extract("file_name", pattern, 2).alias("revision"),
        )
    )


def year_coverage(listings: DataFrame, revisions: DataFrame, first_year: int = 1950,
                  last_year: int = config.AS_OF_YEAR, as_of_year: int = config.AS_OF_YEAR,
                  strict: bool = False) -> DataFrame:
    """Grade every wanted year of every listing: available, skipped or error.

    A missing year is an error when `strict` (a baseline build needs every
    year) or when it lies before `as_of_year`; a missing current or future
    year is skipped because the archive may not have published it yet.
    """
    if first_year > last_year:
        raise ValueError(f"first_year {first_year} is after last_year {last_year}")
    wanted = listings.select(
        "listing_id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"),
    )
    found = revisions.select("listing_id", F.col("data_year").alias("year"), "file_name")
    missing_status = (
        F.when(F.lit(strict) | (F.col("year") < as_of_year), F.lit("error")).otherwise(F.lit("skipped"))
    )
    return (
        wanted.join(found, ["listing_id", "year"], "left")
        .select(
            "listing_id", "year", "file_name",
            F.when(F.col("file_name").isNotNull(), F.lit("available")).otherwise(missing_status).alias("status"),
        )
    )
