"""Ingest jobs: feed cleaning, archive discovery, baselines and raw tables.

Each job takes a session and the folder holding the input tables, reads
them whole and returns a DataFrame. Jobs that store tables write them under
a fresh run folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import (
    as_double,
    as_int,
    damage_usd,
    rating_code,
    split_event_time,
    state_code,
    utc_offset,
    with_local_time_text,
    with_utc_instant,
)
from eventmarts.plans import pipeline as P
from eventmarts.schemas import RAW_CONFIRMED_COLUMNS, RAW_CONFIRMED_SCHEMA, RAW_PRELIMINARY_SCHEMA, REPORT_LINE_COLUMNS
from eventmarts.sources import archive, baseline
from eventmarts.sources.confirmed import filter_confirmed_scope, load_raw_confirmed, write_raw_confirmed
from eventmarts.sources.feed_csv import scan_feed_csv, write_feed_csv
from eventmarts.sources.preliminary import dedup_reports, filter_preliminary_scope, with_report_ids
from eventmarts.standing import StandingTable
from eventmarts.storage import FileSystem, new_run_folder, read_table, work_root

NUMERIC_FEED_COLUMNS = (
    "tor_length", "tor_width", "begin_lat", "begin_lon", "end_lat", "end_lon", "injuries_direct", "deaths_direct",
)


def _distinct_values(df: DataFrame, columns: tuple[str, ...], name: str) -> DataFrame:
    """Distinct text across several columns, NULL included, as one column."""
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name)).distinct()


def filter_confirmed_scope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tornado rows of the in-scope states across every archive revision."""
    return filter_confirmed_scope(P.details(spark, tables_dir))


def filter_preliminary_scope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed report lines that are tornado reports with a readable time in scope."""
    return filter_preliminary_scope(P.reports(spark, tables_dir)).select(*REPORT_LINE_COLUMNS)


def dedup_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per report identity, the last to arrive."""
    lines = with_report_ids(filter_preliminary_scope(P.reports(spark, tables_dir)))
    return dedup_reports(lines).select("report_id", *REPORT_LINE_COLUMNS)


def assign_report_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content-hash identity of every landed report line."""
    return with_report_ids(P.reports(spark, tables_dir)).select("file_name", "line_number", "report_id")


def normalize_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct state text of the archive, its code and its row count."""
    return (
        P.details(spark, tables_dir).groupBy("state").agg(F.count(F.lit(1)).alias("row_count"))
        .select("state", state_code("state").alias("state_code"), "row_count")
    )


def resolve_utc_offsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct zone label of the archive and its UTC offset."""
    zones = P.details(spark, tables_dir).select("cz_timezone").distinct()
    return zones.select("cz_timezone", utc_offset("cz_timezone").alias("utc_offset"))


def normalize_damage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct damage text of either damage column, in dollars."""
    texts = _distinct_values(P.details(spark, tables_dir), ("damage_property", "damage_crops"), "damage_text")
    return texts.select("damage_text", damage_usd("damage_text").alias("damage_usd"))


def normalize_local_times_job(spark: SparkSession, tables_dir: str,
                              as_of_year: int = config.AS_OF_YEAR) -> DataFrame:
    """Each distinct (local time, zone) pair as ISO text carrying the zone's offset."""
    pairs = P.details(spark, tables_dir).select("begin_date_time", "cz_timezone").distinct()
    return with_local_time_text(pairs, "begin_date_time", "cz_timezone", "occurred_at", as_of_year)


def normalize_utc_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct report time text as a UTC instant."""
    texts = P.reports(spark, tables_dir).select("valid").distinct()
    return with_utc_instant(texts, "valid", "valid_utc")


def coerce_numerics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct numeric text of the archive read as double and as integer."""
    texts = _distinct_values(P.details(spark, tables_dir), NUMERIC_FEED_COLUMNS, "numeric_text")
    return texts.select("numeric_text", as_double("numeric_text").alias("as_double"),
                        as_int("numeric_text").alias("as_int"))


def normalize_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct rating text and its normalised code."""
    texts = P.details(spark, tables_dir).select("tor_f_scale").distinct()
    return texts.select("tor_f_scale", rating_code("tor_f_scale").alias("rating_code"))


def split_event_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw confirmed time text split into wall clock, UTC instant and offset."""
    texts = P.raw_confirmed(spark, tables_dir).select(F.col("occurred_at").alias("occurred_at_text")).distinct()
    local, utc, offset = split_event_time("occurred_at_text")
    return texts.select("occurred_at_text", local.alias("local_at"), utc.alias("utc_at"), offset.alias("utc_offset"))


def latest_file_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest details file of each data year in every archive index snapshot."""
    return archive.latest_file_revisions(read_table(spark, tables_dir, "archive_listings"))


def year_coverage_job(spark: SparkSession, tables_dir: str, first_year: int = 1950,
                      last_year: int = config.AS_OF_YEAR, as_of_year: int = config.AS_OF_YEAR,
                      strict: bool = False) -> DataFrame:
    """Every wanted year of every snapshot graded available, skipped or error."""
    listings = read_table(spark, tables_dir, "archive_listings")
    revisions = archive.latest_file_revisions(listings)
    return archive.year_coverage(listings, revisions, first_year, last_year, as_of_year, strict)


def load_raw_confirmed_job(spark: SparkSession, tables_dir: str, mode: str = "overwrite",
                           folder: str | None = None) -> DataFrame:
    """Load the raw confirmed table and return its rows.

    The table stands in `folder` (by default in one place under the shared work
    folder). `overwrite` replaces it in one step, `append` adds to its rows.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    table = StandingTable(spark, folder or f"{work_root(spark)}/eventmarts/tables/raw_confirmed",
                          RAW_CONFIRMED_SCHEMA, ("data_year",))
    rows = P.raw_confirmed(spark, tables_dir, provenance=True)
    generation = table.replace(rows) if mode == "overwrite" else table.append(rows)
    return table.read(generation).select(*RAW_CONFIRMED_COLUMNS)


def incremental_report_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines after the confirmed high-water mark, numbered in 31-day slices."""
    confirmed = P.raw_confirmed(spark, tables_dir)
    return P.extracted_reports(spark, tables_dir, confirmed).select(
        "file_name", "line_number", "valid_utc", "slice_number",
    )


def load_raw_preliminary_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Replace the raw preliminary table, which stands like the confirmed one, and return its rows."""
    table = StandingTable(spark, folder or f"{work_root(spark)}/eventmarts/tables/raw_preliminary", RAW_PRELIMINARY_SCHEMA)
    return table.read(table.replace(P.raw_preliminary(spark, tables_dir, P.raw_confirmed(spark, tables_dir))))


def scan_feed_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole archive written as gzip CSV feed files and read back by header name.

    Files are written with upper-case headers; `file_name` of the result is
    the CSV file each row was read from.
    """
    folder = new_run_folder(spark, "feed_csv")
    details = P.details(spark, tables_dir)
    upper = details.select(*[F.col(c).alias(c.upper()) for c in config.FEED_COLUMNS])
    write_feed_csv(upper, f"{folder}/feed", columns=tuple(c.upper() for c in config.FEED_COLUMNS))
    fs = FileSystem(spark, folder)
    paths = [f"{folder}/feed/{n}" for n in fs.list_names(f"{folder}/feed") if n.startswith("part-")]
    return scan_feed_csv(spark, paths)


def compact_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the baseline for every archive year as gzip CSV per year and read it back."""
    folder = new_run_folder(spark, "compact_baseline")
    details = P.details(spark, tables_dir)
    write_feed_csv(baseline.compact_baseline(details), f"{folder}/data", partition="data_year")
    return baseline.read_baseline(spark, folder)


def baseline_provenance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept per data year's newest archive file, zero included; also written as a provenance document."""
    details = P.details(spark, tables_dir)
    rows = baseline.baseline_provenance(details, baseline.compact_baseline(details)).collect()  # one row per year
    baseline.write_provenance(spark, new_run_folder(spark, "provenance"), rows)
    return spark.createDataFrame(rows, "data_year int, file_name string, event_count long")


def build_confirmed_baseline_job(spark: SparkSession, tables_dir: str, first_year: int = 1950,
                                 last_year: int = 2024) -> DataFrame:
    """The one-off baseline build over [first_year, last_year]."""
    folder = new_run_folder(spark, "baseline")
    return baseline.build_confirmed_baseline(P.details(spark, tables_dir), folder, first_year, last_year)


def append_disjoint_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the baseline for 1950–2024, then extend it with 2025–2026."""
    folder = new_run_folder(spark, "baseline")
    details = P.details(spark, tables_dir)
    baseline.build_confirmed_baseline(details, folder, 1950, 2024)
    return baseline.append_disjoint_years(details, folder, 2025, config.AS_OF_YEAR)


def refresh_recent_confirmed(details: DataFrame, revisions: DataFrame, raw_path: str, first_year: int,
                             as_of_year: int = config.AS_OF_YEAR) -> DataFrame:
    """Append the in-scope rows of the newest files of recent years to a raw confirmed table.

    Years before `as_of_year` without a file stop the job before anything is
    appended; missing current years are skipped.
    """
    spark = details.sparkSession
    wanted = spark.range(first_year, as_of_year + 1).select(F.col("id").cast("int").alias("year"))
    chosen = wanted.join(revisions.select(F.col("data_year").alias("year"), "file_name"), "year", "left")
    plan = chosen.select(
        "year", "file_name",
        F.when(F.col("file_name").isNotNull(), F.lit("appended"))
        .when(F.col("year") >= as_of_year, F.lit("skipped")).otherwise(F.lit("error")).alias("status"),
    ).collect()  # one row per wanted year
    errors = [r["year"] for r in plan if r["status"] == "error"]
    if errors:
        raise baseline.BaselineError(f"no archive file for past years {errors}")
    files = [r["file_name"] for r in plan if r["file_name"]]
    rows = load_raw_confirmed(details.where(F.col("file_name").isin(*files)), newest_only=False, provenance=True)
    write_raw_confirmed(rows, raw_path, mode="append")
    appended = rows.groupBy("file_name").count()  # of this run, not of earlier appends
    return (
        spark.createDataFrame(plan, "year int, file_name string, status string")
        .join(appended, "file_name", "left")
        .select("year", "file_name", "status", F.coalesce("count", F.lit(0)).cast("long").alias("appended_rows"))
        .orderBy("year")
    )


def refresh_recent_confirmed_job(spark: SparkSession, tables_dir: str, listing_id: int | None = None) -> DataFrame:
    """Build a raw table from years up to 2024, then append 2025 onwards from one snapshot.

    Without `listing_id` the most recent snapshot is used.
    """
    folder = new_run_folder(spark, "refresh_recent")
    details = P.details(spark, tables_dir)
    listings = read_table(spark, tables_dir, "archive_listings")
    if listing_id is None:
        listing_id = listings.orderBy(F.desc("fetched_at"), F.desc("listing_id")).select("listing_id").first()[0]
    revisions = archive.latest_file_revisions(listings.where(F.col("listing_id") == listing_id))
    base = load_raw_confirmed(details, provenance=True).where(F.col("data_year") <= 2024)
    write_raw_confirmed(base, f"{folder}/raw_confirmed")
    return refresh_recent_confirmed(details, revisions, f"{folder}/raw_confirmed", 2025)
